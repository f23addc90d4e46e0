"""Scalar column functions: binning, safe division, rounding and number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of a pixel: bin1 * 2^32 + bin2, ordered like (bin1, bin2) for bin2 in [0, 2^32).
PIXEL_ID_SHIFT = 1 << 32


def floor_div(value: Column, divisor) -> Column:
    """Integer division rounding toward minus infinity (SQL ``div`` truncates)."""
    divisor = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return ((value - F.pmod(value, divisor)) / divisor).cast("long")


def to_bin(pos: Column, res) -> Column:
    """Bin index of a base-pair position at resolution ``res``: floor(pos / res)."""
    return floor_div(pos.cast("long"), res)


def pixel_id(bin1: Column, bin2: Column) -> Column:
    """One long per pixel that sorts like the pair (bin1, bin2)."""
    return bin1.cast("long") * F.lit(PIXEL_ID_SHIFT) + bin2.cast("long")


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or(c: Column, default: float = 0.0) -> Column:
    """``c`` where it is a finite number, ``default`` otherwise (null, NaN, +-inf)."""
    return F.when(is_finite(c), c).otherwise(F.lit(default))


def round_half_even(c: Column, decimals: int = 5) -> Column:
    """Round to ``decimals`` places with ties to even, as NumPy does.

    ``round`` in Spark rounds the decimal expansion half up; scaling and
    ``rint`` reproduces the binary-exact result NumPy gives.
    """
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def six_digits(c: Column) -> Column:
    """Text with six significant digits in C ``%g`` style (``8``, ``1.23457e+06``).

    Java's ``%g`` keeps trailing zeros, so they are stripped from the mantissa.
    Non-finite values print as ``inf``, ``-inf`` and ``nan``.
    """
    java = F.format_string("%.6g", c)
    stripped = F.regexp_replace(java, r"(\.\d*?)0+(?=e|$)", "$1")
    stripped = F.regexp_replace(stripped, r"\.(?=e|$)", "")
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(stripped)
    )
