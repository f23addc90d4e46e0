"""Column expressions shared by the operators; all run inside the JVM."""

from chromaloop.functions.columns import (
    floor_div,
    finite_or,
    pixel_id,
    round_half_even,
    six_digits,
    to_bin,
)

__all__ = ["floor_div", "finite_or", "pixel_id", "round_half_even", "six_digits", "to_bin"]
