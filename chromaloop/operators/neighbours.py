"""Range self-join of pixels within a Euclidean radius, planned as an equi-join.

A bare distance predicate would plan as a nested-loop join.  Instead every
pixel generates the integer offsets inside its radius that point to larger
pixels (the half plane dx > 0, or dx = 0 and dy > 0), and those probe the
pixel table by exact key.  Each unordered pair is therefore found exactly
once, from its smaller end, with a shuffle on the pixel key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaloop.operators.candidates import SCORE_SET


def disc_offsets(eps: Column) -> Column:
    """Array of structs (dx, dy) with dx^2 + dy^2 <= eps^2, the centre included."""
    r = F.floor(eps).cast("long")
    steps = F.sequence(-r, r)
    square = F.flatten(F.transform(steps, lambda dx: F.transform(steps, lambda dy: F.struct(dx.alias("dx"), dy.alias("dy")))))
    return F.filter(square, lambda o: (o["dx"] * o["dx"] + o["dy"] * o["dy"]).cast("double") <= eps * eps)


def half_plane_offsets(eps: Column) -> Column:
    """The offsets of the disc that lead to larger pixels: 0 < (dx, dy) in lexicographic order."""
    return F.filter(disc_offsets(eps), lambda o: (o["dx"] > 0) | ((o["dx"] == 0) & (o["dy"] > 0)))


def point_density(candidates: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per distinct pixel: ``multiplicity``, ``peak`` and ``n_neighbours``, with its eps and min_samples.

    ``n_neighbours`` counts the points within the radius, the pixel's own included.
    Every candidate counts itself in at all places within its radius, so one aggregate
    with map-side combine gives the counts, and no pair is ever listed.
    """
    group = group or SCORE_SET
    own = (F.col("o.dx") == 0) & (F.col("o.dy") == 0)
    return (
        candidates.select(*group, "bin1", "bin2", "eps", "min_samples", "score", F.explode(disc_offsets(F.col("eps"))).alias("o"))
        .select(
            *group,
            (F.col("bin1") + F.col("o.dx")).alias("bin1"),
            (F.col("bin2") + F.col("o.dy")).alias("bin2"),
            "eps",
            "min_samples",
            F.when(own, F.col("score")).alias("peak"),
            own.cast("long").alias("own"),
        )
        .groupBy(*group, "bin1", "bin2", "eps", "min_samples")
        .agg(F.sum("own").alias("multiplicity"), F.max("peak").alias("peak"), F.count(F.lit(1)).alias("n_neighbours"))
        .filter("multiplicity > 0")
    )


def neighbour_pairs(points: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Unordered pairs of distinct points within ``eps`` of each other, radius inclusive.

    ``points`` has the group columns, ``bin1``, ``bin2``, ``eps`` and any
    payload; payload columns come back prefixed ``a_`` and ``b_``, where ``a``
    is the smaller pixel by (bin1, bin2).
    """
    group = group or SCORE_SET
    payload = [c for c in points.columns if c not in group + ["bin1", "bin2", "eps"]]
    probe = points.select(
        *group,
        F.col("bin1").alias("a_bin1"),
        F.col("bin2").alias("a_bin2"),
        *[F.col(c).alias(f"a_{c}") for c in payload],
        F.explode(half_plane_offsets(F.col("eps"))).alias("o"),
    ).select(
        *group,
        "a_bin1",
        "a_bin2",
        *[f"a_{c}" for c in payload],
        (F.col("a_bin1") + F.col("o.dx")).alias("b_bin1"),
        (F.col("a_bin2") + F.col("o.dy")).alias("b_bin2"),
    )
    target = points.select(
        *group,
        F.col("bin1").alias("b_bin1"),
        F.col("bin2").alias("b_bin2"),
        *[F.col(c).alias(f"b_{c}") for c in payload],
    )
    return probe.join(target.hint("merge"), [*group, "b_bin1", "b_bin2"], "inner")
