"""Calling parameters per resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRESET_COLUMNS = ["threshold", "min_dist", "eps", "min_samples"]


def with_presets(df: DataFrame, presets: DataFrame, res_col: str = "res") -> DataFrame:
    """Attach threshold, min_dist, eps and min_samples of each row's resolution.

    A resolution without a preset row stops the job with an error naming it.
    The check sits inside each preset column (``coalesce`` with
    ``raise_error``): a separate filter would let the optimizer turn the
    outer join into an inner one, after which a later filter on ``threshold``
    silently drops the unmatched rows instead.  The presets table is tiny by
    design; the planner broadcasts it by size.
    """
    p = presets.select(F.col("res").alias(res_col), *[F.col(c) for c in PRESET_COLUMNS])
    types = dict(p.dtypes)
    joined = df.join(p, res_col, "left")
    missing = F.raise_error(
        F.concat(F.lit("no calling preset for resolution "), F.col(res_col).cast("string"))
    )
    return joined.withColumns(
        {c: F.coalesce(F.col(c), missing.cast(types[c])) for c in PRESET_COLUMNS}
    )
