"""Candidate pixels for loop calling and their collapse into weighted points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloop.operators.presets import with_presets

SCORE_SET = ["sample", "chrom", "res"]


def filter_candidates(scored: DataFrame) -> DataFrame:
    """Keep rows at least ``min_dist`` bins off the diagonal with score >= threshold.

    The distance is signed, so lower-triangle rows go too.  NaN never passes
    (``NaN >= t`` is true in Spark, so it is excluded explicitly).
    """
    score = F.col("score")
    return scored.filter(
        score.isNotNull()
        & ~F.isnan(score)
        & (score >= F.col("threshold"))
        & ((F.col("bin2") - F.col("bin1")) >= F.col("min_dist"))
    )


def loop_candidates(scores: DataFrame, presets: DataFrame) -> DataFrame:
    """Candidate rows of every score set, with the preset columns attached.

    Repeated pixels stay as separate rows with their own scores.
    """
    return filter_candidates(with_presets(scores, presets))


def candidate_points(candidates: DataFrame) -> DataFrame:
    """One row per distinct candidate pixel: its number of points and best score."""
    return candidates.groupBy(*SCORE_SET, "bin1", "bin2", "eps", "min_samples").agg(
        F.count(F.lit(1)).alias("multiplicity"), F.max("score").alias("peak")
    )
