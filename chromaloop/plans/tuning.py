"""Trying calling parameters: how many loops each setting calls and how well they sit on their peaks.

A setting is a cutoff with a clustering radius and density.  All settings of
all score sets are clustered together: the setting is part of the key that
keeps score sets apart, so their number adds rows, not jobs.  Scores are shuffled to
their blocks once, and repeated for the settings there.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromaloop.operators.candidates import SCORE_SET
from chromaloop.operators.dbscan import BLOCK, SIDE, cluster_dealt, dealt_to_blocks
from chromaloop.operators.loops import summarize_clusters
from chromaloop.operators.presets import with_presets
from chromaloop.session import cut_lineage

#: Scores from these values on.
FIXED = [0.7, 0.8, 0.9, 0.97]
#: The best scores that make up this part of a score set, written as one in so many.
TOP_ONE_IN = 5
RADII = [2.5, 3.0, 3.5]
DENSITIES = [2, 3]
CUTOFF = ["strategy", "cutoff"]
SETTING = [*CUTOFF, "eps", "min_samples"]
#: Score values are ranked in slices of this width, so that no task sorts a whole score set.
SLICE = 1 / 4096


def top_scores(scores: DataFrame, one_in: int) -> DataFrame:
    """Per score set the ``least`` score among its best ``ceil(rows / one_in)``.

    Rows are counted per score value, then per slice of values; only the slice
    that holds the wanted rank is sorted value by value.
    """
    values = scores.groupBy(*SCORE_SET, "score").agg(F.count("*").alias("n"))
    sliced = values.withColumn("slice", F.floor(F.col("score") / SLICE))
    best_first = Window.partitionBy(*SCORE_SET).orderBy(F.desc("slice"))
    slices = (
        sliced.groupBy(*SCORE_SET, "slice")
        .agg(F.sum("n").alias("held"))
        .withColumn("total", F.sum("held").over(Window.partitionBy(*SCORE_SET)))
        .withColumn("rank", F.ceil(F.col("total") / one_in))
        .withColumn("above", F.sum("held").over(best_first) - F.col("held"))
        .filter((F.col("above") < F.col("rank")) & (F.col("rank") <= F.col("above") + F.col("held")))
    )
    in_slice = Window.partitionBy(*SCORE_SET).orderBy(F.desc("score"))
    return (
        sliced.join(slices.select(*SCORE_SET, "slice", "rank", "above"), [*SCORE_SET, "slice"])
        .withColumn("reached", F.col("above") + F.sum("n").over(in_slice))
        .filter(F.col("reached") >= F.col("rank"))
        .groupBy(*SCORE_SET)
        .agg(F.max("score").alias("least"))
    )


def compare_settings(scores: DataFrame, presets: DataFrame) -> DataFrame:
    """Per score set and setting: rows above the cutoff, loops, and their mean distance from their strongest pixel.

    Distances are in bins, from the loop's own bins to the highest-scoring pixel of
    its cluster (of equals the first).  Rows with a NaN or null score, or closer to the
    diagonal than the preset's ``min_dist``, never count.  A setting without
    loops has its row too, with a null distance.
    """
    far = F.col("bin2") - F.col("bin1") >= F.col("min_dist")
    valid = with_presets(scores, presets).filter(far & F.col("score").isNotNull() & ~F.isnan("score"))
    valid = valid.select(*SCORE_SET, "bin1", "bin2", "score")

    def cutoff(strategy: str, value: float, least: F.Column) -> F.Column:
        return F.struct(F.lit(strategy).alias("strategy"), F.lit(value).alias("cutoff"), least.alias("least"))

    tried = F.array(*[cutoff("fixed", x, F.lit(x)) for x in FIXED], cutoff("top_share", 1 / TOP_ONE_IN, F.col("least")))

    def per_cutoff(rows: DataFrame) -> DataFrame:
        passed = F.explode(F.filter(tried, lambda t: F.col("score") >= t["least"]))
        return rows.withColumn("tried", passed).select("*", "tried.strategy", "tried.cutoff").drop("tried", "least")

    ranked = valid.join(cut_lineage(top_scores(valid, TOP_ONE_IN), "top-scores"), SCORE_SET)
    counts = per_cutoff(ranked).groupBy(*SCORE_SET, *CUTOFF).agg(F.count("*").alias("n_candidates"))

    clustering = [F.struct(F.lit(e).alias("eps"), F.lit(m).alias("min_samples")) for e, m in product(RADII, DENSITIES)]
    dealt = dealt_to_blocks(ranked.withColumn("eps", F.lit(max(RADII))), SIDE).drop("eps").repartition(*BLOCK)
    points = (
        per_cutoff(dealt)
        .groupBy(*BLOCK, *CUTOFF, "bin1", "bin2")
        .agg(F.count("*").alias("multiplicity"), F.max("score").alias("peak"))
        .withColumn("c", F.explode(F.array(*clustering)))
        .select("*", "c.eps", "c.min_samples")
        .withColumn("sample", F.struct("sample", *SETTING))
    )
    clustered = cluster_dealt(points, BLOCK, noise=False)
    peaks = clustered.groupBy(*SCORE_SET, "cluster").agg(
        F.min(F.struct((-F.col("peak")).alias("rank"), "bin1", "bin2")).alias("best")
    )
    dx, dy = F.col("bx") - F.col("best.bin1"), F.col("by") - F.col("best.bin2")
    loops = (
        summarize_clusters(clustered)
        .join(peaks, [*SCORE_SET, "cluster"])
        .groupBy(*SCORE_SET)
        .agg(F.count("*").alias("n_loops"), F.avg(F.sqrt(dx * dx + dy * dy)).alias("mean_offset"))
        .select("sample.*", "chrom", "res", "n_loops", "mean_offset")
    )
    cutoffs = [(*s, c) for s in [("fixed", x) for x in FIXED] + [("top_share", 1 / TOP_ONE_IN)] for c in clustering]
    settings = F.array(*[F.struct(F.lit(s).alias("strategy"), F.lit(x).alias("cutoff"), c.alias("c")) for s, x, c in cutoffs])
    return (
        scores.select(*SCORE_SET).distinct()
        .withColumn("s", F.explode(settings))
        .select(*SCORE_SET, "s.strategy", "s.cutoff", "s.c.eps", "s.c.min_samples")
        .join(counts, [*SCORE_SET, *CUTOFF], "left")
        .join(loops, [*SCORE_SET, *SETTING], "left")
        .select(
            *SCORE_SET, *SETTING,
            F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
            F.coalesce("n_loops", F.lit(0)).alias("n_loops"),
            "mean_offset",
        )
    )
