"""Loop calling from model scores: candidates, DBSCAN, one loop per cluster, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloop.operators.candidates import SCORE_SET, loop_candidates
from chromaloop.operators.dbscan import cluster_points, core_points
from chromaloop.operators.loops import LOOP_COLUMNS, summarize_clusters, to_bedpe
from chromaloop.operators.merge import merge_levels
from chromaloop.operators.neighbours import neighbour_pairs
from chromaloop.operators.candidates import candidate_points
from chromaloop.schemas import DEFAULT_TOLERANCE


def candidates(scores: DataFrame, presets: DataFrame) -> DataFrame:
    """Candidate rows (sample, chrom, res, bin1, bin2, score); repeats stay separate."""
    return loop_candidates(scores, presets).select(*SCORE_SET, "bin1", "bin2", "score")


def pixel_pairs(scores: DataFrame, presets: DataFrame) -> DataFrame:
    """Unordered pairs of distinct candidate pixels within the preset radius."""
    points = candidate_points(loop_candidates(scores, presets))
    pairs = neighbour_pairs(points.select(*SCORE_SET, "bin1", "bin2", "eps"))
    return pairs.select(*SCORE_SET, "a_bin1", "a_bin2", "b_bin1", "b_bin2")


def pixel_density(scores: DataFrame, presets: DataFrame) -> DataFrame:
    """Per distinct candidate pixel: points, points within the radius, core flag."""
    return core_points(loop_candidates(scores, presets)).select(
        *SCORE_SET, "bin1", "bin2", "multiplicity", "n_neighbours", "is_core"
    )


def pixel_clusters(scores: DataFrame, presets: DataFrame) -> DataFrame:
    """Per distinct candidate pixel: its cluster label, null for noise."""
    return cluster_points(loop_candidates(scores, presets)).select(
        *SCORE_SET, "bin1", "bin2", "multiplicity", "cluster"
    )


def call_loops(scores: DataFrame, presets: DataFrame) -> DataFrame:
    """Loops of every score set with the preset of its resolution, as BEDPE rows."""
    clustered = cluster_points(loop_candidates(scores, presets))
    return to_bedpe(summarize_clusters(clustered)).select(*LOOP_COLUMNS)


def clustering_summary(scores: DataFrame, presets: DataFrame) -> DataFrame:
    """Per score set: candidate rows, candidate rows in a cluster, clusters."""
    sets = scores.select(*SCORE_SET).distinct()
    clustered = cluster_points(loop_candidates(scores, presets))
    counts = clustered.groupBy(*SCORE_SET).agg(
        F.sum("multiplicity").alias("n_candidates"),
        F.sum(F.when(F.col("cluster").isNotNull(), F.col("multiplicity"))).alias("n_clustered"),
        F.countDistinct("cluster").alias("n_clusters"),
    )
    return sets.join(counts, SCORE_SET, "left").select(
        *SCORE_SET,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("n_candidates", "n_clustered", "n_clusters")
        ],
    )


def merge_resolutions(loops: DataFrame, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Merge the loops of each (sample, chromosome) over resolutions, finest first."""
    leveled = loops.withColumn("source_res", F.col("res"))
    merged = merge_levels(leveled, ["sample"], "source_res", tolerance)
    return merged.select(*LOOP_COLUMNS[:-1], "source_res")


def multi_resolution_loops(
    scores: DataFrame, presets: DataFrame, tolerance: int = DEFAULT_TOLERANCE
) -> DataFrame:
    """Loops of every score set, then merged per sample and chromosome over resolutions."""
    return merge_resolutions(call_loops(scores, presets), tolerance)
