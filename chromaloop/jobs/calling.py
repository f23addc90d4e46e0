"""Loop calling from model score tables and merging of called loops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloop.operators.merge import loop_centres as centres
from chromaloop.operators.merge import merge_counts, merge_levels
from chromaloop.plans import calling, tuning
from chromaloop.schemas import DEFAULT_TOLERANCE
from chromaloop.tables import read_table

MERGED_LOOP_COLUMNS = [
    "loop_id", "sample", "chr1", "x1", "x2", "chr2", "y1", "y2", "name", "score", "color", "source_res",
]


def _scores(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "pixel_scores"), read_table(spark, base_dir, "call_presets")


def loop_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score rows that pass their resolution's threshold and diagonal distance."""
    return calling.candidates(*_scores(spark, base_dir))


def neighbour_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of distinct candidate pixels within the clustering radius."""
    return calling.pixel_pairs(*_scores(spark, base_dir))


def core_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point counts within the radius and the core flag of every candidate pixel."""
    return calling.pixel_density(*_scores(spark, base_dir))


def cluster_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """DBSCAN cluster label of every candidate pixel (null for noise)."""
    return calling.pixel_clusters(*_scores(spark, base_dir))


def clustering_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates, clustered candidates and clusters per score set."""
    return calling.clustering_summary(*_scores(spark, base_dir))


def call_loops_from_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One BEDPE loop per density cluster of every score set."""
    return calling.call_loops(*_scores(spark, base_dir))


def multi_resolution_loop_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loops of all resolutions of a sample and chromosome, merged finest first."""
    return calling.multi_resolution_loops(*_scores(spark, base_dir), DEFAULT_TOLERANCE)


def merge_loop_calls(spark: SparkSession, base_dir: str, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Stored loop files of each sample merged level by level, finest first."""
    loops = read_table(spark, base_dir, "loop_calls").withColumn("source_res", F.col("res"))
    merged = merge_levels(loops, ["sample"], "level", tolerance)
    return merged.select(*MERGED_LOOP_COLUMNS)


def merge_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged loops per sample and source resolution, with a per-sample total."""
    return merge_counts(merge_loop_calls(spark, base_dir), ["sample"], "source_res")


def loop_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre of every stored loop in bp."""
    return centres(read_table(spark, base_dir, "loop_calls")).select(
        "loop_id", "sample", "res", "level", "chr1", "cx", "cy"
    )


def tune_calling_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates, loops and their distance from the strongest pixel, for 30 settings of every score set."""
    return tuning.compare_settings(*_scores(spark, base_dir))
