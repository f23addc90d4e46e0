"""Loop-calling requests: validation, units of work, run summaries and a resumable store."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloop.operators.merge import merge_levels
from chromaloop.operators.requests import expand_requests, params_hash, validate_requests
from chromaloop.plans import calling
from chromaloop.plans.resume import serve_requests
from chromaloop.session import checkpoint_dir
from chromaloop.tables import read_table


def _requests(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "loop_requests"),
        read_table(spark, base_dir, "call_presets"),
        read_table(spark, base_dir, "chrom_sizes"),
    )


def validate_loop_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalisation name check, unknown resolutions and validity of every request."""
    requests, presets, _ = _requests(spark, base_dir)
    return validate_requests(requests, presets)


def expand_loop_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One unit per valid request, chromosome and resolution, with its calling parameters."""
    return expand_requests(*_requests(spark, base_dir))


def run_summary(units: DataFrame, loops: DataFrame) -> DataFrame:
    """Per unit: loops of its score set (0 when none) and loops left after the request's merge.

    The merge treats each of a request's resolutions as one level, finest
    first, with the request's own tolerance; loops are computed once per
    score set and shared by every request that names it.  Requests that ask for
    the same resolutions with the same tolerance share one merge too, so
    the loops are not repeated for each request.
    """
    per_set = loops.groupBy("sample", F.col("chr1").alias("chrom"), "res").agg(
        F.count(F.lit(1)).alias("n_loops")
    )
    levels = F.sort_array(F.collect_list(F.struct("sample", "res", "tolerance")))
    asked = units.groupBy("request_id", "chrom").agg(levels.alias("levels")).withColumn("merge", params_hash("levels"))
    tagged = (
        asked.select("merge", F.col("chrom").alias("chr1"), "levels")
        .dropDuplicates(["merge", "chr1"])
        .select("merge", "chr1", F.inline("levels"))
        .join(loops.hint("merge"), ["sample", "chr1", "res"])
    )
    merged = merge_levels(tagged, ["merge"], "res", "tolerance")
    per_merge = merged.groupBy("merge", F.col("chr1").alias("chrom")).agg(F.count(F.lit(1)).alias("n_merged"))
    n_merged = asked.select("request_id", "chrom", "merge").join(per_merge, ["merge", "chrom"]).drop("merge")
    return (
        units.select("request_id", "sample", "chrom", "res")
        .join(per_set, ["sample", "chrom", "res"], "left")
        .join(n_merged.hint("merge"), ["request_id", "chrom"], "left")
        .select(
            "request_id",
            "chrom",
            "res",
            F.coalesce(F.col("n_loops"), F.lit(0)).cast("long").alias("n_loops"),
            F.coalesce(F.col("n_merged"), F.lit(0)).cast("long").alias("n_merged"),
        )
    )


def loop_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loops called per requested chromosome and resolution, and loops left after merging."""
    requests, presets, sizes = _requests(spark, base_dir)
    units = expand_requests(requests, presets, sizes)
    loops = calling.call_loops(read_table(spark, base_dir, "pixel_scores"), presets)
    return run_summary(units, loops)


def default_store(spark: SparkSession, base_dir: str) -> str:
    """The result store of a data folder, the same in every session.

    It lies in the folder that ``spark.checkpoint.dir`` names; only a session
    without that setting keeps it in its own checkpoint folder.
    """
    digest = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/chromaloop/loop-store-{digest}"


def resume_loop_requests(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Loops of every request unit, computing only units missing from the store."""
    requests, presets, sizes = _requests(spark, base_dir)
    scores = read_table(spark, base_dir, "pixel_scores")
    return serve_requests(requests, presets, sizes, scores, store or default_store(spark, base_dir))
