"""Jobs that write their results as files: ``(spark, base_dir, out_dir)``.

Each writes under ``out_dir``, where nothing may lie yet; the table jobs they wrap
are in :mod:`calling`, :mod:`dumps`, :mod:`matrices` and :mod:`requests`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloop.jobs import calling, dumps, matrices, requests
from chromaloop.operators import dumps as dp
from chromaloop.operators import expected as exp
from chromaloop.operators import matrix as mx
from chromaloop.operators.merge import merge_levels
from chromaloop.plans.calling import call_loops
from chromaloop.schemas import BEDPE_FIELDS, DEFAULT_TOLERANCE
from chromaloop.sources import files
from chromaloop.tables import read_table

log = logging.getLogger(__name__)


def write_called_loops(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """One BEDPE per score set (header only when it has no loop)."""
    sets = read_table(spark, base_dir, "pixel_scores").select("sample", "chrom", "res").distinct()
    files.write_bedpe(calling.call_loops_from_scores(spark, base_dir), sets, f"{out_dir}/loops")


def write_merged_loops(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Merged loop files per sample, sorted by chr1, x1, x2, ten columns under a '#chr1' header."""
    samples = read_table(spark, base_dir, "loop_calls").select("sample").distinct()
    files.write_merged(calling.merge_loop_calls(spark, base_dir), samples, f"{out_dir}/merged")


def loop_files_from_score_files(
    spark: SparkSession, scores_dir: str, presets: DataFrame, out_dir: str, tolerance: int = DEFAULT_TOLERANCE
) -> DataFrame:
    """Loop files and merged files from score files, read back line by line.

    ``scores_dir`` holds lines ``bin1 bin2 score`` in folders
    ``sample=/chrom=/res=``.  Every score set gets a loop file, and each sample a
    file of the loops that survive merging its loop files, finest resolution
    first.  Unreadable score lines are written to ``unreadable_scores`` and logged.
    """
    keys = ["sample", "chrom", "res"]
    lines = files.parse_scores(files.read_keyed_lines(spark, scores_dir, "sample string, chrom string, res int"))
    files.write_table(lines.filter("score is null").select(*keys, "text"), f"{out_dir}/unreadable_scores")
    n_unreadable = spark.read.parquet(f"{out_dir}/unreadable_scores").count()
    if n_unreadable:
        log.error("%d score lines are unreadable; see %s/unreadable_scores", n_unreadable, out_dir)
    scores = lines.filter("score is not null").select(*keys, "bin1", "bin2", "score")
    files.write_bedpe(call_loops(scores, presets), lines.select(*keys).distinct(), f"{out_dir}/loops")

    loops = files.read_loop_files(spark, f"{out_dir}/loops", "sample string, chr1 string, res int")
    called = loops.filter("x1 is not null").select(
        F.col("_sample").alias("sample"), *BEDPE_FIELDS, F.col("_res").alias("source_res")
    )
    merged = merge_levels(called, ["sample"], "source_res", tolerance)
    files.write_merged(merged, loops.select(F.col("_sample").alias("sample")).distinct(), f"{out_dir}/merged")
    fields = ["header", *BEDPE_FIELDS, "source_res"]
    back = files.read_loop_files(spark, f"{out_dir}/merged", "sample string")
    return loops.select(
        F.lit("loops").alias("kind"), F.col("_sample").alias("sample"), F.col("_chr1").alias("chrom"), F.col("_res").alias("res"), *fields
    ).unionByName(
        back.select(
            F.lit("merged").alias("kind"), F.col("_sample").alias("sample"), F.lit(None).cast("string").alias("chrom"),
            F.lit(None).cast("int").alias("res"), *fields,
        )
    )


def write_model_inputs_from_dumps(spark: SparkSession, base_dir: str, out_dir: str) -> int:
    """Model input TSV and anchor BED per matrix from text dumps; returns the number of unusable files.

    Files whose layout cannot be read are written to ``invalid_files`` and
    logged as errors; every other file is processed.
    """
    dump_files, lines = read_table(spark, base_dir, "dump_files"), read_table(spark, base_dir, "dump_lines")
    layouts = dp.detect_layouts(dump_files, lines)
    invalid = layouts.filter(F.col("layout") == "invalid").join(dump_files, "dump_id")
    files.write_table(invalid, f"{out_dir}/invalid_files")
    n_invalid = spark.read.parquet(f"{out_dir}/invalid_files").count()
    if n_invalid:
        log.error("%d dump files have no usable layout; see %s/invalid_files", n_invalid, out_dir)
    model_input = dp.model_input_from_dumps(dump_files, lines)
    files.write_model_input(model_input, f"{out_dir}/model_input")
    files.write_anchors(dp.anchors(dp.matrix_extent(dump_files, model_input)), f"{out_dir}/anchors")
    files.write_table(dumps.quarantine_dump_lines(spark, base_dir), f"{out_dir}/quarantined_lines", ["dump_id"])
    return n_invalid


def write_model_inputs_from_contacts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Model input TSV and anchor BED per matrix straight from contacts."""
    model_input = matrices.contacts_to_model_input(spark, base_dir)
    files.write_model_input(model_input, f"{out_dir}/model_input", ["sample", "chrom", "res"])
    extent = model_input.groupBy("sample", "chrom", "res").agg(
        F.max(F.greatest("bin1", "bin2")).alias("max_bin")
    ).withColumn("norm", F.lit("observed"))
    files.write_anchors(dp.anchors(extent), f"{out_dir}/anchors")


def export_dumps(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Observed and O/E triplet text files per matrix and kind."""
    contacts, sizes = read_table(spark, base_dir, "hic_contacts"), read_table(spark, base_dir, "chrom_sizes")
    files.write_dumps(exp.dump_rows(mx.contact_matrix(contacts, sizes)), f"{out_dir}/dumps")


def write_quarantined_contacts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Rejected contact rows with reasons, and the clean rows matrices are built from."""
    files.write_table(matrices.quarantine_contacts(spark, base_dir), f"{out_dir}/quarantine", ["reason"])
    files.write_table(matrices.clean_contacts(spark, base_dir), f"{out_dir}/clean_contacts", ["sample"])


def write_run_summary(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The per-unit run summary, one folder per request; invalid requests are listed apart."""
    validated = requests.validate_loop_requests(spark, base_dir)
    files.write_table(validated.filter(~F.col("valid")), f"{out_dir}/rejected_requests")
    files.write_table(requests.loop_run_summary(spark, base_dir), f"{out_dir}/summary", ["request_id"])
