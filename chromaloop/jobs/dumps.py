"""Model input from matrix dump files: layouts, parsing, quarantine, pairing, anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaloop.operators import dumps as dp
from chromaloop.plans.dump_run import loops_from_dumps
from chromaloop.tables import read_table


def _dumps(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "dump_files"), read_table(spark, base_dir, "dump_lines")


def dump_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout, first data line and data line count of every dump file."""
    return dp.detect_layouts(*_dumps(spark, base_dir))


def parse_dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed triplets of every usable dump file."""
    return dp.parse_lines(*_dumps(spark, base_dir))


def quarantine_dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump data lines dropped or altered on reading, with the reason."""
    return dp.line_rejects(*_dumps(spark, base_dir))


def join_observed_oe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and O/E rows of each matrix paired one to one on their positions."""
    return dp.join_observed_oe(*_dumps(spark, base_dir))


def prepare_model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bin pairs with observed and recovered expected values of every matrix."""
    return dp.model_input_from_dumps(*_dumps(spark, base_dir))


def matrix_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest bin and row count of each matrix's model input."""
    files, lines = _dumps(spark, base_dir)
    return dp.matrix_extent(files, dp.model_input_from_dumps(files, lines))


def model_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anchor BED rows of every matrix, 200 bins past its largest joined bin."""
    return dp.anchors(matrix_extent(spark, base_dir))


def call_loops_from_dumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loops called in every dumped matrix, each marked if it survives the merge of resolutions."""
    return loops_from_dumps(*_dumps(spark, base_dir), read_table(spark, base_dir, "call_presets"))
