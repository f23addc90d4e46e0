"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, base_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` read as a stream of its Parquet files, with a declared schema.

    The path is a one-name glob, which the file stream source accepts whether
    the table is a folder of files or a single file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet}}")
