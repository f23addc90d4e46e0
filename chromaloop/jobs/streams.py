"""Streaming and incremental jobs: loop calls as scores arrive, live matrices, batch loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaloop.plans.loading import load_contacts
from chromaloop.schemas import CONTACTS_SCHEMA, SCORES_SCHEMA
from chromaloop.session import scratch_path
from chromaloop.streaming.contacts import read_matrix, start_matrix_stream
from chromaloop.streaming.loops import read_loop_table, start_loop_stream
from chromaloop.tables import read_table, stream_table


def stream_loop_calls(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Loops called continuously from the pixel score stream, read once all scores arrived.

    ``work`` is the folder of its progress and tables; a stopped stream goes on if it
    gets the same one again.
    """
    work = work or scratch_path(spark, "loop-stream")
    query = start_loop_stream(
        stream_table(spark, base_dir, "pixel_scores", SCORES_SCHEMA),
        read_table(spark, base_dir, "call_presets"),
        pixel_store=f"{work}/pixels",
        loop_table=f"{work}/loops",
        checkpoint=f"{work}/checkpoint",
    )
    query.awaitTermination()
    return read_loop_table(spark, f"{work}/loops")


def stream_contact_matrix(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Contact matrices maintained from the contact stream, read once all rows arrived.

    ``work`` is the folder of its progress and tables, as in :func:`stream_loop_calls`.
    """
    work = work or scratch_path(spark, "matrix-stream")
    query = start_matrix_stream(
        stream_table(spark, base_dir, "hic_contacts", CONTACTS_SCHEMA),
        read_table(spark, base_dir, "chrom_sizes"),
        log_path=f"{work}/log",
        checkpoint=f"{work}/checkpoint",
    )
    query.awaitTermination()
    return read_matrix(spark, f"{work}/log")


def load_contact_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean contact table after loading every batch of the contact table."""
    work = scratch_path(spark, "contact-load")
    return load_contacts(
        read_table(spark, base_dir, "hic_contacts"),
        read_table(spark, base_dir, "chrom_sizes"),
        table=f"{work}/clean",
        quarantine=f"{work}/quarantine",
    )
