"""Contact matrices maintained continuously as contact rows arrive (Structured Streaming).

The stream keeps usable intra-chromosomal rows and drops exact copies with a
stateful de-duplication; no watermark is set, because a row arriving days late must
still count.  The rows seen are its only state.  It lives in the checkpoint (use the
RocksDB state store provider at scale), so a restart neither loses nor double counts rows.

Each micro-batch delivers its new rows.  What they add to the pixels they change is
written as an upsert log: one partition per batch id, overwritten on a
retry, and the matrix is the sum per pixel (merge on read).
:func:`compact_matrix` writes the current matrix as a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chromaloop.functions import to_bin
from chromaloop.operators.matrix import PIXEL_KEY
from chromaloop.plans.store import stored_table
from chromaloop.schemas import CONTACT_COLUMNS, MATRIX_RESOLUTIONS

LOG_SCHEMA = (
    "sample string, chrom string, res int, bin1 bigint, bin2 bigint, value double, epoch bigint"
)


def new_contacts(contacts: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """Usable rows within chromosomes of a contact stream, each once however often it arrives."""
    v = F.col("value")
    # Both chromosomes are the same: one is left out of the state.
    columns = [c for c in CONTACT_COLUMNS if c != "chrom2"]
    return (
        contacts.filter((F.col("chrom1") == F.col("chrom2")) & v.isNotNull() & ~F.isnan(v))
        .join(chrom_sizes.select(F.col("chrom").alias("chrom1"), "length"), "chrom1", "inner")
        .filter(
            (F.col("pos1") >= 0) & (F.col("pos1") < F.col("length"))
            & (F.col("pos2") >= 0) & (F.col("pos2") < F.col("length"))
        )
        .select(*columns)
        .dropDuplicates(columns)
    )


def pixel_sums(contacts: DataFrame, resolutions: list[int] | None = None) -> DataFrame:
    """Pixel sums of contacts from :func:`new_contacts`, same rules as the batch contact matrix."""
    res = F.explode(F.array(*[F.lit(int(r)) for r in resolutions or MATRIX_RESOLUTIONS]))
    ends = F.least("pos1", "pos2"), F.greatest("pos1", "pos2")
    bins = [to_bin(end, F.col("res")).alias(name) for end, name in zip(ends, ("bin1", "bin2"), strict=True)]
    placed = contacts.withColumnRenamed("chrom1", "chrom").withColumn("res", res)
    return placed.groupBy("sample", "chrom", "res", *bins).agg(F.sum("value").alias("value"))


def upsert_log(log_path: str):
    """The ``foreachBatch`` function writing what a batch adds to its pixels under ``epoch=<batch id>``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        (
            pixel_sums(batch)
            .select(*PIXEL_KEY, "value")
            .withColumn("epoch", F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(log_path)
        )

    return handle


def start_matrix_stream(
    contacts: DataFrame,
    chrom_sizes: DataFrame,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the matrix of the streaming ``contacts`` in the log at ``log_path``."""
    writer = (
        new_contacts(contacts, chrom_sizes)
        .writeStream.outputMode("append")
        .foreachBatch(upsert_log(log_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_matrix(spark: SparkSession, log_path: str) -> DataFrame:
    """The current matrix: the sum of all that batches added to each pixel."""
    log = stored_table(spark, log_path, LOG_SCHEMA)
    if log is None:
        log = spark.createDataFrame([], LOG_SCHEMA)
    return log.groupBy(*PIXEL_KEY).agg(F.sum("value").alias("value"))


def compact_matrix(spark: SparkSession, log_path: str, base_path: str) -> DataFrame:
    """Write the current matrix to ``base_path`` and return it read back."""
    read_matrix(spark, log_path).write.mode("overwrite").parquet(base_path)
    return spark.read.parquet(base_path)
