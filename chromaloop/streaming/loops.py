"""Loop calling as model scores arrive (Structured Streaming).

Every micro-batch is handled in ``foreachBatch``:

1. its pixels are written to the pixel store under ``epoch=<batch id>``;
   a retried batch overwrites the same partition, so no pixel is stored
   twice and none is lost after a restart from the checkpoint;
2. the score sets it touched are re-called from all their stored pixels;
3. their loops overwrite exactly those score sets' partitions of the loop
   table (dynamic partition overwrite), so replaced loops never stay beside
   the new ones.

Adding points never removes a DBSCAN cluster (cores stay cores and
components only merge), so a score set with loops keeps at least one and
its partition is always rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chromaloop.operators.candidates import SCORE_SET
from chromaloop.plans import calling
from chromaloop.plans.store import stored_table
from chromaloop.schemas import SCORES_SCHEMA

LOOP_TABLE_SCHEMA = (
    "x1 bigint, x2 bigint, chr2 string, y1 bigint, y2 bigint, name string, score double, "
    "color string, sample string, chr1 string, res int"
)
PIXEL_STORE_SCHEMA = (
    "sample string, chrom string, res int, bin1 bigint, bin2 bigint, score double, epoch bigint"
)


def recall_batch(presets: DataFrame, pixel_store: str, loop_table: str):
    """The ``foreachBatch`` function that stores a batch and re-calls the score sets it touches."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        (
            batch.select(*SCORES_SCHEMA.fieldNames())
            .withColumn("epoch", F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(pixel_store)
        )
        stored = spark.read.schema(PIXEL_STORE_SCHEMA).parquet(pixel_store)
        touched = stored.filter(F.col("epoch") == epoch).select(*SCORE_SET).distinct()
        pixels = stored.join(touched, SCORE_SET, "left_semi").drop("epoch")
        loops = calling.call_loops(pixels, presets)
        (
            loops.repartition("sample", "chr1", "res")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sample", "chr1", "res")
            .parquet(loop_table)
        )

    return handle


def start_loop_stream(
    scores: DataFrame,
    presets: DataFrame,
    pixel_store: str,
    loop_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``scores`` is a streaming DataFrame of pixel score rows."""
    writer = (
        scores.writeStream.foreachBatch(recall_batch(presets, pixel_store, loop_table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_loop_table(spark: SparkSession, loop_table: str) -> DataFrame:
    """The current loops, in the column order of batch loop calling."""
    table = stored_table(spark, loop_table, LOOP_TABLE_SCHEMA)
    if table is None:
        table = spark.createDataFrame([], LOOP_TABLE_SCHEMA)
    return table.select(
        "sample", "chr1", "x1", "x2", "chr2", "y1", "y2", "name", "score", "color", "res"
    )
