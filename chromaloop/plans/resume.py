"""Serving loop requests from a store of results that survives restarts.

Results are stored per unit of work: a score set ``(sample, chrom, res)``
and a hash of everything that determines its loops: normalisation, model,
calling preset and the scores themselves, so a score set that changed is called anew.  A run computes only the units missing from the
store's manifest, overwrites exactly the partitions it recomputes, and then
records those units in the manifest.  A run that stops between the two
writes recomputes the same units next time and overwrites the same
partitions, so nothing is duplicated; resubmitted identical requests hash
alike and reuse what is stored.  Loops of earlier scores stay in the store, but
nothing refers to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloop.operators.loops import LOOP_COLUMNS
from chromaloop.operators.presets import PRESET_COLUMNS
from chromaloop.operators.requests import expand_requests, params_hash
from chromaloop.plans import calling
from chromaloop.plans.store import rows_fingerprint, stored_table
from chromaloop.session import cut_lineage

UNIT_KEY = ["sample", "chrom", "res", "params_hash"]
HASHED = ["norm", "model", *PRESET_COLUMNS, "scores"]


MANIFEST_SCHEMA = "sample string, chrom string, res int, params_hash string, stored_at timestamp"


def request_units(
    requests: DataFrame, presets: DataFrame, chrom_sizes: DataFrame, scores: DataFrame
) -> DataFrame:
    """Expanded units that have a score set, with their ``params_hash``."""
    sets = scores.groupBy("sample", "chrom", "res").agg(rows_fingerprint("bin1", "bin2", "score").alias("scores"))
    return (
        expand_requests(requests, presets, chrom_sizes)
        .join(sets, ["sample", "chrom", "res"])
        .withColumn("params_hash", params_hash(*HASHED))
        .drop("scores")
    )


def compute_missing(
    units: DataFrame, scores: DataFrame, presets: DataFrame, store: str
) -> int:
    """Call loops for units not yet in the store's manifest; returns how many were computed."""
    spark = units.sparkSession
    work = units.select(*UNIT_KEY).distinct()
    manifest = stored_table(spark, f"{store}/manifest", MANIFEST_SCHEMA)
    pending = work if manifest is None else work.join(manifest.select(*UNIT_KEY), UNIT_KEY, "left_anti")
    pending = pending.persist()
    try:
        n_pending = pending.count()
        if n_pending == 0:
            return 0
        sets = pending.select("sample", "chrom", "res").distinct()
        loops = calling.call_loops(scores.join(sets, ["sample", "chrom", "res"], "left_semi"), presets)
        stored = loops.join(
            pending.withColumnRenamed("chrom", "chr1"), ["sample", "chr1", "res"]
        ).select(*LOOP_COLUMNS, "params_hash")
        (
            stored.repartition("params_hash", "sample", "chr1", "res")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("params_hash", "sample", "chr1", "res")
            .parquet(f"{store}/loops")
        )
        pending.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(
            f"{store}/manifest"
        )
        return n_pending
    finally:
        pending.unpersist()


def stored_loops(units: DataFrame, store: str) -> DataFrame:
    """Loops of every unit from the store, tagged with the unit's request."""
    spark = units.sparkSession
    stored_schema = ", ".join(f"{c} {t}" for c, t in _LOOP_TYPES[1:]) + ", params_hash string"
    loops = stored_table(spark, f"{store}/loops", stored_schema)
    cols = ["request_id", *LOOP_COLUMNS]
    if loops is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _LOOP_TYPES))
    keyed = units.select("request_id", "sample", F.col("chrom").alias("chr1"), "res", "params_hash")
    return keyed.join(loops.hint("merge"), ["params_hash", "sample", "chr1", "res"]).select(*cols)


_LOOP_TYPES = [
    ("request_id", "bigint"), ("sample", "string"), ("chr1", "string"), ("x1", "bigint"),
    ("x2", "bigint"), ("chr2", "string"), ("y1", "bigint"), ("y2", "bigint"),
    ("name", "string"), ("score", "double"), ("color", "string"), ("res", "int"),
]


def serve_requests(
    requests: DataFrame,
    presets: DataFrame,
    chrom_sizes: DataFrame,
    scores: DataFrame,
    store: str,
) -> DataFrame:
    """Fill the store for all units of ``requests`` and return their loops."""
    # The units carry a fingerprint of all scores: read these once.
    units = cut_lineage(request_units(requests, presets, chrom_sizes, scores), "request-units")
    compute_missing(units, scores, presets, store)
    return stored_loops(units, store)
