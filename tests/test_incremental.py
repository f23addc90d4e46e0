"""Streams over several micro-batches with a restart, repeated loads, and the resumable store."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from chromaloop.operators import matrix as mx
from chromaloop.plans import calling
from chromaloop.plans.loading import load_contacts
from chromaloop.plans.resume import request_units, serve_requests, compute_missing
from chromaloop.schemas import CONTACTS_SCHEMA, SCORES_SCHEMA
from chromaloop.streaming.contacts import read_matrix, start_matrix_stream
from chromaloop.streaming.loops import read_loop_table, start_loop_stream
from chromaloop.tables import read_table


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``folder``, one file per slice of ``order``."""
    ranked = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(parts)))
    for k in range(parts):
        ranked.filter(F.col("_slice") == k).drop("_slice").coalesce(1).write.parquet(
            os.path.join(folder, f"batch{k}.parquet")
        )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_loop_stream_survives_a_restart(spark, sf001, scratch_dir):
    scores = read_table(spark, sf001, "pixel_scores")
    presets = read_table(spark, sf001, "call_presets")
    src = os.path.join(scratch_dir, "scores")
    _split(scores, src, 4, ["sample", "chrom", "res", "bin1", "bin2", "score"])
    work = os.path.join(scratch_dir, "work")

    def run(max_files):
        stream = spark.readStream.schema(SCORES_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(src + "/*")
        q = start_loop_stream(stream, presets, f"{work}/pixels", f"{work}/loops", f"{work}/ckpt")
        q.awaitTermination()

    run(1)
    # A second start resumes from the checkpoint and finds nothing new: no pixel is stored twice.
    run(1)
    got = read_loop_table(spark, f"{work}/loops")
    want = calling.call_loops(scores, presets).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_matrix_stream_counts_each_row_once(spark, sf001, scratch_dir):
    contacts = read_table(spark, sf001, "hic_contacts")
    sizes = read_table(spark, sf001, "chrom_sizes")
    src = os.path.join(scratch_dir, "contacts")
    # Exact copies land in the same slice here; the stream still meets them twice across the restart below.
    _split(contacts, src, 3, ["batch_id"])
    work = os.path.join(scratch_dir, "work")
    for _ in range(2):
        stream = spark.readStream.schema(CONTACTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
        start_matrix_stream(stream, sizes, f"{work}/log", f"{work}/ckpt").awaitTermination()
    got = read_matrix(spark, f"{work}/log")
    want = mx.contact_matrix(contacts, sizes)
    assert _rows(got.select("sample", "chrom", "res", "bin1", "bin2", F.round("value", 6))) == _rows(
        want.select("sample", "chrom", "res", "bin1", "bin2", F.round("value", 6))
    )


def test_matrix_stream_keeps_no_state_but_the_rows_seen(spark, scratch_dir):
    # Made-up contacts: the second batch brings a copy of the first one's row and another row of its pixels.
    now = dt.datetime(2026, 1, 1)
    first, other = ("s", "chr1", 1000, "chr1", 7000, 2.0, 1, now), ("s", "chr1", 7500, "chr1", 1500, 3.0, 1, now)
    sizes = spark.createDataFrame([("chr1", 100_000)], "chrom string, length long")
    work = os.path.join(scratch_dir, "work")
    for k, rows in enumerate([[first], [first, other]]):
        spark.createDataFrame(rows, CONTACTS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/batch{k}.parquet")
        stream = spark.readStream.schema(CONTACTS_SCHEMA).parquet(f"{scratch_dir}/in/*")
        query = start_matrix_stream(stream, sizes, f"{work}/log", f"{work}/ckpt")
        query.awaitTermination()
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["dedupe"]
    got = {(r.res, r.bin1, r.bin2): r.value for r in read_matrix(spark, f"{work}/log").collect()}
    assert got == {(5000, 0, 1): 5.0, (10000, 0, 0): 5.0, (25000, 0, 0): 5.0}


def test_loading_in_pieces_and_twice_gives_the_clean_table(spark, sf001, scratch_dir):
    contacts = read_table(spark, sf001, "hic_contacts")
    sizes = read_table(spark, sf001, "chrom_sizes")
    table, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    early = contacts.filter(F.pmod(F.xxhash64("pos1", "pos2"), F.lit(3)) != 0)
    late = contacts.filter(F.pmod(F.xxhash64("pos1", "pos2"), F.lit(3)) == 0)
    load_contacts(early, sizes, table, quarantine, "first")
    load_contacts(late, sizes, table, quarantine, "late")
    final = load_contacts(contacts, sizes, table, quarantine, "again")
    assert _rows(final) == _rows(mx.clean_contacts(contacts, sizes))


def _delivery(spark, *values):
    """Made-up contacts of batch 7, one per value, at positions 0, 10, 20 and so on."""
    rows = [("s", "chr1", 10 * i, "chr1", 500, v, 7, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CONTACTS_SCHEMA)


def test_corrected_batch_replaces_and_late_rows_join(spark, scratch_dir):
    sizes = spark.createDataFrame([("chr1", 1000)], "chrom string, length long")
    table, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")

    def load(load_id, *values, **options):
        return sorted(r.value for r in load_contacts(_delivery(spark, *values), sizes, table, quarantine, load_id, **options).collect())

    assert load("first", 1.0, 2.0) == [1.0, 2.0]
    assert load("late", 1.0, 2.0, 3.0) == [1.0, 2.0, 3.0]
    rejected = _rows(spark.read.parquet(quarantine).select("value", "reason", "load_id"))
    assert rejected == [(1.0, "repeat", "late"), (2.0, "repeat", "late")]
    # The same load once more, as after a stop, changes neither table.
    assert load("late", 1.0, 2.0, 3.0) == [1.0, 2.0, 3.0]
    assert _rows(spark.read.parquet(quarantine).select("value", "reason", "load_id")) == rejected
    assert load("corrected", 5.0, replace=True) == [5.0]
    # A corrected batch without a usable row leaves nothing of the earlier one, and late rows may still join it.
    assert load("emptied", -1.0, replace=True) == []
    assert load("later", 6.0) == [6.0]


def test_store_computes_only_missing_units(spark, sf001, scratch_dir):
    reqs = read_table(spark, sf001, "loop_requests")
    presets = read_table(spark, sf001, "call_presets")
    sizes = read_table(spark, sf001, "chrom_sizes")
    scores = read_table(spark, sf001, "pixel_scores")
    store = os.path.join(scratch_dir, "store")
    first = _rows(serve_requests(reqs, presets, sizes, scores, store))
    units = request_units(reqs, presets, sizes, scores)
    assert compute_missing(units, scores, presets, store) == 0
    assert _rows(serve_requests(reqs, presets, sizes, scores, store)) == first


def test_changed_scores_are_called_anew_and_others_reused(spark, scratch_dir):
    now = dt.datetime(2024, 1, 1)
    patch = [(50 + a, 90 + b) for a in range(3) for b in range(3)]
    # Made-up scores: one patch of high ones on each of two chromosomes.
    first = [("s", c, 5000, i, j, 0.95) for c in ("chr1", "chr2") for i, j in patch]
    changed = [(*r[:3], r[3] + 20, r[4] + 20, r[5]) if r[1] == "chr2" else r for r in first]
    requests = spark.createDataFrame(
        [(1, "s", None, [5000], "KR", "m", None, now)],
        "request_id long, sample string, chrom string, resolutions array<int>, norm string, model string, tolerance long, "
        "requested_at timestamp",
    )
    presets = spark.createDataFrame([(5000, 0.8, 4, 3.0, 2)], "res int, threshold double, min_dist int, eps double, min_samples int")
    sizes = spark.createDataFrame([("chr1", 10**6), ("chr2", 10**6)], "chrom string, length long")

    def served(session, rows):
        scores = session.createDataFrame(rows, SCORES_SCHEMA)
        tables = [session.createDataFrame(t.collect(), t.schema) for t in (requests, presets, sizes)]
        return {r.chr1: r.x1 // 5000 for r in serve_requests(*tables, scores, scratch_dir).collect()}

    def computed():
        return sorted(r.chrom for r in spark.read.parquet(f"{scratch_dir}/manifest").collect())

    assert served(spark, first) == {"chr1": 51, "chr2": 51} and computed() == ["chr1", "chr2"]
    assert served(spark.newSession(), changed) == {"chr1": 51, "chr2": 71} and computed() == ["chr1", "chr2", "chr2"]
    # Scores without candidates have no loops, whatever was stored before.
    assert served(spark, [(*r[:5], 0.1) for r in first]) == {}
