"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

Texts are equal when they are identical after every run of white space becomes
one space.  The normalised text is cut into chunks of ``CHUNK_BYTES``, one row
each.  A chunk's fingerprint is a polynomial of its bytes, together with the
power of the base that its length stands for, so fingerprints combine by
``left * shift(right) + right`` whatever the order in which chunks were hashed: a
document of any length needs no more memory than one chunk in a task.

Documents with equal length and fingerprint are then compared on their bytes:
per group and chunk number the smallest and largest chunk must be the same.
Both are partial aggregates, so a group that holds a third of all rows sends
one row per task and chunk, not its texts.  Groups that fail the comparison are
told apart by the SHA-256 digest of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaloop.llm.words import SPACE_CLASS
from chromaloop.session import cut_lineage

CHUNK_BYTES = 1 << 16
#: Prime modulus and the two bases of the fingerprint, 31 bits each.
MODULUS = (1 << 31) - 1
BASES = (1_103_515_245, 1_812_433_253)

#: Runs of white space other than a single space.
_RUNS = rf"[\x09-\x0D][{SPACE_CLASS}]*|\x20[{SPACE_CLASS}]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _RUNS, " ")


def _powers(base: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK_BYTES):
        out.append(out[-1] * base % MODULUS)
    return np.array(out, dtype=np.uint64)


def chunk_fingerprints(chunk: np.ndarray, powers: list[np.ndarray]) -> list[tuple[int, int]]:
    """(polynomial, shift) of one chunk per base; the sums stay below 2^56."""
    n = len(chunk)
    return [(int((chunk * p[n - 1 :: -1][:n]).sum()) % MODULUS if n else 0, int(p[n])) for p in powers]


def _fingerprint_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = [_powers(base) for base in BASES]
    for batch in batches:
        found = []
        for chunk in batch.column("chunk"):
            data = np.frombuffer(chunk.as_buffer(), dtype=np.uint8).astype(np.uint64)
            (a, shift_a), (b, shift_b) = chunk_fingerprints(data, powers)
            found.append((a, shift_a, b, shift_b))
        columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *map(pa.array, columns)],
            names=[*batch.schema.names[:-1], "a", "shift_a", "b", "shift_b"],
        )


def _chunks(texts: DataFrame, *columns: str) -> DataFrame:
    """One row per chunk of ``norm``, numbered from 0; an empty text has one empty chunk."""
    last = F.greatest(F.lit(0), F.floor((F.octet_length("norm") - 1) / CHUNK_BYTES)).cast("int")
    data = F.substring(F.col("norm").cast("binary"), F.col("chunk_no") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))
    return texts.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last))).select(
        *columns, "chunk_no", data.alias("chunk")
    )


def _combined(value: str, shift: str) -> Column:
    fold = F.aggregate(
        "chunks", F.lit(0).cast("long"), lambda total, c: (total * c[shift] + c[value]) % MODULUS
    )
    return fold.alias(value)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id stays; null counts as the
    empty text, and empty texts form one group.  Rows that repeat a doc_id and
    its text are all kept or all dropped.  A row without doc_id never stays if
    its group has a doc_id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("norm"))
    hashed = _chunks(
        texts.withColumn("text_sha256", F.sha2("norm", 256)).withColumn("n_bytes", F.octet_length("norm")),
        "doc_id",
        "text_sha256",
        "n_bytes",
    ).mapInArrow(
        _fingerprint_chunks,
        "doc_id long, text_sha256 string, n_bytes int, chunk_no int, a long, shift_a long, b long, shift_b long",
    )
    whole = F.sort_array(F.collect_set(F.struct("chunk_no", "a", "shift_a", "b", "shift_b"))).alias("chunks")
    copies = F.sum(F.when(F.col("chunk_no") == 0, 1)).alias("copies")
    prints = cut_lineage(
        hashed.groupBy("doc_id", "text_sha256", "n_bytes")
        .agg(whole, copies)
        .select("doc_id", "text_sha256", "n_bytes", "copies", _combined("a", "shift_a"), _combined("b", "shift_b")),
        "fingerprints",
    )
    key = ["n_bytes", "a", "b"]
    shared = prints.groupBy(*key).agg(F.sum("copies").alias("n")).filter("n > 1").drop("n")
    compared = prints.join(shared, key, "left_semi").select("doc_id", "text_sha256", *key)
    sides = (
        _chunks(
            texts.join(compared.select("doc_id", *key), "doc_id").filter(F.octet_length("norm") == F.col("n_bytes")),
            *key,
        )
        .groupBy(*key, "chunk_no")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    )
    clashes = sides.filter("low <> high").select(*key, F.lit(True).alias("clash")).distinct()
    told = prints.join(clashes, key, "left").withColumn(
        "apart", F.when(F.col("clash"), F.col("text_sha256")).otherwise("")
    )
    told = cut_lineage(told.drop("clash"), "compared")
    groups = told.groupBy(*key, "apart").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (
        told.join(groups, [*key, "apart"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
