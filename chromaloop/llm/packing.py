"""Conflict-constrained best-fit packing of documents into training sequences.

Documents are dealt at random into groups of bounded size; each group is packed
in one task.  Pieces go by falling length into the open sequence with the least
room that still holds them.  A sequence carries one bitmap of the sources and
one of the duplicate clusters in it; if either meets the piece's, the search goes
on to the sequence with the next more room until a compatible one is found, and
only then opens a new one.  So no sequence holds two documents of one source or
two copies of one text.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloop.llm.words import SPACE_CLASS

#: Characters of one sequence.
CAPACITY = 4096
#: Text bytes and documents of one group, on average.  Packing a group compares its pieces, so both are bounded.
GROUP_BYTES, GROUP_ROWS = 8 << 20, 10_000

PACKS = (
    "pack_id long, doc_ids array<long>, sources array<string>, starts array<long>, texts array<string>, n_chars long"
)


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """Sequence number of each piece; pieces conflict if they share a source or cluster bit (0: none)."""
    placed = [0] * len(lengths)
    rooms: list[tuple[int, int]] = []  # (room left, sequence), ascending
    held: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(rooms, (lengths[i], -1))
        while at < len(rooms):
            own = held[rooms[at][1]]
            if not (own[0] & sources[i] or own[1] & clusters[i]):
                break
            at += 1
        if at < len(rooms):
            room, sequence = rooms.pop(at)
        else:
            room, sequence = capacity, len(held)
            held.append((0, 0))
        held[sequence] = held[sequence][0] | sources[i], held[sequence][1] | clusters[i]
        insort(rooms, (room - lengths[i], sequence))
        placed[i] = sequence
    return placed


def _bits(values: list) -> list[int]:
    """One bit for each distinct value; null has none, and neither has a value that occurs once."""
    seen, again = set(), set()
    for v in values:
        (again if v in seen else seen).add(v)
    numbers = {v: 1 << i for i, v in enumerate(sorted(again - {None}))}
    return [numbers.get(v, 0) for v in values]


def _pack_group(capacity: int):
    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.select(["doc_id", "source", "cluster", "text"]).sort_by([("doc_id", "ascending"), ("cluster", "ascending")])
        columns = {name: group.column(name).to_pylist() for name in group.column_names}
        pieces = [(i, at) for i, t in enumerate(columns["text"]) for at in range(0, max(1, len(t)), capacity)]
        sources, clusters = _bits(columns["source"]), _bits(columns["cluster"])
        texts = [columns["text"][i][at : at + capacity] for i, at in pieces]
        placed = best_fit([len(t) for t in texts], [sources[i] for i, _ in pieces], [clusters[i] for i, _ in pieces], capacity)
        packs: list[list[int]] = [[] for _ in range(max(placed, default=-1) + 1)]
        for number, sequence in enumerate(placed):
            packs[sequence].append(number)
        first = key[0].as_py() << 32
        return pa.table(
            [
                pa.array(range(first, first + len(packs)), pa.int64()),
                pa.array([[columns["doc_id"][pieces[n][0]] for n in p] for p in packs], pa.list_(pa.int64())),
                pa.array([[columns["source"][pieces[n][0]] for n in p] for p in packs], pa.list_(pa.string())),
                pa.array([[pieces[n][1] for n in p] for p in packs], pa.list_(pa.int64())),
                pa.array([[texts[n] for n in p] for p in packs], pa.list_(pa.string())),
                pa.array([sum(len(texts[n]) for n in p) for p in packs], pa.int64()),
            ],
            names=["pack_id", "doc_ids", "sources", "starts", "texts", "n_chars"],
        )

    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences of at most ``capacity`` characters.

    One row per sequence: pack_id, and for each piece in it the document, its
    source, the character at which the piece starts and its text; n_chars is the
    sum of their lengths.  Longer texts are cut into pieces, which may share a
    sequence with no piece of their own source.  Every character is placed once.
    Null and empty texts are placed as one empty piece; a null source conflicts
    with nothing.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    total, count = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)), F.count("*")).first()
    groups = max(1, math.ceil(total / GROUP_BYTES), math.ceil(count / GROUP_ROWS))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.regexp_replace(F.lower(text), f"[{SPACE_CLASS}]+", " ")).alias("cluster"),
        text.alias("text"),
        F.pmod(F.xxhash64(F.lit(5), "doc_id", text), F.lit(groups)).alias("deal"),
    )
    return rows.groupBy("deal").applyInArrow(_pack_group(capacity), PACKS)
