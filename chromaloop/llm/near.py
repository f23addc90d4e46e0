"""Near-duplicate documents by compressed MinHash registers, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles.  Two documents are
linked when the intersection of their sets is at least 75 % of the union, and
connected documents form a component.

1. One pass over the texts gives each document a digest of its set and 128
   registers.  A register keeps the leading-zero count and the next ten bits of
   the smallest value of one hash function over the set, 16 bits in all.
2. Documents with equal sets collapse to the one with the smallest id, so a
   text copied a million times takes part once.
3. Four adjoining registers are one 64-bit band key.  Documents that share a
   band key fall into one neighbourhood (connected by a star per key, never by
   all pairs).  A linked pair shares none of the 32 keys with probability
   (1 - 0.75^4)^32, about five in a million.
4. Each neighbourhood is searched on whole sets: a document taken from the
   queue is compared with the documents not yet reached, first by the Jaccard
   estimate of the registers, corrected for registers that agree by chance,
   then exactly.  Only links that reach a new document are returned.
   Neighbourhoods beyond ``BLOCK_SHINGLES`` are cut into blocks, and every
   pair of blocks is searched, so memory stays bounded and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloop.llm.words import mix, shingle_sets
from chromaloop.operators.components import connected_components
from chromaloop.session import cut_lineage

REGISTERS = 128
BAND_REGISTERS = 4
MANTISSA_BITS = 10
#: Chance that a register of two unrelated sets of equal size agrees, by 2^-MANTISSA_BITS.
CHANCE = 0.17
#: Shingles of one block of a neighbourhood: 8 bytes each, two blocks in a task at once.
BLOCK_SHINGLES = 4_000_000
#: Pairs whose estimate lies this far under the threshold (over four standard errors) aren't confirmed.
MARGIN = 0.17

_rng = np.random.default_rng(7)
_MULTIPLY = _rng.integers(0, 1 << 31, REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_ADD = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)[:, None]

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading-zero count and mantissa of the smallest hash value, per hash function."""
    low = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 1024):
        np.minimum(low, (x[at : at + 1024] * _MULTIPLY + _ADD).min(axis=1), out=low)
    exponent = np.frexp(low.astype(np.float64))[1]  # bits up to the leading one
    wide = low.astype(np.uint64) << (np.uint64(33) - exponent.astype(np.uint64))  # leading one at bit 32
    mantissa = (wide >> np.uint64(32 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    return ((32 - exponent).astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one document's registers against rows of others."""
    chance = CHANCE * 2.0**-MANTISSA_BITS
    return np.maximum(0, ((others == one).mean(axis=1) - chance) / (1 - chance))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, a, b, bands = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            a.append(int(s.sum()))
            b.append(int(mix(s ^ np.uint64(0x51ED270B76A4E3C5)).sum()))
            bands.append(registers(s).view(np.int64) if len(s) else np.zeros(0, dtype=np.int64))
        at = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        flat = np.concatenate([*bands, np.zeros(0, dtype=np.int64)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(a, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(b, dtype=np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(at), pa.array(flat)),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def search_links(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some documents: each link reaches one document more."""
    links, left, queue = [], np.argsort(ids, kind="stable"), []
    sizes = np.array([len(s) for s in sets])
    while len(left) or queue:
        if not queue:
            queue, left = [left[0]], left[1:]
        one = queue.pop()
        if not len(left):
            break
        least, most = np.minimum(sizes[left], sizes[one]), np.maximum(sizes[left], sizes[one])
        near = np.flatnonzero(100 * least >= percent * most)
        near = near[estimate(sketches[one], sketches[left[near]]) >= percent / 100 - MARGIN]
        found = np.zeros(len(left), dtype=bool)
        for at in range(0, len(near), 256):
            part = near[at : at + 256]
            other = np.concatenate([sets[i] for i in left[part]])
            spot = np.searchsorted(sets[one], other)
            spot[spot == sizes[one]] = 0
            starts = np.concatenate([[0], np.cumsum(sizes[left[part]])[:-1]])
            shared = np.add.reduceat(sets[one][spot] == other, starts, dtype=np.int64)
            union = sizes[one] + sizes[left[part]] - shared
            found[part] = 100 * shared >= percent * union
        links += [(int(ids[one]), int(ids[i])) for i in left[found]]
        queue += list(left[found])
        left = left[~found]
    return links


def _links_of(percent: int):
    def links(group: pa.Table) -> pa.Table:
        sets = [s for chunk in group.column("text").chunks for s in shingle_sets(chunk)]
        full = [i for i, s in enumerate(sets) if len(s)]
        sets = [sets[i] for i in full]
        ids = group.column("doc_id").to_numpy()[full]
        found = search_links(ids, sets, np.stack([registers(s) for s in sets]), percent) if full else []
        return pa.table(
            {"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())}
        )

    return links


def pairs_of_blocks(members: DataFrame, limit: int) -> DataFrame:
    """Deals the members (id, label, weight) of each label to tasks: id, label, low, high.

    A label whose weights add up to more than ``limit`` is cut into blocks, and a
    task (label, low, high) gets two of them, so every two members meet in some
    task and no task holds much more than twice the limit.
    """
    blocks = members.groupBy("label").agg(F.ceil(F.sum("weight") / limit).alias("n_blocks"))
    dealt = members.join(blocks, "label").select(
        "id",
        "label",
        F.pmod(F.xxhash64("id"), "n_blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other"),
    )
    return dealt.select("id", "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links, its own
    included, and ``kept`` marks the document that has it.  Texts without words,
    and null texts, have no shingles, are linked with nothing and stay.  Rows
    with equal texts always share a component.  A row without doc_id takes the
    component of the documents with its set and is kept only if there are none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch, SKETCH), "sketches")
    copies = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"))
    )
    first = sketches.join(
        copies.select("set_a", "set_b", F.col("first_id").alias("doc_id")), ["set_a", "set_b", "doc_id"], "left_semi"
    )
    keys = first.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.min("doc_id").alias("src"), F.max("doc_id").alias("last"))
    stars = keys.join(shared.filter("src < last"), ["band", "key"]).filter("src < doc_id")
    stars = cut_lineage(stars.select("src", F.col("doc_id").alias("dst")).distinct(), "shared-bands")
    members = stars.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    hoods = cut_lineage(connected_components(members, stars, []), "neighbourhoods")

    weights = hoods.join(first.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("weight")), "id")
    placed = pairs_of_blocks(weights, BLOCK_SHINGLES).withColumnRenamed("id", "doc_id")
    links = (
        texts.join(placed, "doc_id")
        .groupBy("label", "low", "high")
        .applyInArrow(_links_of(percent), "src long, dst long")
    )
    found = connected_components(members, cut_lineage(links, "links"), [])
    components = copies.select("set_a", "set_b", "first_id").join(
        found.select(F.col("id").alias("first_id"), "label"), "first_id", "left"
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("label", "first_id")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("bands")
        .join(components, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
