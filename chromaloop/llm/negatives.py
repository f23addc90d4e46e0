"""Hard negatives for contrastive training, from blocks of vectors with zone maps.

For an anchor, its positives are the rows of its label with the highest inner
products, and the hard negatives of a positive are the best-scoring rows of other
labels whose score lies in a window under the positive's.

1. All vectors are put in order along a Hilbert curve, so that neighbours in space
   mostly adjoin, and cut into blocks.  A block is one row of a Parquet table, and its
   zone map holds the least and largest value of each dimension.
2. Anchors are grouped along the same curve.  Each group first reads the blocks that its own
   anchors lie in, which narrows every window from below: a row that scores less than
   what was found there can't be in the result.
3. Interval arithmetic on the zone maps bounds the scores of an anchor with all
   rows of a block.  A group reads the blocks whose bounds meet a window of one of its anchors, and no others.

The bounds never leave out a row that belongs to the result, so results are exact.
They spare work where vectors form clusters, and none where they point evenly in all directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromaloop.functions import floor_div
from chromaloop.llm.merkle import numbered
from chromaloop.session import cut_lineage

BLOCK_ROWS = 1024
#: Anchors of one group, blocks that a task reads for it, and zone maps that a task looks through for it.
GROUP_ANCHORS, LOT_BLOCKS, PAGE_ZONES = 512, 16, 4096
#: Bits of a coordinate on the Hilbert curve.
GRID_BITS = 4
#: Larger values count as this one, so that scores of up to 4096 dimensions stay exact in a double.
LARGEST = 1 << 20
#: Bounds of a window that is open to both sides.
OPEN = 1 << 62

FOUND = "anchor_id long, positive_id long, score long, vec_id long"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place on a Hilbert curve of each column of ``cells`` (dimensions x points), as sortable bytes.

    The transform flips and exchanges coordinates from the highest bit down and then takes
    their Gray code (J. Skilling, Programming the Hilbert curve, 2004).
    """
    x = cells.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        below = np.uint32((1 << bit) - 1)
        for row in x:
            upper = (row >> np.uint32(bit) & np.uint32(1)).astype(bool)
            swapped = np.where(upper, np.uint32(0), (x[0] ^ row) & below)
            row ^= swapped
            x[0] ^= np.where(upper, below, swapped)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], dtype=np.uint32)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> np.uint32(bit) & np.uint32(1), np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= turned
    planes = np.concatenate([(x >> np.uint32(bit) & np.uint32(1)).astype(np.uint8) for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes, axis=0).T]


def _with_keys(dimensions: int, largest: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            vectors = np.zeros((len(sizes), dimensions), dtype=np.int32)
            vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
            cells = (vectors.T.astype(np.int64) + largest) * (1 << GRID_BITS) // (2 * largest + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array(hilbert_keys(cells, GRID_BITS) if dimensions else [b""] * len(sizes), pa.binary()),
                    pa.array([v.tobytes() for v in vectors], pa.binary()),
                ],
                names=["vec_id", "label", "key", "vector"],
            )

    return keyed


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Vectors that were packed as bytes, one per row, as doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32).reshape(rows, -1).astype(np.float64)


def _block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist()), dtype=np.int32).reshape(len(rows), -1)
    ids, labels = (rows.column(c).to_numpy().tobytes() for c in ("vec_id", "label"))
    packed = [ids, labels, vectors.tobytes(), vectors.min(axis=0).tobytes(), vectors.max(axis=0).tobytes()]
    return pa.table([pa.array([key[0].as_py()])] + [pa.array([p], pa.binary()) for p in packed], names=BLOCK_COLUMNS)


BLOCK_COLUMNS = ["block", "ids", "labels", "vectors", "low", "high"]


def best_in_windows(
    scores: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """(window, column) of the ``most`` highest allowed scores inside each window; of ties the first columns."""
    n = scores.shape[1]
    rank = scores.astype(np.int64) * n + np.arange(n - 1, -1, -1)
    rank[~(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))] = -OPEN * 2
    best = np.argpartition(rank, n - most, axis=1)[:, n - most :] if most < n else np.broadcast_to(np.arange(n), rank.shape)
    window, place = np.nonzero(np.take_along_axis(rank, best, axis=1) > -OPEN * 2)
    return window, best[window, place]


def _search(same_label: bool, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Best rows of some blocks for each window of a group of anchors."""

    def search(windows: pa.Table, blocks: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), dtype=np.int64)]
        if len(windows) and len(blocks):
            anchor, slot, label, low, high = (
                windows.column(c).to_numpy() for c in ("anchor_id", "positive_id", "label", "low", "high")
            )
            _, first, of_anchor = np.unique(anchor, return_index=True, return_inverse=True)
            vectors = _matrix(windows.column("vector").take(pa.array(first)), len(first))
            for block in blocks.to_pylist():
                ids, labels = (np.frombuffer(block[c], dtype=np.int64) for c in ("ids", "labels"))
                rows = np.frombuffer(block["vectors"], dtype=np.int32).reshape(len(ids), -1).astype(np.float64)
                allowed = (label[:, None] == labels) == same_label
                allowed &= anchor[:, None] != ids
                scores = (vectors @ rows.T)[of_anchor]
                window, row = best_in_windows(scores, allowed, low, high, most)
                found.append(np.stack([anchor[window], slot[window], scores[window, row].astype(np.int64), ids[row]]))
        columns = np.concatenate(found, axis=1)
        order = np.lexsort([columns[3], -columns[2], columns[1], columns[0]])
        columns = columns[:, order]
        new = np.any(np.diff(columns[:2], axis=1, prepend=np.full((2, 1), -OPEN)) != 0, axis=0)
        starts = np.flatnonzero(new)
        place = np.arange(columns.shape[1]) - np.repeat(starts, np.diff(np.append(starts, columns.shape[1])))
        return pa.table(list(columns[:, place < most]), names=["anchor_id", "positive_id", "score", "vec_id"])

    return search


def _choose(windows: pa.Table, zones: pa.Table) -> pa.Table:
    """Blocks whose zone maps let a row score inside a window."""
    if not len(windows) or not len(zones):
        return pa.table({"group": pa.array([], pa.int64()), "block": pa.array([], pa.int64())})
    vectors = _matrix(windows.column("vector"), len(windows))
    least, largest = (_matrix(zones.column(c), len(zones)) for c in ("low", "high"))
    ups, downs = np.maximum(vectors, 0), np.minimum(vectors, 0)
    highest, lowest = ups @ largest.T + downs @ least.T, ups @ least.T + downs @ largest.T
    low, high = (windows.column(c).to_numpy()[:, None] for c in ("low", "high"))
    chosen = np.flatnonzero(np.any((highest >= low) & (lowest <= high), axis=0))
    blocks = zones.column("block").take(pa.array(chosen))
    return pa.table({"group": pa.repeat(windows.column("group")[0], len(chosen)), "block": blocks})


def _best(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _read(windows: DataFrame, pairs: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """Best rows for every window among the blocks that ``pairs`` (group, block) name for its group."""
    lot = floor_div(F.col("block"), LOT_BLOCKS).alias("lot")
    windows_of = windows.join(pairs.select("group", lot).distinct(), "group").groupBy("group", "lot")
    named = pairs.select(F.col("group").alias("reader"), F.col("block").alias("read"), lot)
    blocks_of = named.join(blocks, F.col("read") == F.col("block")).select("reader", "lot", "ids", "labels", "vectors")
    found = windows_of.cogroup(blocks_of.groupBy("reader", "lot")).applyInArrow(_search(same_label, most), FOUND)
    return _best(found, most)


def search_windows(windows: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows inside each window: anchor_id, positive_id, score, vec_id, rank.

    ``windows`` has group and home (the anchor's own block), anchor_id,
    positive_id, label, vector, and low and high, the bounds of the score.
    """
    windows = cut_lineage(windows, "windows")
    home = windows.select("group", F.col("home").alias("block")).distinct()
    reached = (
        _read(windows, home, blocks, same_label, most)
        .groupBy("anchor_id", "positive_id")
        .agg(F.min("score").alias("reached"), F.count("*").alias("n"))
        .filter(F.col("n") == most)
        .drop("n")
    )
    narrowed = cut_lineage(
        windows.join(reached, ["anchor_id", "positive_id"], "left")
        .withColumn("low", F.greatest("low", "reached"))
        .drop("reached"),
        "narrowed-windows",
    )
    pages, groups = (
        t.agg(F.coalesce(F.max(c), F.lit(-1))).first()[0] + 1
        for t, c in ((blocks.select(floor_div(F.col("block"), PAGE_ZONES).alias("page")), "page"), (windows, "group"))
    )
    if not pages * groups:
        return _read(narrowed, home, blocks, same_label, most)
    every_page, every_group = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (pages, groups))
    zones = blocks.select("block", "low", "high", floor_div(F.col("block"), PAGE_ZONES).alias("page"), every_group.alias("group"))
    pairs = (
        narrowed.withColumn("page", every_page)
        .groupBy("group", "page")
        .cogroup(zones.groupBy("group", "page"))
        .applyInArrow(_choose, "group long, block long")
    )
    return _read(narrowed, cut_lineage(pairs, "chosen-blocks"), blocks, same_label, most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """One row per anchor, positive and negative: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and vector (whole numbers); ``is_anchor`` is a condition on
    vec_id.  A negative scores between ``least_percent`` and ``most_percent`` of its positive's score.
    Ties go to the smaller vec_id.  Rows with a null in any of the three columns, or inside the vector, take no part.  Of
    rows that share a vec_id the one with the smallest label, then vector, counts.
    Missing last components of shorter vectors count as 0.  Anchors without positives, and
    positives without negatives, give no rows.
    """
    usable = vectors.filter("vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)")
    kept = F.transform(F.col("vector"), lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = cut_lineage(
        usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), kept.alias("vector")).alias("one"))
        .groupBy("vec_id")
        .agg(F.min("one").alias("one"))
        .select("vec_id", "one.*"),
        "vectors",
    )
    extent = rows.agg(
        F.max(F.size("vector")), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    ).first()
    keyed = rows.mapInArrow(_with_keys(extent[0] or 0, extent[1] or 0), "vec_id long, label long, key binary, vector binary")
    placed = numbered(keyed.withColumn("all", F.lit(0)), "all", ["key", "vec_id"]).withColumn(
        "block", floor_div(F.col("place"), BLOCK_ROWS)
    )
    blocks = cut_lineage(
        placed.select("block", "vec_id", "label", "vector")
        .groupBy("block")
        .applyInArrow(_block, "block long, ids binary, labels binary, vectors binary, low binary, high binary"),
        "vector-blocks",
    )
    anchors = numbered(placed.filter(is_anchor).drop("place", "size"), "all", ["key", "vec_id"]).select(
        floor_div(F.col("place"), GROUP_ANCHORS).alias("group"),
        F.col("block").alias("home"),
        F.col("vec_id").alias("anchor_id"),
        "label",
        "vector",
    )
    anchors = cut_lineage(anchors, "anchors")
    anyone = {"positive_id": F.lit(0).cast("long"), "low": F.lit(-OPEN), "high": F.lit(OPEN)}
    chosen = cut_lineage(
        search_windows(anchors.withColumns(anyone), blocks, True, positives).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    windows = anchors.join(chosen, "anchor_id").withColumns(
        {
            "low": -floor_div(-F.col("positive_score") * least_percent, 100),
            "high": floor_div(F.col("positive_score") * most_percent, 100),
        }
    )
    return (
        search_windows(windows.drop("positive_score"), blocks, False, negatives)
        .join(chosen, ["anchor_id", "positive_id"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
