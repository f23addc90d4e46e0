"""Density clustering (DBSCAN) of candidate pixels, block by block.

Points are collapsed to distinct pixels that carry their multiplicity, so a
repeated pixel still counts once per point.  The steps are:

1. pixels are dealt to square blocks of ``SIDE`` bins, and those within two radii of
   another block also go there: all that decides which pixels of a block are core
   (``>= min_samples`` points within ``eps``) and which cores touch them is then at hand,
2. each block clusters its own pixels, labelled by the smallest core id
   ``bin1 * 2^32 + bin2`` in sight; pixels that aren't core take the smallest label among
   the cores they touch, and everything else is noise (null label),
3. a core pixel seen by several blocks links its labels there; connected
   components (large-star / small-star) of these few links join clusters across blocks.

No step gathers a score set, a chromosome or a cluster into one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloop.functions import floor_div
from chromaloop.operators.candidates import SCORE_SET
from chromaloop.operators.components import connected_components
from chromaloop.operators.neighbours import point_density
from chromaloop.operators.tiles import whole_blocks
from chromaloop.session import cut_lineage

PIXEL = [*SCORE_SET, "bin1", "bin2"]
BLOCK = [*SCORE_SET, "bi", "bj"]
#: Side of a block in bins: at most 65,536 pixels and their border, however many points they hold.
SIDE = 256


def core_points(candidates: DataFrame) -> DataFrame:
    """Distinct candidate pixels with ``multiplicity``, ``peak``, ``n_neighbours`` and ``is_core``."""
    return point_density(candidates).withColumn("is_core", F.col("n_neighbours") >= F.col("min_samples"))


def dealt_to_blocks(candidates: DataFrame, side: int) -> DataFrame:
    """``candidates`` with ``bi`` and ``bj``, once for each block that they are in or within two radii of."""
    border = 2 * F.floor("eps").cast("long")

    def blocks(name: str) -> F.Column:
        return F.explode(F.sequence(floor_div(F.col(name) - border, side), floor_div(F.col(name) + border, side)))

    return candidates.withColumn("bi", blocks("bin1")).withColumn("bj", blocks("bin2"))


def _merged_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` pixels the smallest one that the pairs ``a``, ``b`` lead to."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (label[label] != label).any():
            label = label[label]


def _cluster_pixels(number: np.ndarray, c: dict[str, np.ndarray], eps: float, side: int):
    """Clusters pixels of some blocks with one radius: row, label, and the flags core, own, open and shared of each result."""
    radius = int(eps)
    border = 2 * radius
    span = side + 2 * border
    row, column = c["bin1"] - c["bi"] * side + border, c["bin2"] - c["bj"] * side + border
    codes = (number * span + row) * span + column
    # Pixels may come from farther away if they were dealt for a larger radius.
    held = np.flatnonzero((np.minimum(row, column) >= 0) & (np.maximum(row, column) < span))
    order = held[np.argsort(codes[held])]
    codes, row, column = codes[order], row[order], column[order]
    weight = c["multiplicity"][order]
    first, last = np.minimum(row, column), np.maximum(row, column)
    own = (first >= border) & (last < border + side)
    near = weight.copy()
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for dx in range(radius + 1):
        for dy in range(-radius if dx else 1, radius + 1):
            if dx * dx + dy * dy <= eps * eps:
                wanted = codes + dx * span + dy
                place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                a = np.flatnonzero(codes[place] == wanted)
                b = place[a]
                near[a] += weight[b]
                near[b] += weight[a]
                pairs.append(np.stack([a, b]))
    # All neighbours are at hand for pixels at most one radius outside the block.
    sure = (first >= border - radius) & (last < border + side + radius)
    core = sure & (near >= c["min_samples"][order])
    a, b = np.concatenate(pairs, axis=1)
    linked = core[a] & core[b]
    label = _merged_labels(len(codes), a[linked], b[linked])
    is_open = np.zeros(len(codes), dtype=bool)
    is_open[label[core & ~own]] = True  # goes on in another block
    shared = core & (~own | (first < border + radius) | (last >= border + side - radius))

    # Pixels that aren't core: one result for each label that they touch, if one of these is open, else the smallest.
    x, y = np.concatenate([a, b]), np.concatenate([b, a])
    touching = core[x] & ~core[y] & own[y]
    touched, by = np.unique(np.stack([y[touching], label[x[touching]]]), axis=1)
    undecided = np.zeros(len(codes), dtype=bool)
    undecided[touched[is_open[by]]] = True
    smallest = np.append(True, touched[1:] != touched[:-1])[: len(touched)]
    kept = undecided[touched] | smallest
    touched, by = touched[kept], by[kept]
    noise = own & ~core
    noise[touched] = False

    cores, noise = np.flatnonzero(core & (own | shared)), np.flatnonzero(noise)
    at = np.concatenate([cores, touched, noise])
    of = order[np.concatenate([label[cores], by, noise])]
    ids = c["bin1"][of] * (1 << 32) + c["bin2"][of]
    opened = np.concatenate([is_open[label[cores]], undecided[touched], np.zeros(len(noise), dtype=bool)])
    labels = pa.array(ids, mask=np.arange(len(at)) >= len(cores) + len(touched))
    return order[at], [labels, *map(pa.array, (core[at], own[at], opened, shared[at]))]


def _cluster_blocks(side: int, key: list[str]):
    names = ["bin1", "bin2", "bi", "bj", "eps", "min_samples", "multiplicity"]

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_blocks(batches, key):
            columns = {name: table.column(name).to_numpy() for name in names}
            for eps in np.unique(columns["eps"]):
                of_radius = np.flatnonzero(columns["eps"] == eps)
                rows, found = _cluster_pixels(number[of_radius], {k: v[of_radius] for k, v in columns.items()}, eps, side)
                result = table.drop_columns(["bi", "bj", "min_samples"]).take(pa.array(of_radius[rows]))
                for name, values in zip(["cluster", "is_core", "own", "open", "shared"], found, strict=True):
                    result = result.append_column(name, values)
                yield from result.combine_chunks().to_batches()

    return cluster


def cluster_points(candidates: DataFrame, side: int = SIDE) -> DataFrame:
    """Distinct candidate pixels with ``multiplicity``, ``peak``, ``is_core`` and ``cluster``."""
    points = (
        dealt_to_blocks(candidates.select(*PIXEL, "eps", "min_samples", "score"), side)
        .repartition(*BLOCK)
        .groupBy(*BLOCK, "bin1", "bin2", "eps", "min_samples")
        .agg(F.count(F.lit(1)).alias("multiplicity"), F.max("score").alias("peak"))
    )
    return cluster_dealt(points, BLOCK, side)


def cluster_dealt(points: DataFrame, key: list[str], side: int = SIDE, noise: bool = True) -> DataFrame:
    """Clusters of distinct pixels that lie with their whole block, named by ``key``, in one partition.

    Without ``noise``, only pixels of a cluster are returned.
    """
    points = points.select(*key, "bin1", "bin2", "eps", "min_samples", "multiplicity", "peak")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.drop("bi", "bj", "min_samples").schema)
    found = points.sortWithinPartitions(*key).mapInArrow(
        _cluster_blocks(side, key), f"{kept}, cluster long, is_core boolean, own boolean, open boolean, shared boolean"
    )
    found = cut_lineage(found if noise else found.filter("cluster is not null"), "clustered-blocks")
    seen = found.filter("shared").groupBy(*PIXEL).agg(F.collect_set("cluster").alias("ids")).filter(F.size("ids") > 1)
    links = cut_lineage(
        seen.select(*SCORE_SET, F.array_min("ids").alias("src"), F.explode("ids").alias("dst")).distinct(), "block-links"
    )
    ids = links.select(*SCORE_SET, F.col("dst").alias("cluster")).distinct()
    labels = connected_components(ids, links, SCORE_SET, "cluster")
    columns = [*PIXEL, "eps", "multiplicity", "peak", "is_core"]
    joined = (
        found.filter("own and open")
        .join(labels.hint("merge"), [*SCORE_SET, "cluster"], "left")
        .groupBy(*columns)
        .agg(F.min(F.coalesce("label", "cluster")).alias("cluster"))
    )
    return found.filter("own and not open").select(*columns, "cluster").unionByName(joined)


# Clustering functions travel to the Python workers by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
