"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves.  Within a group (a source of documents) they stand in a fixed
order; every run of ``arity`` adjoining nodes becomes one node of the next level,
the digest of theirs, until one is left: the group's subroot.  The subroots, in the order of
their groups, form a tree in the same way, whose top is the root.

A level is one table.  It is joined to itself on the computed index of each
sibling: the node's own place in its run, shifted by one, by two and so on.  A
node then knows the digests to its left and right, which is its step of the proof,
and the first node of each run emits the parent.  All groups climb together, so a group
that holds a third of all rows is spread over tasks like any other.  On the
way down each node hands its steps to its children, and proofs travel with a
third of the rows at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromaloop.session import cut_lineage

ARITY = 3


def digest(*parts: Column) -> Column:
    """SHA-256 of some texts written one after the other, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that values can't run into each other."""
    texts = [v.cast("string") for v in values]
    return digest(
        *[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    )


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, which counts from 0 within a group, and ``size``, the group's rows.

    A sorting job deals the rows to tasks by range and each task counts its own;
    the counts of all tasks, a few numbers each, then say where each one starts.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    counted = cut_lineage(
        ranged.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "in-order"
    )
    parts = counted.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        group, "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("size")
    )
    return counted.join(starts, [group, "part"]).select(
        *rows.columns, (F.col("start") + F.col("at") - F.col("first")).alias("place"), "size"
    )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of their run to the left and right, each in order and written together."""
    others = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "node")
    slot = F.col("place") % arity
    joined = nodes
    for shift in range(1, arity):
        own = others.withColumnRenamed("node", f"_{shift}")
        sibling = F.col("place") - slot + (slot + shift) % arity
        joined = joined.join(own, (F.col("tree") == F.col("_tree")) & (sibling == F.col("_place")), "left").drop("_tree", "_place")
    # Shifts that stay within the run lead to the right, the others around to its start.
    right = [F.when(slot + s < arity, F.col(f"_{s}")) for s in range(1, arity)]
    left = [F.when(slot + s >= arity, F.col(f"_{s}")) for s in range(1, arity)]
    return joined.select(*nodes.columns, F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))


def climb(leaves: DataFrame, arity: int = ARITY) -> tuple[DataFrame, DataFrame]:
    """Trees over ``leaves`` (tree, place, size, node, row): the rows as tree, row, top and path, and the tops.

    ``top`` is the digest that is left of the row's tree, and ``path`` holds the
    digests beside the row's ancestors, from the leaf upwards.  The second table has tree
    and node, one row for each tree.
    """
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels = [cut_lineage(_with_siblings(leaves, arity), "merkle-leaves")]
    while most > arity:
        parents = levels[-1].filter((F.col("place") % arity == 0) & (F.col("size") > arity)).select(
            "tree",
            F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            digest(F.col("node"), F.col("right")).alias("node"),
        )
        levels.append(cut_lineage(_with_siblings(parents, arity), "merkle-level"))
        most = -(-most // arity)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    # The last run of a tree gives its top; a tree of one leaf has no runs.
    own_top = F.when(F.col("size") == 1, F.col("node")).when(
        F.col("size") <= arity, digest(F.col("left"), F.col("node"), F.col("right"))
    )
    own_step = F.when(F.col("size") == 1, no_steps).otherwise(F.array(F.struct("left", "right")))
    known = None
    for level in reversed(levels):
        rows = level.select("tree", "place", *(["row"] if level is levels[0] else []), own_top.alias("top"), own_step.alias("path"))
        if known is not None:
            above = known.select("tree", F.col("place").alias("parent"), F.col("top").alias("above"), F.col("path").alias("steps"))
            rows = (
                rows.withColumn("parent", F.floor(F.col("place") / arity))
                .join(above, ["tree", "parent"], "left")
                .withColumns({"top": F.coalesce("top", "above"), "path": F.concat("path", F.coalesce("steps", no_steps))})
                .drop("parent", "above", "steps")
            )
        known = rows
    ends = [level.filter((F.col("place") == 0) & (F.col("size") <= arity)).select("tree", own_top.alias("node")) for level in levels]
    return known.drop("place"), reduce(DataFrame.unionByName, ends)


def merkle_proofs(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf", arity: int = ARITY) -> DataFrame:
    """``rows`` with subroot, root and path, the proof that the digest in column ``leaf`` belongs to the root.

    Leaves stand in the order of the columns ``order`` (nulls first), then of their digests, so rows
    that repeat another have equal digests and any order of them gives the same tree.  Groups stand in the order
    of their names in UTF-8, null first; a null group is one of its own.  An empty table has no
    root and gives no rows.  Columns of ``rows`` named subroot, root or path are replaced.
    """
    name = F.col(group).cast("string")
    packed = rows.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
        *[F.col(c).alias(f"by_{i}") for i, c in enumerate(order)],
        F.col(leaf).alias("node"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
    )
    leaves = numbered(packed, "tree", [*[f"by_{i}" for i in range(len(order))], "node"])
    within, subroots = climb(leaves.select("tree", "place", "size", "node", "row"), arity)
    of_all = numbered(subroots.select(F.lit("").alias("all"), "tree", "node"), "all", ["tree"]).select(
        F.col("all").alias("tree"), "place", "size", "node", F.struct("tree").alias("row")
    )
    above = cut_lineage(climb(of_all, arity)[0], "merkle-root").select(
        F.col("row.tree").alias("tree"), F.col("top").alias("root"), F.col("path").alias("above")
    )
    kept = [F.col(f"row.`{c}`").alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return within.join(above, "tree").select(
        *kept, F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("path")
    )


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path: the tree's own only for the original leaf."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all digests of a path, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
