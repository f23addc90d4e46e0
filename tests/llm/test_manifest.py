"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chromaloop.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, size long, path string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_sha(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree_of(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a tree and the digests beside each leaf's ancestors."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + arity, len(nodes))) for a in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [sha(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple], arity: int) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, source, text, *_ in rows:
        groups[source].append((doc_id is not None, doc_id or 0, row_sha(doc_id, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf for *_, leaf in sorted(groups[s])], arity) for s in names}
    root, above = tree_of([trees[s][0] for s in names], arity)
    return sorted(
        (leaf, trees[s][0], root, path + over)
        for s, over in zip(names, above, strict=True)
        for (*_, leaf), path in zip(sorted(groups[s]), trees[s][1], strict=True)
    )


def proofs(table, arity: int):
    leaf = merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    return merkle.merkle_proofs(table.withColumn("leaf", leaf), "source", ["doc_id"], arity=arity)


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a source with a third of them, sources of one, null ids, sources and texts, and a repeated row."""
    out = [(i, "hot" if i % 3 == 0 else f"s{i % 7}", f"text {i}") for i in range(60)]
    out += [(100, None, None), (101, None, ""), (102, "é", "x\n" * 20_000), (None, "z", "no id"), (5, "s5", "text 5")]
    return [(*r, "clash", 1, "clash") for r in out]


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_equal_a_plain_tree(spark, rows, arity):
    got = proofs(spark.createDataFrame(rows, SCHEMA), arity).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == expected(rows, arity)
    assert {(r.tree, r.size) for r in got} == {("clash", 1)}


def test_only_the_original_leaf_leads_to_the_root(spark, rows):
    other = merkle.row_digest(F.col("doc_id"), F.col("source"), F.concat("text", F.lit(".")))
    for r in (
        proofs(spark.createDataFrame(rows, SCHEMA), 3)
        .select(
            "root",
            merkle.folded_root(F.col("leaf"), F.col("path")).alias("own"),
            merkle.folded_root(other, F.col("path")).alias("other"),
            "text",
        )
        .collect()
    ):
        assert r.own == r.root and (r.text is None or r.other != r.root)


def test_one_row_and_no_row(spark):
    one = proofs(spark.createDataFrame([(1, "a", "b", "", 0, "")], SCHEMA), 3).collect()
    assert [(r.subroot, r.root, r.path) for r in one] == [(row_sha(1, "a", "b"), row_sha(1, "a", "b"), [])]
    assert proofs(spark.createDataFrame([], SCHEMA), 3).count() == 0
