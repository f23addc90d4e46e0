"""Hard negatives against all pairs of rows, and the curve that orders the vectors."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from chromaloop.llm import negatives

SCHEMA = "vec_id long, label int, vector array<long>, block long, low string"


def expected(rows: list[tuple]) -> set[tuple]:
    """Every anchor (ids divisible by 5) compared with every row."""
    best: dict[int, tuple] = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and None not in vector:
            best[i] = min(best.get(i, (label, vector)), (label, vector))
    out = set()
    for a in (i for i in best if i % 5 == 0):
        scores = sorted(
            (-sum(x * y for x, y in zip(best[a][1], v, strict=False)), i, label) for i, (label, v) in best.items() if i != a
        )
        for p_score, p, _ in [s for s in scores if s[2] == best[a][0]][:5]:
            window = [s for s in scores if s[2] != best[a][0] and 50 * -p_score <= 100 * -s[0] <= 95 * -p_score]
            out |= {(a, p, rank, n, -p_score, -score) for rank, (score, n, _) in enumerate(window[:3], 1)}
    return out


def mined(table) -> list[tuple]:
    return [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]


def test_result_equals_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.integers(-200, 200, (6, 8))
    # Made-up vectors in clusters; a third repeats one vector, which makes ties.
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.integers(-30, 30, 8)).tolist(), 0, "x") for i in range(240)]
    rows += [(300 + i, i % 3, centres[0].tolist(), 0, "x") for i in range(120)]
    rows += [rows[0], (1, 9, [1] * 8, 0, "x"), (900, None, [1] * 8, 0, "x"), (901, 1, None, 0, "x"), (None, 1, [1] * 8, 0, "x")]
    rows += [(905, 1, [None] * 8, 0, "x"), (910, 1, [], 0, "x"), (915, 1, [7, 7], 0, "x")]
    for name, size in (("BLOCK_ROWS", 16), ("GROUP_ANCHORS", 8), ("LOT_BLOCKS", 2), ("PAGE_ZONES", 4)):
        monkeypatch.setattr(negatives, name, size)
    got = mined(spark.createDataFrame(rows, SCHEMA))
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_blocks_out_of_reach_are_not_chosen():
    import pyarrow as pa

    def packed(*vectors):
        return pa.array([np.array(v, dtype=np.int32).tobytes() for v in vectors], pa.binary())

    windows = pa.table({"group": [4], "vector": packed([10, -1]), "low": [50], "high": [90]})
    # Scores of the three blocks lie in 48..49, 40..61 and 91..102.
    zones = pa.table(
        {"block": [0, 1, 2], "low": packed([5, 1], [5, -1], [9, -2]), "high": packed([5, 2], [6, 10], [10, -1])}
    )
    assert negatives._choose(windows, zones).to_pylist() == [{"group": 4, "block": 1}]


def test_no_rows_and_no_anchors(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(1, 1, [1], 0, ""), (2, 1, [1], 0, "")], SCHEMA)) == []


def test_neighbours_on_the_curve_adjoin_in_space():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions))).T
        keys = negatives.hilbert_keys(cells, bits)
        assert len(set(keys)) == cells.shape[1]
        along = cells[:, sorted(range(len(keys)), key=keys.__getitem__)]
        assert (np.abs(np.diff(along, axis=1)).sum(axis=0) == 1).all()
