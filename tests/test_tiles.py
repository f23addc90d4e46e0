"""Tile windows, scoring with stand-in models and stitching."""

from __future__ import annotations

import numpy as np
import pytest

from chromaloop.operators import tiles

PIXELS = "sample string, chrom string, res int, bin1 bigint, bin2 bigint, ratio double"


def test_window_assignment_examples(spark):
    df = spark.createDataFrame([("S", "c", 5000, 10, 20, 1.0), ("S", "c", 5000, 70, 130, 1.0)], PIXELS)
    got = sorted((r.bin1, r.ti, r.tj) for r in tiles.tile_assignments(df.drop("ratio")).collect())
    assert got == [(10, 0, 0), (70, 0, 1), (70, 0, 2), (70, 1, 1), (70, 1, 2)]


def pixels(spark, seed: int, n: int, reach: int = 220, width: int = 300):
    """Made-up pixels on and above the diagonal as a table and as a dictionary."""
    rng = np.random.default_rng(seed)
    rows = {}
    for i, d in zip(rng.integers(0, width, n), rng.integers(0, reach, n), strict=True):
        rows[int(i), int(i + d)] = float(rng.random() * 3) if rng.random() > 0.05 else None
    return spark.createDataFrame([("S", "c", 5000, *at, v) for at, v in rows.items()], PIXELS), rows


def dense_scores(rows: dict, model, band: int = 1 << 30) -> dict:
    """Every window of the whole mirrored matrix through the model, averaged per pixel."""
    side = max(j for _, j in rows) + 129
    whole = np.zeros((side, side))
    rows = {at: v for at, v in rows.items() if at[1] - at[0] <= band}
    for (i, j), v in rows.items():
        whole[i, j] = whole[j, i] = v or 0.0
    total, count = np.zeros((side, side)), np.zeros((side, side))
    for ti in range(side // 64):
        for tj in range(side // 64):
            part = np.s_[ti * 64 : ti * 64 + 128, tj * 64 : tj * 64 + 128]
            if whole[part].shape == (128, 128) and abs(ti - tj) * 64 <= band:
                total[part] += model(whole[part][None])[0]
                count[part] += 1
    return {at: total[at] / count[at] for at in rows}


def assert_same(table, expected: dict) -> None:
    got = {(r.bin1, r.bin2): r.score for r in table.collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
