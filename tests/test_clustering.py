"""Loop calling against brute-force DBSCAN and hand cases of its rules."""

from __future__ import annotations

import math

import numpy as np
import pytest

import brute
from chromaloop.operators import dbscan
from chromaloop.operators.candidates import loop_candidates
from chromaloop.plans import calling
from chromaloop.schemas import SCORES_SCHEMA

PRESET_SCHEMA = "res int, threshold double, min_dist int, eps double, min_samples int"
# Small made-up presets: one with borders possible (min_samples 4), one inclusive-radius case.
PRESETS = {
    5000: (0.8, 4, 3.0, 2),
    10000: (0.7, 5, 2.5, 3),
    25000: (0.6, 2, 1.5, 4),
}


def presets_df(spark):
    return spark.createDataFrame([(r, *p) for r, p in PRESETS.items()], PRESET_SCHEMA)


def random_scores(seed: int, n: int = 400):
    """Made-up score rows: dense blobs, NaN scores, lower-triangle rows and repeated pixels."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        res = int(rng.choice(list(PRESETS)))
        sample = str(rng.choice(["A", "B"]))
        chrom = str(rng.choice(["chr1", "chr2"]))
        cx, cy = rng.integers(0, 4) * 20, rng.integers(2, 6) * 20
        b1 = int(cx + rng.integers(0, 8))
        b2 = int(cy + rng.integers(0, 8))
        if rng.random() < 0.05:
            b1, b2 = b2, b1
        score = float(rng.random())
        if rng.random() < 0.03:
            score = float("nan")
        rows.append((sample, chrom, res, b1, b2, score))
        if rng.random() < 0.1:
            rows.append((sample, chrom, res, b1, b2, float(rng.random())))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clusters_match_brute_force(spark, seed):
    rows = random_scores(seed)
    got = calling.pixel_clusters(spark.createDataFrame(rows, SCORES_SCHEMA), presets_df(spark)).collect()
    want = brute.dbscan(rows, PRESETS)
    assert {(r.sample, r.chrom, r.res, r.bin1, r.bin2): (r.multiplicity, r.cluster) for r in got} == want


@pytest.mark.parametrize("side", [3, 7])
def test_clusters_across_blocks_match_brute_force(spark, side):
    rows = random_scores(side)
    found = dbscan.cluster_points(loop_candidates(spark.createDataFrame(rows, SCORES_SCHEMA), presets_df(spark)), side)
    got = {(r.sample, r.chrom, r.res, r.bin1, r.bin2): (r.multiplicity, r.cluster) for r in found.collect()}
    assert got == brute.dbscan(rows, PRESETS)


@pytest.mark.parametrize("seed", [4, 5])
def test_loops_match_brute_force(spark, seed):
    rows = random_scores(seed)
    got = calling.call_loops(spark.createDataFrame(rows, SCORES_SCHEMA), presets_df(spark)).collect()
    want = brute.loops(rows, PRESETS)
    def norm(t):
        return tuple(round(v, 5) if isinstance(v, float) else v for v in t)

    assert sorted(norm(tuple(r)) for r in got) == sorted(norm(t) for t in want)


def test_radius_is_inclusive(spark):
    # eps 3.0 at 5 kb: offset (3, 0) pairs, (3, 1) does not.
    rows = [("S", "chr1", 5000, 10, 30, 0.9), ("S", "chr1", 5000, 13, 30, 0.9), ("S", "chr1", 5000, 13, 60, 0.9),
            ("S", "chr1", 5000, 16, 61, 0.9)]
    pairs = calling.pixel_pairs(spark.createDataFrame(rows, SCORES_SCHEMA), presets_df(spark)).collect()
    assert [(p.a_bin1, p.a_bin2, p.b_bin1, p.b_bin2) for p in pairs] == [(10, 30, 13, 30)]


def test_repeated_pixel_makes_a_core(spark):
    # One pixel seen twice is two points: a core with min_samples 2 and a one-pixel cluster.
    rows = [("S", "chr1", 5000, 10, 30, 0.9), ("S", "chr1", 5000, 10, 30, 0.95)]
    loops = calling.call_loops(spark.createDataFrame(rows, SCORES_SCHEMA), presets_df(spark)).collect()
    assert [(l.x1, l.y1, l.score) for l in loops] == [(50000, 150000, 0.95)]


def test_border_takes_smallest_adjacent_label(spark):
    # min_samples 4 at 25 kb, eps 1.5: two clusters 2.8 bins apart share the border pixel (11, 20),
    # which has only 3 points in range (itself and one core of each cluster).
    left = [(9, 18), (9, 19), (10, 18), (10, 19)]
    right = [(12, 21), (12, 22), (13, 21), (13, 22)]
    rows = [("S", "chr1", 25000, b1, b2, 0.9) for b1, b2 in left + right + [(11, 20)]]
    got = {
        (r.bin1, r.bin2): r.cluster
        for r in calling.pixel_clusters(spark.createDataFrame(rows, SCORES_SCHEMA), presets_df(spark)).collect()
    }
    assert got[(11, 20)] == 9 * 2**32 + 18
    assert got[(13, 22)] == 12 * 2**32 + 21
    assert len(set(got.values())) == 2


def test_nan_and_lower_triangle_never_pass(spark):
    rows = [("S", "chr1", 5000, 10, 30, math.nan), ("S", "chr1", 5000, 30, 10, 0.99)]
    got = calling.candidates(spark.createDataFrame(rows, SCORES_SCHEMA), presets_df(spark)).collect()
    assert got == []


def test_unknown_resolution_is_an_error(spark):
    rows = [("S", "chr1", 3000, 10, 30, 0.9)]
    with pytest.raises(Exception, match="no calling preset"):
        calling.candidates(spark.createDataFrame(rows, SCORES_SCHEMA), presets_df(spark)).collect()
