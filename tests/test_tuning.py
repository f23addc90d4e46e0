"""Calling parameters compared on score sets, against a brute-force version."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

import brute
from chromaloop.plans.tuning import compare_settings

SCORES = "sample string, chrom string, res int, bin1 long, bin2 long, score double"
PRESETS = "res int, threshold double, min_dist int, eps double, min_samples int"


def expected(rows: list[tuple], least_distance: int) -> dict:
    """(candidates, loops, mean offset) by score set and setting."""
    sets = defaultdict(list)
    for row in rows:
        sets[row[:3]].append(row)
    out = {}
    for key, own in sets.items():
        scores = sorted((r[5] for r in own if r[5] is not None and r[5] == r[5] and r[4] - r[3] >= least_distance), reverse=True)
        top = scores[math.ceil(len(scores) / 5) - 1] if scores else 2.0
        for strategy, cutoff, least in [("fixed", x, x) for x in (0.7, 0.8, 0.9, 0.97)] + [("top_share", 0.2, top)]:
            for eps in (2.5, 3.0, 3.5):
                for dense in (2, 3):
                    presets = {key[2]: (least, least_distance, eps, dense)}
                    valid = [r for r in own if r[5] is not None]
                    labels, clusters = brute.dbscan(valid, presets), defaultdict(list)
                    kept = brute.candidates(valid, presets)
                    for r in kept:
                        if (label := labels[r[:5]][1]) is not None:
                            clusters[label].append(r[3:])
                    offsets = []
                    for points in clusters.values():
                        x, y = (sum(p[k] for p in points) // len(points) for k in (0, 1))
                        best = min(points, key=lambda p: (-p[2], p[0], p[1]))
                        offsets.append(math.dist((x, y), best[:2]))
                    mean = sum(offsets) / len(offsets) if offsets else None
                    out[(*key, strategy, cutoff, eps, dense)] = (len(kept), len(clusters), mean)
    return out


def test_settings_match_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for sample, res in (("a", 5000), ("a", 10000), ("b", 5000)):
        for _ in range(260):
            x, gap = int(rng.integers(0, 25)), int(rng.integers(-3, 22))
            score = float(rng.choice([math.nan, round(rng.random(), 2), 0.7 + 0.3 * rng.random()], p=[0.02, 0.6, 0.38]))
            rows.append((sample, "chr1", res, x, x + gap, score))
        rows += rows[-9:]  # repeated pixels
    rows += [("low", "chr1", 5000, i, i + 30, 0.25) for i in range(7)]  # all tie, and none passes a fixed cutoff
    rows += [("none", "chr2", 5000, 1, 30, math.nan), ("none", "chr2", 5000, 2, 30, None), ("none", "chr2", 5000, 9, 9, 1.0)]
    presets = spark.createDataFrame([(r, 0.5, 4, 1.0, 9) for r in (5000, 10000)], PRESETS)
    found = compare_settings(spark.createDataFrame(rows, SCORES), presets).collect()
    wanted = expected(rows, 4)
    assert len(found) == len(wanted) == 5 * 30
    for r in found:
        candidates, loops, offset = wanted[tuple(r[:7])]
        assert (r.n_candidates, r.n_loops) == (candidates, loops), r
        assert r.mean_offset == (None if offset is None else pytest.approx(offset)), r
    assert {r.n_candidates for r in found if r.sample == "low"} == {0, 7}


def test_no_scores_give_no_settings(spark):
    presets = spark.createDataFrame([(5000, 0.5, 4, 1.0, 9)], PRESETS)
    assert compare_settings(spark.createDataFrame([], SCORES), presets).isEmpty()
