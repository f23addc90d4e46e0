"""Loops from made-up matrix dumps, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from chromaloop.plans.dump_run import loops_from_dumps

FILES = "dump_id long, sample string, chrom string, res int, kind string, norm string, path string, written_at timestamp"
PRESETS = "res int, threshold double, min_dist int, eps double, min_samples int"


@pytest.fixture(scope="module")
def dumps(spark):
    """Squares of high signal: one at 10 kb, seen again at 25 kb, and one at 25 kb alone."""
    squares = {10_000: [(20, 60, 5)], 25_000: [(8, 24, 3), (50, 90, 3)]}
    files, lines = [], []
    for res, places in squares.items():
        pixels = [(x + a, y + b) for x, y, n in places for a in range(n) for b in range(n)]
        for kind, value in (("observed", "100"), ("oe", "100.0")):
            dump_id = len(files)
            files.append((dump_id, "s", "chr1", res, kind, "KR", f"{res}.{kind}", dt.datetime(2024, 1, 1)))
            # Every other pixel is written below the diagonal; the last line lies before the chromosome.
            text = [f"{y * res}\t{x * res}\t{value}" if (x + y) % 2 else f"{x * res} {y * res} {value}" for x, y in pixels]
            text = ["# made-up dump", *text, f"-{5 * res} {60 * res} {value}"]
            lines += [(1000 * dump_id + n, dump_id, n + 1, t) for n, t in enumerate(text)]
    files.append((9, "s", "chr2", 10_000, "observed", "KR", "unusable", dt.datetime(2024, 1, 1)))
    lines.append((9000, 9, 1, "1 2 3 4"))
    return spark.createDataFrame(files, FILES), spark.createDataFrame(lines, "line_id long, dump_id long, line_no long, text string")


def test_resolution_without_preset_is_an_error(spark, dumps):
    with pytest.raises(ValueError, match="25000"):
        loops_from_dumps(*dumps, spark.createDataFrame([(10_000, 0.9, 5, 2.0, 3)], PRESETS))
