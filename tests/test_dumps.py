"""Dump parsing rules on hand-made lines, and the one-to-one pairing of repeated keys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from chromaloop.operators import dumps as dp

FILES = "dump_id bigint, sample string, chrom string, res int, kind string, norm string, path string"
LINES = "line_id bigint, dump_id bigint, line_no bigint, text string"


def make(spark, files, lines):
    return spark.createDataFrame(files, FILES), spark.createDataFrame(
        [(i, d, n, t) for i, (d, n, t) in enumerate(lines)], LINES
    )


# Made-up dump files: a compact one with dirty lines, a wide one, one whose first data line has
# four fields, and one with comments only.
FILE_ROWS = [
    (1, "S", "chr1", 5000, "observed", "KR", "a"),
    (2, "S", "chr1", 5000, "oe", "KR", "b"),
    (3, "S", "chr2", 5000, "observed", "KR", "c"),
    (4, "S", "chr3", 5000, "observed", "KR", "d"),
]
LINE_ROWS = [
    (1, 1, "# header"),
    (1, 2, "   "),
    (1, 3, "0\t5000   2.0  "),
    (1, 4, "  # mid-file comment"),
    (1, 5, "5000.7 10000 3.8523E-01"),
    (1, 6, "bad 10000 1"),
    (1, 7, "0 5000 NaN"),
    (1, 8, "0 5000 -INF"),
    (1, 9, "0 5000"),
    (1, 10, "0 5000 NA?"),
    (1, 11, "0 5000 4.0"),
    (2, 1, "chr1 0 chr1 5000 0.5 extra"),
    (2, 2, "chr1 0 chr1 5000 0.25"),
    (2, 3, "chr1 0 chr1 5000 0"),
    (3, 1, "1 2 3 4"),
    (3, 2, "1 2 3"),
    (4, 1, "# only a comment"),
]


def test_layouts(spark):
    files, lines = make(spark, FILE_ROWS, LINE_ROWS)
    got = {r.dump_id: (r.layout, r.first_data_line, r.n_data_lines) for r in dp.detect_layouts(files, lines).collect()}
    assert got == {1: ("compact", 3, 8), 2: ("wide", 1, 3), 3: ("invalid", 1, 2), 4: ("invalid", None, 0)}


def test_parsing(spark):
    files, lines = make(spark, FILE_ROWS, LINE_ROWS)
    got = {(r.dump_id, r.line_no): (r.pos1, r.pos2, r.value) for r in dp.parse_lines(files, lines).collect()}
    assert got == {
        (1, 3): (0, 5000, 2.0),
        (1, 5): (5000, 10000, 0.38523),
        (1, 6): (0, 10000, 1.0),
        (1, 8): (0, 5000, -math.inf),
        (1, 11): (0, 5000, 4.0),
        (2, 1): (0, 5000, 0.5),
        (2, 2): (0, 5000, 0.25),
        (2, 3): (0, 5000, 0.0),
    }


def test_rejects(spark):
    files, lines = make(spark, FILE_ROWS, LINE_ROWS)
    got = {(r.dump_id, r.line_no): r.reason for r in dp.line_rejects(files, lines).collect()}
    assert got == {
        (1, 5): "fractional_position",
        (1, 6): "bad_position",
        (1, 7): "nan_value",
        (1, 9): "missing_value",
        (1, 10): "bad_value",
        (3, 1): "invalid_file",
        (3, 2): "invalid_file",
    }


def test_repeated_keys_pair_one_to_one_in_line_order(spark):
    files, lines = make(spark, FILE_ROWS, LINE_ROWS)
    got = sorted(
        (r.obs_line, r.oe_line, r.observed, r.oe) for r in dp.join_observed_oe(files, lines).collect()
    )
    # Key (0, 5000) has usable lines 3, 8 and 11 in the observed file and 1, 2, 3 in the O/E file.
    assert got == [(3, 1, 2.0, 0.5), (8, 2, -math.inf, 0.25), (11, 3, 4.0, 0.0)]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_occurrence_index_matches_row_number(spark, block):
    rows = [(k % 3, (k * 7) % 50) for k in range(50)]
    df = spark.createDataFrame(rows, "key int, line bigint")
    got = dp.occurrence_index(df, ["key"], "line", block=block)
    want = df.withColumn("occurrence", F.row_number().over(Window.partitionBy("key").orderBy("line")))
    assert sorted(map(tuple, got.select("key", "line", "occurrence").collect())) == sorted(
        map(tuple, want.select("key", "line", "occurrence").collect())
    )
