"""The whole run on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from chromaloop.jobs.requests import default_store
from chromaloop.operators.dumps import anchors, is_fractional

CONTACTS = "sample string, chrom1 string, pos1 long, chrom2 string, pos2 long, value double, batch_id long, loaded_at timestamp"
REQUESTS = (
    "request_id long, sample string, chrom string, resolutions array<int>, norm string, model string, tolerance long, "
    "requested_at timestamp"
)
NOW = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def inputs(spark):
    """Even background contacts with one dense patch 0.4 Mb and one 3 Mb off the diagonal."""
    rows = [("s", "chr1", i * 10_000, "chr1", (i + d) * 10_000, 1.0) for i in range(400) for d in range(0, 360, 6) if i + d < 400]
    for first, second in ((50, 90), (20, 320)):
        rows += [
            ("s", "chr1", (first + a) * 10_000, "chr1", (second + b) * 10_000, 60.0) for a in range(5) for b in range(5)
        ]
    contacts = spark.createDataFrame([(*r, 1, NOW) for r in rows], CONTACTS)
    sizes = spark.createDataFrame([("chr1", 4_000_000)], "chrom string, length long")
    presets = spark.createDataFrame(
        [(10_000, 0.9, 5, 2.0, 3)], "res int, threshold double, min_dist int, eps double, min_samples int"
    )
    return contacts, sizes, presets


def request(spark, model: str, norm: str = "VC"):
    return spark.createDataFrame([(1, "s", "chr1", [10_000], norm, model, None, NOW)], REQUESTS)


def test_huge_positions_are_not_fractional(spark):
    rows = spark.createDataFrame([("1e30",), ("5000.7",), ("5000",), ("bad",)], "t string")
    assert [r.f for r in rows.select(is_fractional(F.col("t")).alias("f")).collect()] == [False, True, False, False]


def test_matrix_of_negative_bins_has_no_anchors(spark):
    extent = spark.createDataFrame([("s", "chr1", 10_000, "VC", -300, 1)], "sample string, chrom string, res int, norm string, max_bin long, n_rows long")
    assert anchors(extent).count() == 0


def test_result_store_is_the_same_for_every_session(spark):
    assert default_store(spark, "/data").startswith(spark.sparkContext.getConf().get("spark.checkpoint.dir") + "/chromaloop")
