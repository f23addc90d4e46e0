"""Joins of tables that grow with the input never gather one of them on the driver, however small its file is."""

import pytest
from pyspark.sql import functions as F
from chromaloop.plans import calling
from chromaloop.plans.resume import stored_loops

PRESETS = "res int, threshold double, min_dist int, eps double, min_samples int"


@pytest.fixture(scope="module")
def scores(spark):
    """Two clusters of three pixels and a pixel of its own."""
    pixels = [(b, b + 20) for b in (10, 11, 12, 40, 41, 42, 90)]
    return spark.createDataFrame(
        [("s", "chr1", 5000, x, y, 0.9) for x, y in pixels],
        "sample string, chrom string, res int, bin1 long, bin2 long, score double",
    )


@pytest.fixture(scope="module")
def presets(spark):
    return spark.createDataFrame([(5000, 0.8, 4, 3.0, 2)], PRESETS)


def broadcasts(df) -> int:
    """Joins of the plan that broadcast a side."""
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_clustered_pixels_are_not_broadcast(scores, presets):
    clusters = calling.pixel_clusters(scores, presets)
    assert broadcasts(clusters) == 0
    assert clusters.agg(F.count("cluster"), F.countDistinct("cluster"), F.count("*")).first()[:] == (6, 2, 7)


def test_called_loops_are_not_broadcast(scores, presets):
    loops = calling.call_loops(scores, presets)
    assert broadcasts(loops) == 0
    assert sorted(r.x1 for r in loops.collect()) == [55000, 205000]


def test_clustering_counts_broadcast_score_sets_at_most(scores, presets):
    stats = calling.clustering_summary(scores, presets)
    assert broadcasts(stats) <= 1  # the counts, one row per score set
    assert stats.select("n_candidates", "n_clustered", "n_clusters").first()[:] == (7, 6, 2)


def test_stored_loops_are_not_broadcast(spark, tmp_path):
    row = ("s", "chr1", 0, 5000, "chr1", 50000, 55000, ".", 0.9, "0,0,0", 5000, "p")
    columns = "sample string, chr1 string, x1 long, x2 long, chr2 string, y1 long, y2 long, name string, score double, color string, res int, params_hash string"
    keys = ["params_hash", "sample", "chr1", "res"]
    spark.createDataFrame([row], columns).write.partitionBy(*keys).parquet(f"{tmp_path}/loops")
    units = spark.createDataFrame([(7, "s", "chr1", 5000, "p")], "request_id long, sample string, chrom string, res int, params_hash string")
    served = stored_loops(units, str(tmp_path))
    assert broadcasts(served) == 0
    assert [(r.request_id, r.y1) for r in served.collect()] == [(7, 50000)]
