"""Round trips through the text sources and sinks."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from chromaloop.jobs.outputs import loop_files_from_score_files
from chromaloop.sources import files as io
from chromaloop.schemas import BEDPE_HEADER

LOOPS = "sample string, chr1 string, x1 bigint, x2 bigint, chr2 string, y1 bigint, y2 bigint, name string, score double, color string, res int"


def _files(folder):
    return sorted(p for p in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))


def test_bedpe_round_trip_keeps_first_loop_and_writes_header_only_files(spark, scratch_dir):
    loops = spark.createDataFrame(
        [("S", "chr1", 10000, 15000, "chr1", 50000, 55000, ".", 0.91234, "0,0,0", 5000),
         ("S", "chr1", 0, 5000, "chr1", 40000, 45000, ".", 0.8, "0,0,0", 5000)],
        LOOPS,
    )
    sets = spark.createDataFrame([("S", "chr1", 5000), ("S", "chr2", 5000)], "sample string, chrom string, res int")
    out = os.path.join(scratch_dir, "bedpe")
    io.write_bedpe(loops, sets, out)
    full = os.path.join(out, "sample=S", "chr1=chr1", "res=5000")
    text = "".join(open(p).read() for p in _files(full))
    assert text.splitlines()[0] == BEDPE_HEADER
    assert text.splitlines()[1].startswith("chr1\t0\t5000")
    empty = os.path.join(out, "sample=S", "chr1=chr2", "res=5000")
    assert "".join(open(p).read() for p in _files(empty)).splitlines() == [BEDPE_HEADER]
    back = io.read_bedpe(spark, [full], [5000]).collect()
    assert sorted((r.x1, r.score) for r in back) == [(0, 0.8), (10000, 0.91234)]


def test_model_input_is_ordered_with_six_digits(spark, scratch_dir):
    rows = [("S", "chr1", 5000, "KR", 2, 3, 1234567.0, 0.5), ("S", "chr1", 5000, "KR", 1, 9, 8.0, 1 / 3)]
    df = spark.createDataFrame(rows, "sample string, chrom string, res int, norm string, bin1 bigint, bin2 bigint, observed double, expected double")
    out = os.path.join(scratch_dir, "mi")
    io.write_model_input(df, out)
    text = "".join(open(p).read() for p in _files(out))
    assert text.splitlines() == ["1\t9\t8\t0.333333", "2\t3\t1.23457e+06\t0.5"]


def test_dump_text_files_read_back_in_line_order(spark, scratch_dir):
    # Made-up dump text with a comment, tabs and a wide layout.
    path = os.path.join(scratch_dir, "obs.txt")
    with open(path, "w") as fh:
        fh.write("# comment\nchr1 0 chr1 5000 2\nchr1\t5000 chr1 5000 3.5\n")
    files = spark.createDataFrame(
        [(1, "S", "chr1", 5000, "observed", "KR", path)],
        "dump_id bigint, sample string, chrom string, res int, kind string, norm string, path string",
    )
    from chromaloop.operators.dumps import parse_lines

    f, lines = io.dump_tables(spark, files)
    got = [(r.pos1, r.pos2, r.value) for r in parse_lines(f, lines).orderBy("line_no").collect()]
    assert got == [(0, 5000, 2.0), (5000, 5000, 3.5)]


def test_score_lines_are_taken_apart_once(spark):
    lines = spark.createDataFrame([(" 1\t2.0  0.5 ",), ("1 2",), ("# 1 2 3",), ("1 x 0.5",)], "text string")
    scores = io.parse_scores(lines)
    plan = scores.filter("score is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert [tuple(r) for r in scores.collect()] == [
        (" 1\t2.0  0.5 ", 1, 2, 0.5), ("1 2", None, None, None), ("1 x 0.5", None, None, None)
    ]


def test_loop_files_are_read_without_gathering_their_loops(spark, scratch_dir):
    loops = spark.createDataFrame([("S", "chr1", 0, 5000, "chr1", 40000, 45000, ".", 0.8, "0,0,0", 5000)], LOOPS)
    io.write_bedpe(loops, loops.select("sample", F.col("chr1").alias("chrom"), "res"), f"{scratch_dir}/loops")
    back = io.read_loop_files(spark, f"{scratch_dir}/loops", "sample string, chr1 string, res int")
    assert "BroadcastHashJoin" not in back._jdf.queryExecution().executedPlan().toString()
    assert [(r.header, r.x1, r.y1) for r in back.collect()] == [(BEDPE_HEADER, 0, 40000)]


def test_loop_files_from_score_files(spark, scratch_dir):
    # Made-up scores: one patch makes a loop on chr1, chr2 has none; one line is unreadable on purpose.
    patch = [f"{100 + a} {200 + b} 0.99{a}" for a in range(3) for b in range(3)]
    for chrom, lines in (("chr1", ["# comment", "", *patch, "7 x 0.5"]), ("chr2", ["5 90 0.01"])):
        folder = os.path.join(scratch_dir, "scores", "sample=007", f"chrom={chrom}", "res=10000")
        os.makedirs(folder)
        with open(os.path.join(folder, "scores.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    presets = spark.createDataFrame(
        [(10_000, 0.9, 5, 2.0, 3)], "res int, threshold double, min_dist int, eps double, min_samples int"
    )
    out = os.path.join(scratch_dir, "out")
    rows = loop_files_from_score_files(spark, os.path.join(scratch_dir, "scores"), presets, out).collect()
    found = {(r.kind, r.sample, r.chrom, r.res, r.x1, r.y1, r.source_res) for r in rows}
    assert found == {
        ("loops", "007", "chr1", 10_000, 1_010_000, 2_010_000, None),
        ("loops", "007", "chr2", 10_000, None, None, None),
        ("merged", "007", None, None, 1_010_000, 2_010_000, 10_000),
    }
    assert {r.header for r in rows} == {BEDPE_HEADER, BEDPE_HEADER + "\tsource_res"}
    assert [r.text for r in spark.read.parquet(f"{out}/unreadable_scores").collect()] == ["7 x 0.5"]
