"""Physical plans: range joins stay equi-joins, loop calling stays in the JVM, scans are pruned."""

from __future__ import annotations

import contextlib
import io

from chromaloop.jobs import calling, dumps

NESTED = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_neighbour_join_is_an_equi_join(spark, sf001):
    text = plan(calling.neighbour_pairs(spark, sf001))
    assert not any(n in text for n in NESTED)
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_density_joins_no_pixels(spark, sf001):
    keys = [line for line in plan(calling.core_pixels(spark, sf001)).splitlines() if "keys" in line and "Left" in line]
    assert not any("bin1" in line for line in keys)


def test_loop_calling_runs_no_python(spark, sf001):
    text = plan(calling.call_loops_from_scores(spark, sf001))
    assert not any(p in text for p in PYTHON)


def test_paired_dumps_are_parsed_before_they_are_paired(spark, sf001):
    assert "text:string" not in plan(dumps.join_observed_oe(spark, sf001))


def test_dump_parsing_reads_only_needed_columns(spark, sf001):
    text = plan(dumps.parse_dump_lines(spark, sf001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scans and not any("line_id" in s for s in scans)
