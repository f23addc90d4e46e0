"""File-writing jobs produce the promised files."""

from __future__ import annotations

import glob
import os

from chromaloop.jobs import outputs
from chromaloop.schemas import BEDPE_HEADER


def _text(folder):
    return "".join(open(p).read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_loop_files_have_headers(spark, sf001, scratch_dir):
    outputs.write_called_loops(spark, sf001, scratch_dir)
    sets = glob.glob(os.path.join(scratch_dir, "loops", "sample=*", "chr1=*", "res=*"))
    assert sets
    for folder in sets:
        assert _text(folder).splitlines()[0] == BEDPE_HEADER


def test_merged_files_are_sorted(spark, sf001, scratch_dir):
    outputs.write_merged_loops(spark, sf001, scratch_dir)
    for folder in glob.glob(os.path.join(scratch_dir, "merged", "sample=*")):
        lines = _text(folder).splitlines()
        assert lines[0].startswith("#chr1") and lines[0].endswith("source_res")
        keys = [(f[0], int(f[1]), int(f[2])) for f in (line.split("\t") for line in lines[1:])]
        assert keys == sorted(keys)
        assert all(len(line.split("\t")) == 10 for line in lines[1:])


def test_model_inputs_from_dumps(spark, sf001, scratch_dir):
    outputs.write_model_inputs_from_dumps(spark, sf001, scratch_dir)
    mats = glob.glob(os.path.join(scratch_dir, "model_input", "sample=*", "chrom=*", "res=*", "norm=*"))
    assert mats
    for folder in mats:
        rows = [tuple(map(int, line.split("\t")[:2])) for line in _text(folder).splitlines()]
        assert rows == sorted(rows)
    anchors = glob.glob(os.path.join(scratch_dir, "anchors", "sample=*", "norm=*", "res=*", "chrom=*"))
    assert len(anchors) == len(glob.glob(os.path.join(scratch_dir, "anchors", "*", "*", "*", "*")))
    for folder in anchors:
        bins = [int(line.split("\t")[3]) for line in _text(folder).splitlines()]
        assert bins == list(range(len(bins))) and len(bins) >= 200
