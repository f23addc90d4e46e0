"""The run that starts from existing matrix dumps instead of contacts.

Model input comes from the observed and O/E text dumps of each matrix; its
signal ratio is scored tile by tile, loops are called with the resolution's
preset, and the resolutions of each sample, chromosome and normalisation are
merged finest first.  Sample and normalisation travel together in the sample
column, so scoring, clustering and merging run once for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloop.functions import finite_or
from chromaloop.operators import tiles
from chromaloop.operators.dumps import MATRIX, model_input_from_dumps
from chromaloop.operators.expected import signal_ratio
from chromaloop.operators.loops import LOOP_COLUMNS
from chromaloop.operators.merge import merge_levels
from chromaloop.operators.networks import BOX_MEAN
from chromaloop.plans.calling import call_loops
from chromaloop.plans.store import Journal, digest, model_digest, table_fingerprint
from chromaloop.schemas import DEFAULT_TOLERANCE
from chromaloop.session import cut_lineage


def upper_pixels(model_input: DataFrame) -> DataFrame:
    """One row per pixel on or above the diagonal, with summed values; negative bins are left out."""
    return (
        model_input.filter("bin1 >= 0 and bin2 >= 0")
        .groupBy(*MATRIX, F.least("bin1", "bin2").alias("low"), F.greatest("bin1", "bin2").alias("high"))
        .agg(F.sum("observed").alias("observed"), F.sum("expected").alias("expected"))
        .withColumnsRenamed({"low": "bin1", "high": "bin2"})
    )


def scores_from_dumps(
    files: DataFrame, lines: DataFrame, model: tiles.TileModel, bad_positions: str = "zero"
) -> DataFrame:
    """Score of every pixel of every dumped matrix; ``sample`` holds sample and norm as JSON."""
    pixels = upper_pixels(model_input_from_dumps(files, lines, bad_positions)).withColumn(
        "sample", F.to_json(F.struct("sample", "norm"))
    )
    ratio = signal_ratio(pixels).withColumn("ratio", finite_or(F.col("ratio"), 0.0))
    return tiles.model_scores(cut_lineage(ratio, "dump-ratio"), "ratio", model)


def loops_from_dumps(
    files: DataFrame,
    lines: DataFrame,
    presets: DataFrame,
    model: tiles.TileModel = BOX_MEAN,
    tolerance: int = DEFAULT_TOLERANCE,
    bad_positions: str = "zero",
    scores_path: str | None = None,
) -> DataFrame:
    """One row per called loop, with its resolution and whether it survives the merge.

    Files without a usable layout, and matrices without both files, give no
    rows.  ``bad_positions`` says whether an unreadable position counts as 0
    (``zero``) or its line is left out (``drop``).  Scores are kept below
    ``scores_path`` if given, and a later run with that path starts from them if
    dumps, model and this choice are the same.
    A resolution without a preset is an error.
    """
    spark = files.sparkSession
    if scores_path is None:
        scores = cut_lineage(scores_from_dumps(files, lines, model, bad_positions), "dump-scores")
    else:
        key = digest(
            table_fingerprint(files), table_fingerprint(lines.select("dump_id", "line_no", "text")), model_digest(model), bad_positions
        )
        scores = Journal(spark, scores_path).stage("scores", key, lambda: scores_from_dumps(files, lines, model, bad_positions))
    missing = scores.select("res").distinct().join(presets, "res", "left_anti").collect()
    if missing:
        raise ValueError(f"no calling preset for the resolutions {sorted(r.res for r in missing)}")

    loops = cut_lineage(call_loops(scores, presets), "dump-loops")
    place = ["sample", "chr1", "res", "x1", "y1"]
    # Loops of one resolution at one place share their fate in the merge.
    kept = merge_levels(loops, ["sample"], "res", tolerance).select(place).distinct()
    key = F.from_json("sample", "sample string, norm string")
    return loops.join(kept.withColumn("merged", F.lit(True)), place, "left").select(
        key["sample"].alias("sample"),
        key["norm"].alias("norm"),
        *LOOP_COLUMNS[1:-1],
        F.col("res").alias("source_res"),
        F.coalesce("merged", F.lit(False)).alias("merged"),
    )
