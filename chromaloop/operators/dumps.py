"""Matrix dump files: layout detection, tolerant parsing, quarantine and pairing.

A dump is a text file of whitespace-separated lines, either compact
``pos1 pos2 value`` or wide ``chrom pos1 chrom pos2 value``; the first data
line of each file fixes its layout.  Lines arrive as rows
``(dump_id, line_no, text)``, from a table or from text files
(:mod:`chromaloop.sources.dumps`), so every file is parsed in parallel and
no file is read by one task.

Parsing is column expressions only: the layout of every file is one
aggregate (``min_by`` with map-side combine), broadcast back by size, and
tokens are taken with ``regexp_extract_all``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chromaloop.functions import finite_or, to_bin
from chromaloop.session import cut_lineage

# A decimal or exponent-form number, as accepted for positions and values.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings of NaN and the infinities accepted for values, in any letter case.
NAN_PATTERN = r"^[+-]?nan$"
POS_INF_PATTERN = r"^\+?inf(inity)?$"
NEG_INF_PATTERN = r"^-inf(inity)?$"

LAYOUT_FIELDS = {"compact": (0, 1, 2), "wide": (1, 3, 4)}

# Reasons a data line is dropped or altered, in the order they are tested.
DUMP_LINE_REASONS = [
    "invalid_file",
    "missing_value",
    "bad_value",
    "nan_value",
    "bad_position",
    "fractional_position",
]

# Lines of one key are ranked in blocks of this many line numbers, so a key
# repeated across a whole file never lands in a single window partition.
OCCURRENCE_BLOCK = 1 << 16


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-comment lines with their tokens (``fields``) and ``n_fields``."""
    return (
        lines.filter(~F.col("text").rlike(r"^\s*(#|$)"))
        .withColumn("fields", F.regexp_extract_all(F.col("text"), F.lit(r"(\S+)"), 1))
        .withColumn("n_fields", F.size("fields"))
    )


def detect_layouts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: ``layout`` (compact, wide, invalid), ``first_data_line``, ``n_data_lines``.

    ``files`` has ``dump_id``; files without data lines are ``invalid``.
    """
    first = (
        data_lines(lines)
        .groupBy("dump_id")
        .agg(
            F.min("line_no").alias("first_data_line"),
            F.min_by("n_fields", "line_no").alias("first_width"),
            F.count(F.lit(1)).alias("n_data_lines"),
        )
    )
    width = F.col("first_width")
    layout = (
        F.when(width == 3, F.lit("compact"))
        .when(width >= 5, F.lit("wide"))
        .otherwise(F.lit("invalid"))
    )
    return files.select("dump_id").join(first, "dump_id", "left").select(
        "dump_id",
        layout.alias("layout"),
        "first_data_line",
        F.coalesce(F.col("n_data_lines"), F.lit(0)).cast("long").alias("n_data_lines"),
    )


def _field(layout: Column, which: int) -> Column:
    compact, wide = LAYOUT_FIELDS["compact"][which], LAYOUT_FIELDS["wide"][which]
    return F.when(layout == "compact", F.get(F.col("fields"), compact)).when(
        layout == "wide", F.get(F.col("fields"), wide)
    )


def is_number(tok: Column) -> Column:
    return F.coalesce(tok.rlike(NUMBER_PATTERN), F.lit(False))


def parse_position(tok: Column) -> Column:
    """Numbers truncate toward zero; anything else (or a missing field) is 0."""
    as_double = F.when(is_number(tok), tok.try_cast("double"))
    return F.coalesce(as_double.try_cast("long"), F.lit(0).cast("long"))


def is_fractional(tok: Column) -> Column:
    d = F.when(is_number(tok), tok.try_cast("double"))
    # The remainder stays right beyond the range of a long, where floor() would overflow.
    return F.coalesce(d % 1 != 0, F.lit(False))


def parse_value(tok: Column) -> Column:
    """A double; NaN and the infinities accepted in any case; null when unparseable."""
    low = F.lower(tok)
    return (
        F.when(is_number(tok), tok.try_cast("double"))
        .when(low.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(low.rlike(POS_INF_PATTERN), F.lit(float("inf")))
        .when(low.rlike(NEG_INF_PATTERN), F.lit(float("-inf")))
    )


def tokenized(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines with their file's layout and the three raw fields ``t1, t2, tv``."""
    layouts = detect_layouts(files, lines).select("dump_id", "layout")
    layout = F.col("layout")
    return (
        data_lines(lines)
        .join(layouts, "dump_id", "inner")
        .withColumns({"t1": _field(layout, 0), "t2": _field(layout, 1), "tv": _field(layout, 2)})
    )


def parse_lines(files: DataFrame, lines: DataFrame, bad_positions: str = "zero") -> DataFrame:
    """Typed triplets of every usable file: ``dump_id, line_no, pos1, pos2, value``.

    Lines whose value is missing, unparseable or NaN are dropped; infinities
    stay; fractions truncate toward zero.  Bad positions become 0, or their lines
    are dropped too if ``bad_positions`` is ``drop``.
    """
    if bad_positions not in ("zero", "drop"):
        raise ValueError(f"bad_positions is 'zero' or 'drop', not {bad_positions!r}")
    toks = tokenized(files, lines).filter(F.col("layout") != "invalid")
    if bad_positions == "drop":
        toks = toks.filter(is_number(F.col("t1")) & is_number(F.col("t2")))
    value = parse_value(F.col("tv"))
    return (
        toks.select(
            "dump_id",
            "line_no",
            parse_position(F.col("t1")).alias("pos1"),
            parse_position(F.col("t2")).alias("pos2"),
            value.alias("value"),
        )
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def line_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines dropped or altered on reading, with the first reason that applies."""
    toks = tokenized(files, lines)
    layout, tv = F.col("layout"), F.col("tv")
    value = parse_value(tv)
    bad_pos = ~is_number(F.col("t1")) | ~is_number(F.col("t2"))
    reason = (
        F.when(layout == "invalid", F.lit("invalid_file"))
        .when(tv.isNull(), F.lit("missing_value"))
        .when(value.isNull(), F.lit("bad_value"))
        .when(F.isnan(value), F.lit("nan_value"))
        .when(bad_pos, F.lit("bad_position"))
        .when(is_fractional(F.col("t1")) | is_fractional(F.col("t2")), F.lit("fractional_position"))
    )
    return (
        toks.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "dump_id", "line_no", "text", "reason")
    )


def occurrence_index(
    df: DataFrame, key: list[str], order: str, block: int = OCCURRENCE_BLOCK
) -> DataFrame:
    """Add ``occurrence``: 1 for the first row of its key by ``order``, 2 for the next, ...

    Rows are ranked inside blocks of ``order`` values (at most ``block``
    rows per window partition), and each block is offset by the row counts
    of the key's earlier blocks.  A key repeated millions of times is thus
    spread over many tasks; the per-block counts are tiny.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)).cast("long"))
    local = blocked.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*key, "_block").orderBy(order))
    )
    counts = blocked.groupBy(*key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*key)
                .orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        local.join(offsets, [*key, "_block"])
        .withColumn("occurrence", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_block", "_local", "_offset")
    )


MATRIX = ["sample", "chrom", "res", "norm"]


def dump_matrices(files: DataFrame) -> DataFrame:
    """Matrices with both an observed and an O/E file: ``sample, chrom, res, norm, obs_id, oe_id``."""
    obs = files.filter(F.col("kind") == "observed").select(*MATRIX, F.col("dump_id").alias("obs_id"))
    oe = files.filter(F.col("kind") == "oe").select(*MATRIX, F.col("dump_id").alias("oe_id"))
    return obs.join(oe, MATRIX, "inner")


def join_observed_oe(files: DataFrame, lines: DataFrame, bad_positions: str = "zero") -> DataFrame:
    """Observed and O/E rows of each matrix paired on (pos1, pos2), repeats one to one in line order."""
    # Ranking reads the rows twice, and text is dear to parse: it is parsed once.
    parsed = cut_lineage(parse_lines(files, lines, bad_positions), "dump-rows")
    ranked = occurrence_index(parsed, ["dump_id", "pos1", "pos2"], "line_no")
    sides = F.array(
        F.struct(F.col("obs_id").alias("dump_id"), F.lit(True).alias("observed")),
        F.struct(F.col("oe_id").alias("dump_id"), F.lit(False).alias("observed")),
    )
    matrices = dump_matrices(files).select(*MATRIX, F.explode(sides).alias("side")).select(*MATRIX, "side.*")

    def of(observed: bool, column: str) -> Column:
        return F.max(F.when(F.col("observed") == observed, F.col(column)))

    # Each file has one row per position and occurrence, so both meet in one aggregate.
    return (
        ranked.join(matrices, "dump_id")
        .groupBy(*MATRIX, "pos1", "pos2", "occurrence")
        .agg(
            of(True, "line_no").alias("obs_line"),
            of(False, "line_no").alias("oe_line"),
            of(True, "value").alias("observed"),
            of(False, "value").alias("oe"),
        )
        .filter("obs_line is not null and oe_line is not null")
        .drop("occurrence")
    )


def model_input_from_dumps(files: DataFrame, lines: DataFrame, bad_positions: str = "zero") -> DataFrame:
    """Model input rows: bins of each pair with ``observed`` and recovered ``expected``.

    ``expected = observed / oe`` where that is a finite number, else 0; the
    observed value itself is kept as parsed, infinities included.
    """
    joined = join_observed_oe(files, lines, bad_positions)
    res = F.col("res").cast("long")
    return joined.select(
        *MATRIX,
        to_bin(F.col("pos1"), res).alias("bin1"),
        to_bin(F.col("pos2"), res).alias("bin2"),
        "observed",
        finite_or(F.try_divide(F.col("observed"), F.col("oe")), 0.0).alias("expected"),
    )


def matrix_extent(files: DataFrame, model_input: DataFrame) -> DataFrame:
    """Per matrix with both files: ``max_bin`` (0 without rows) and ``n_rows``."""
    sizes = model_input.groupBy(*MATRIX).agg(
        F.max(F.greatest("bin1", "bin2")).alias("max_bin"), F.count(F.lit(1)).alias("n_rows")
    )
    return dump_matrices(files).select(*MATRIX).join(sizes, MATRIX, "left").select(
        *MATRIX,
        F.coalesce(F.col("max_bin"), F.lit(0)).cast("long").alias("max_bin"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )


# Anchor rows are generated in chunks of this many bins, each chunk its own row
# before the final explode, so one long chromosome is spread over many tasks.
ANCHOR_CHUNK = 1 << 14


def anchors(extent: DataFrame, padding_bins: int = 200) -> DataFrame:
    """BED rows ``start, end, bin`` for bins ``0 .. max_bin + padding_bins - 1`` of every matrix.

    A matrix whose bins all lie at or below ``-padding_bins`` has no anchors.
    """
    n = F.col("max_bin") + F.lit(padding_bins)
    chunks = extent.filter(n > 0).select(
        *MATRIX,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / ANCHOR_CHUNK).cast("long"))).alias("_c"),
    ).repartition(*MATRIX, "_c")
    lo = F.col("_c") * ANCHOR_CHUNK
    hi = F.least(lo + ANCHOR_CHUNK, F.col("_n")) - 1
    res = F.col("res").cast("long")
    return chunks.select(*MATRIX, F.explode(F.sequence(lo, hi)).alias("bin")).select(
        "sample", "norm", "res", "chrom",
        (F.col("bin") * res).alias("start"),
        ((F.col("bin") + 1) * res).alias("end"),
        "bin",
    )
