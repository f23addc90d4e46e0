"""Text files at the edges of a run: dumps, scores and BEDPE in; BEDPE, TSV and BED out.

Readers keep every file's line order without a shuffle: Spark's text reader
splits a file into ordered blocks, and ``monotonically_increasing_id``
grows with the block and the position inside it, so it orders the lines of
a file (the ids are not consecutive, which no parser here needs).

Writers produce one file per key (score set, sample, matrix) where the
format wants one, by writing one text column under ``partitionBy``:

* header lines are generated per key and sorted in front of the data
  lines, so a key without rows still gets a header-only file;
* large outputs (model input, anchors) are range-partitioned on the key
  and the sort columns, so one matrix may be split into several part files
  whose names follow the sort order and no task writes a whole genome.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloop.functions import six_digits
from chromaloop.schemas import BEDPE_FIELDS, BEDPE_HEADER, BEDPE_SCHEMA

MERGED_HEADER = BEDPE_HEADER + "\tsource_res"


def read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of text files: ``path``, ``line_no`` (ordered, not consecutive), ``text``."""
    if not paths:
        raise ValueError("no input files")
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("text"),
    )


def _plain_path(c: Column) -> Column:
    """A local path without its ``file:`` scheme, so listed and scanned paths compare equal."""
    return F.regexp_replace(c, r"^file:(//)?", "")


def dump_tables(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(dump_files, dump_lines)`` for dump files listed in ``files``.

    ``files`` has ``dump_id, sample, chrom, res, kind, norm, path``; the lines
    of every listed path are read and keyed by ``dump_id``, ready for the
    parsers in :mod:`chromaloop.operators.dumps`.
    """
    paths = [r.path for r in files.select("path").distinct().collect()]
    lines = read_text_lines(spark, paths)
    listed = files.select("dump_id", _plain_path(F.col("path")).alias("_plain"))
    keyed = lines.withColumn("_plain", _plain_path(F.col("path"))).join(listed, "_plain")
    return files, keyed.select(
        F.monotonically_increasing_id().alias("line_id"), "dump_id", "line_no", "text"
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(\S+)"), 1)


def parse_scores(lines: DataFrame) -> DataFrame:
    """``text`` of whitespace ``bin1 bin2 score`` lines as columns, all null where a line is unreadable.

    Comments and blank lines are left out.
    """

    def columns(token: Column) -> Column:
        bins = [F.coalesce(F.get(token, k).try_cast("long"), F.get(token, k).try_cast("double").try_cast("long")) for k in (0, 1)]
        score = F.get(token, 2).try_cast("double")
        readable = bins[0].isNotNull() & bins[1].isNotNull() & score.isNotNull()
        return F.struct(*[F.when(readable, c).alias(name) for name, c in zip(("bin1", "bin2", "score"), (*bins, score), strict=True)])

    # A generated row takes a line apart once, however many columns and filters use it.
    return lines.filter(~F.col("text").rlike(r"^\s*(#|$)")).select(
        "*", F.inline(F.transform(F.array(_tokens(F.col("text"))), columns))
    )


def read_scores(spark: SparkSession, paths: list[str], sample: str, chrom: str, res: int) -> DataFrame:
    """Scores of one score set from text files; :func:`parse_scores` also shows the unreadable lines left out here."""
    return parse_scores(read_text_lines(spark, paths)).filter("score is not null").select(
        F.lit(sample).alias("sample"), F.lit(chrom).alias("chrom"), F.lit(int(res)).alias("res"), "bin1", "bin2", "score"
    )


def read_keyed_lines(spark: SparkSession, path: str, keys: str) -> DataFrame:
    """``text`` of files in folders such as ``sample=a/res=5000``, with their keys as columns of the types given."""
    return spark.read.schema(f"value string, {keys}").text(path).withColumnRenamed("value", "text")


def read_loop_files(spark: SparkSession, path: str, keys: str) -> DataFrame:
    """Loop lines below ``path`` with the keys of their folder and the file's header line.

    A file with nothing but its header gives one row without a loop; files
    without ``source_res`` have null there.
    """
    lines = read_keyed_lines(spark, path, keys)
    names = [c for c in lines.columns if c != "text"]
    is_header = F.col("text").startswith("#")
    parts = F.split("text", "\t")
    fields = [(f.name, f.dataType) for f in BEDPE_SCHEMA] + [("source_res", "int")]
    loops = lines.filter(~is_header).select(
        *[F.col(k).alias(f"_{k}") for k in names], *[F.get(parts, i).cast(t).alias(n) for i, (n, t) in enumerate(fields)]
    )
    headers = lines.filter(is_header).select(*[F.col(k).alias(f"_{k}") for k in names], F.col("text").alias("header"))
    return headers.join(loops.hint("merge"), [f"_{k}" for k in names], "left")


def read_bedpe(spark: SparkSession, paths: list[str], resolutions: list[int]) -> DataFrame:
    """Loop files with their level in a merge: finest resolution first, equal ones in the order given.

    Every data row is kept (the ``#chr1`` header is a comment, not a row of
    names).  The two lists must be equally long; a missing file is an error.
    """
    if len(paths) != len(resolutions):
        raise ValueError("one resolution per loop file is required")
    finest_first = sorted(zip(resolutions, paths, strict=True), key=lambda f: f[0])
    parts = [
        spark.read.csv(path, sep="\t", comment="#", header=False, schema=BEDPE_SCHEMA).withColumns(
            {"level": F.lit(level), "res": F.lit(int(res))}
        )
        for level, (res, path) in enumerate(finest_first)
    ]
    return reduce(DataFrame.unionByName, parts)


def _write_keyed_text(
    lines: DataFrame, keys: list[str], path: str, order: list[str], range_split: bool = False
) -> None:
    """Write ``lines`` (keys, order columns, ``value``) as one text folder per key."""
    arranged = (
        lines.repartitionByRange(*keys, *order) if range_split else lines.repartition(*keys)
    ).sortWithinPartitions(*keys, *order)
    arranged.select(*keys, "value").write.partitionBy(*keys).text(path)


def _bedpe_line(cols: list[str]) -> Column:
    return F.concat_ws("\t", *[F.col(c).cast("string") for c in cols])


def write_bedpe(loops: DataFrame, score_sets: DataFrame, path: str, owner: str = "sample") -> None:
    """One BEDPE file per score set under ``sample=/chr1=/res=``, ``#chr1`` header first.

    ``score_sets`` lists every (sample, chrom, res) that was called, so a set
    without loops gets a header-only file.  Scores keep their 5 decimals.
    ``owner`` names another column in place of the sample, such as the request.
    """
    keys = [owner, "chr1", "res"]
    header = score_sets.select(
        owner, F.col("chrom").alias("chr1"), "res",
        F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_x1"), F.lit(None).cast("long").alias("_x2"),
        F.lit(None).cast("long").alias("_y1"), F.lit(BEDPE_HEADER).alias("value"),
    )
    data = loops.select(
        *keys, F.lit(1).alias("_kind"), F.col("x1").alias("_x1"), F.col("x2").alias("_x2"),
        F.col("y1").alias("_y1"), _bedpe_line(BEDPE_FIELDS).alias("value"),
    )
    _write_keyed_text(header.unionByName(data), keys, path, ["_kind", "_x1", "_x2", "_y1"])


def write_merged(merged: DataFrame, samples: DataFrame, path: str, owner: str = "sample") -> None:
    """Merged loops per sample (``sample=``) or other ``owner``, sorted by chr1, x1, x2, with a ten-column header."""
    header = samples.select(
        owner, F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_c"),
        F.lit(None).cast("long").alias("_x1"), F.lit(None).cast("long").alias("_x2"),
        F.lit(None).cast("long").alias("_y1"), F.lit(None).cast("int").alias("_r"),
        F.lit(MERGED_HEADER).alias("value"),
    )
    data = merged.select(
        owner, F.lit(1).alias("_kind"), F.col("chr1").alias("_c"), F.col("x1").alias("_x1"),
        F.col("x2").alias("_x2"), F.col("y1").alias("_y1"), F.col("source_res").alias("_r"),
        _bedpe_line([*BEDPE_FIELDS, "source_res"]).alias("value"),
    )
    _write_keyed_text(header.unionByName(data), [owner], path, ["_kind", "_c", "_x1", "_x2", "_y1", "_r"])


def write_model_input(model_input: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Headerless ``bin1 bin2 observed expected`` TSV per matrix, ordered, six significant digits."""
    keys = keys or ["sample", "chrom", "res", "norm"]
    lines = model_input.select(
        *keys, "bin1", "bin2",
        F.concat_ws(
            "\t", F.col("bin1").cast("string"), F.col("bin2").cast("string"),
            six_digits(F.col("observed")), six_digits(F.col("expected")),
        ).alias("value"),
    )
    _write_keyed_text(lines, keys, path, ["bin1", "bin2"], range_split=True)


def write_anchors(anchors: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Headerless 4-field BED (chrom, start, end, bin) per matrix, ordered by bin."""
    keys = keys or ["sample", "norm", "res", "chrom"]
    lines = anchors.select(
        *keys, "bin",
        F.concat_ws(
            "\t", F.col("chrom"), F.col("start").cast("string"), F.col("end").cast("string"),
            F.col("bin").cast("string"),
        ).alias("value"),
    )
    _write_keyed_text(lines, keys, path, ["bin"], range_split=True)


def write_dumps(dump_rows: DataFrame, path: str) -> None:
    """Space-separated ``pos1 pos2 value`` text per matrix and kind, ordered by position."""
    keys = ["sample", "chrom", "res", "kind"]
    lines = dump_rows.select(
        *keys, "pos1", "pos2",
        F.concat_ws(" ", F.col("pos1").cast("string"), F.col("pos2").cast("string"),
                    F.col("value").cast("string")).alias("value"),
    )
    _write_keyed_text(lines, keys, path, ["pos1", "pos2"], range_split=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A side table (quarantine, summary) as Parquet."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

