"""Binning raw contacts into sparse contact matrices.

Contacts are filtered, de-duplicated (identical rows count once) and binned
at every resolution in one pass.  Contacts within a chromosome cross the network
once; both the de-duplication and the pixel sums are hash aggregates, which hold a hot
pixel or a large group of re-delivered copies as one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaloop.functions import to_bin
from chromaloop.schemas import CONTACT_COLUMNS, MATRIX_RESOLUTIONS

MATRIX_KEY = ["sample", "chrom", "res"]
PIXEL_KEY = [*MATRIX_KEY, "bin1", "bin2"]
#: Side of the squares that contacts are dealt out by, in common multiples of the resolutions: 5 Mb for 5, 10 and 25 kb.
CELL_PIXELS = 100


def _valid_value(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _in_range(pos: Column, length: Column) -> Column:
    return (pos >= 0) & (pos < length)


def with_lengths(contacts: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """Attach ``len1`` and ``len2``, the lengths of both ends' chromosomes (null if unknown)."""
    sizes = chrom_sizes.select("chrom", "length")
    return contacts.join(
        sizes.select(F.col("chrom").alias("chrom1"), F.col("length").alias("len1")), "chrom1", "left"
    ).join(sizes.select(F.col("chrom").alias("chrom2"), F.col("length").alias("len2")), "chrom2", "left")


def contact_matrix(
    contacts: DataFrame, chrom_sizes: DataFrame, resolutions: list[int] | None = None
) -> DataFrame:
    """Upper-triangular intra-chromosomal pixel sums of every sample at every resolution.

    Distinct contacts count if they have a usable value and both ends on the chromosome.
    Pixels whose sum is zero stay; negative values are summed like the rest.

    Contacts are dealt out by square cells that hold whole pixels of every resolution, so
    copies meet and all matrices are summed after one exchange of the contacts.  Cells are
    wide enough to hold most contacts of their bins and diagonals, whose sums then
    combine before they are exchanged.
    """
    resolutions = resolutions or MATRIX_RESOLUTIONS
    width = math.lcm(*map(int, resolutions)) * CELL_PIXELS
    low, high = F.least("pos1", "pos2"), F.greatest("pos1", "pos2")
    cell = ["sample", "chrom", "cell1", "cell2"]
    distinct = (
        contacts.filter((F.col("chrom1") == F.col("chrom2")) & _valid_value(F.col("value")))
        .withColumnRenamed("chrom1", "chrom")
        .join(chrom_sizes.select("chrom", "length"), "chrom", "inner")
        .filter(_in_range(F.col("pos1"), F.col("length")) & _in_range(F.col("pos2"), F.col("length")))
        .select(
            "sample", "chrom", to_bin(low, width).alias("cell1"), to_bin(high, width).alias("cell2"),
            "pos1", "pos2", "value", "batch_id", "loaded_at",
        )
        .repartition(*cell)
        .dropDuplicates()
    )
    return (
        distinct.withColumn("res", F.explode(F.array(*[F.lit(int(r)) for r in resolutions])))
        .groupBy(*cell, "res", to_bin(low, F.col("res")).alias("bin1"), to_bin(high, F.col("res")).alias("bin2"))
        .agg(F.sum("value").alias("value"))
        .select(*PIXEL_KEY, "value")
    )


def trans_contact_matrix(
    contacts: DataFrame, chrom_sizes: DataFrame, resolutions: list[int] | None = None
) -> DataFrame:
    """Inter-chromosomal pixel sums between ordered chromosome pairs (chrom1 < chrom2 by bytes)."""
    resolutions = resolutions or MATRIX_RESOLUTIONS
    kept = (
        with_lengths(
            contacts.filter((F.col("chrom1") != F.col("chrom2")) & _valid_value(F.col("value"))),
            chrom_sizes,
        )
        .filter(_in_range(F.col("pos1"), F.col("len1")) & _in_range(F.col("pos2"), F.col("len2")))
        .select(*CONTACT_COLUMNS)
        .dropDuplicates()
    )
    swap = F.col("chrom1") > F.col("chrom2")
    ordered = kept.select(
        "sample",
        F.when(swap, F.col("chrom2")).otherwise(F.col("chrom1")).alias("chrom1"),
        F.when(swap, F.col("pos2")).otherwise(F.col("pos1")).alias("pos1"),
        F.when(swap, F.col("chrom1")).otherwise(F.col("chrom2")).alias("chrom2"),
        F.when(swap, F.col("pos1")).otherwise(F.col("pos2")).alias("pos2"),
        "value",
    ).withColumn("res", F.explode(F.array(*[F.lit(int(r)) for r in resolutions])))
    return ordered.groupBy(
        "sample",
        "res",
        "chrom1",
        to_bin(F.col("pos1"), F.col("res")).alias("bin1"),
        "chrom2",
        to_bin(F.col("pos2"), F.col("res")).alias("bin2"),
    ).agg(F.sum("value").alias("value"))


# Rejection reasons of contact rows, in the order they are tested.
CONTACT_REJECT_REASONS = [
    "null_value",
    "nan_value",
    "unknown_chrom",
    "out_of_range",
    "repeat",
    "negative_value",
]

# Copies of one row are generated in blocks of this many, spread over tasks.
_COPY_BLOCK = 1 << 16


def _explode_copies(df: DataFrame, n: Column) -> DataFrame:
    """Repeat each row ``n`` times, in bounded blocks so a huge group never sits in one task."""
    blocks = df.withColumn("_n", n).filter(F.col("_n") > 0).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / _COPY_BLOCK)))
    )
    # Hash the whole row with its block: a hot sample or chromosome stays spread out.
    spread = blocks.repartition(F.col("_block"), *[F.col(c) for c in CONTACT_COLUMNS])
    size = F.least(F.lit(_COPY_BLOCK).cast("long"), F.col("_n") - F.col("_block") * _COPY_BLOCK)
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_n", "_block", "_i"
    )


def contact_rejects(contacts: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """Contact rows that cannot enter a matrix, each with the first reason that applies.

    Copies of a row are indistinguishable, so rows are counted per distinct
    value (a map-side-combined aggregate) and the rejected ones re-expanded:
    every copy beyond the first is a 'repeat' unless an earlier reason holds.
    """
    grouped = contacts.groupBy(*CONTACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    v = F.col("value")
    staged = with_lengths(grouped, chrom_sizes)
    early = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.isnan(v), F.lit("nan_value"))
        .when(F.col("len1").isNull() | F.col("len2").isNull(), F.lit("unknown_chrom"))
        .when(
            ~(_in_range(F.col("pos1"), F.col("len1")) & _in_range(F.col("pos2"), F.col("len2"))),
            F.lit("out_of_range"),
        )
    )
    staged = staged.withColumn("_early", early).drop("len1", "len2")
    all_copies = _explode_copies(
        staged.filter(F.col("_early").isNotNull()).withColumn("reason", F.col("_early")),
        F.col("_copies"),
    )
    repeats = _explode_copies(
        staged.filter(F.col("_early").isNull()).withColumn("reason", F.lit("repeat")),
        F.col("_copies") - 1,
    )
    negatives = staged.filter(F.col("_early").isNull() & (v < 0)).withColumn(
        "reason", F.lit("negative_value")
    )
    cols = [*CONTACT_COLUMNS, "reason"]
    return all_copies.select(*cols).unionByName(repeats.select(*cols)).unionByName(negatives.select(*cols))


def usable_contacts(contacts: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """Distinct contact rows with a value and both ends on known chromosomes: those that enter a matrix.

    Columns are unchanged and ends are not reordered; inter-chromosomal rows stay.
    """
    return (
        with_lengths(contacts, chrom_sizes)
        .filter(_valid_value(F.col("value")))
        .filter(_in_range(F.col("pos1"), F.col("len1")) & _in_range(F.col("pos2"), F.col("len2")))
        .select(*CONTACT_COLUMNS)
        .dropDuplicates()
    )


def clean_contacts(contacts: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """The usable contacts without negative values."""
    return usable_contacts(contacts.filter(F.col("value") >= 0), chrom_sizes)
