"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine BEDPE fields in file order, as written under the '#chr1' header.
BEDPE_FIELDS = ["chr1", "x1", "x2", "chr2", "y1", "y2", "name", "score", "color"]
BEDPE_HEADER = "\t".join(["#chr1"] + BEDPE_FIELDS[1:])
LOOP_NAME = "."
LOOP_COLOR = "0,0,0"

# Normalisation vector names a run may ask for.
NORMALISATIONS = ["KR", "SCALE", "VC", "VC_SQRT", "GW_SCALE", "INTER_SCALE"]

# Resolutions every contact matrix is built at, in bp.
MATRIX_RESOLUTIONS = [5000, 10000, 25000]

# Default merge tolerance between loop centres, in bp.
DEFAULT_TOLERANCE = 20000

# Extra anchor bins written past the largest joined bin.
ANCHOR_PADDING_BINS = 200

BEDPE_SCHEMA = T.StructType(
    [
        T.StructField("chr1", T.StringType()),
        T.StructField("x1", T.LongType()),
        T.StructField("x2", T.LongType()),
        T.StructField("chr2", T.StringType()),
        T.StructField("y1", T.LongType()),
        T.StructField("y2", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("color", T.StringType()),
    ]
)

CONTACT_COLUMNS = ["sample", "chrom1", "pos1", "chrom2", "pos2", "value", "batch_id", "loaded_at"]

CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("sample", T.StringType()),
        T.StructField("chrom1", T.StringType()),
        T.StructField("pos1", T.LongType()),
        T.StructField("chrom2", T.StringType()),
        T.StructField("pos2", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("sample", T.StringType()),
        T.StructField("chrom", T.StringType()),
        T.StructField("res", T.IntegerType()),
        T.StructField("bin1", T.LongType()),
        T.StructField("bin2", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)
