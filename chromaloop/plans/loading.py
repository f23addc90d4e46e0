"""Idempotent loading of contact deliveries into a clean contact table.

The clean table is Parquet partitioned by ``batch_id``; each row carries the
``load_id`` of the delivery that brought it.  A delivery (any set of contact
rows, possibly several batches) is loaded as follows:

1. rows are validated; rejects go to the quarantine table with a reason,
   including rows that another delivery has stored already ('repeat');
2. every batch in the delivery consists of the delivery's usable rows and, unless
   the delivery replaces its batches, of the rows that other deliveries brought;
3. that content replaces exactly the delivery's batch partitions
   (dynamic partition overwrite), staged first in the checkpoint folder
   because a path cannot be overwritten while it is being read.

Rows of the same ``load_id`` are always left out of the comparison, so loading a
delivery again, also after a stop half-way, gives the same clean table and the
same quarantine.  In a batch that a delivery emptied lies one row without positions,
which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chromaloop.operators.matrix import clean_contacts, contact_rejects
from chromaloop.plans.store import stored_table
from chromaloop.schemas import CONTACT_COLUMNS, CONTACTS_SCHEMA
from chromaloop.session import cut_lineage

QUARANTINE_SCHEMA = (
    "sample string, chrom1 string, pos1 bigint, chrom2 string, pos2 bigint, value double, "
    "loaded_at timestamp, reason string, batch_id bigint, load_id string"
)
STORED_SCHEMA = StructType([*CONTACTS_SCHEMA.fields, StructField("load_id", StringType())])


def _stored(spark, path: str) -> DataFrame:
    found = stored_table(spark, path, STORED_SCHEMA)
    return spark.createDataFrame([], STORED_SCHEMA) if found is None else found.filter("pos1 is not null").select(*CONTACT_COLUMNS, "load_id")


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Replace the partitions of ``df``; a large one is written by several tasks."""
    (
        df.hint("rebalance", *map(F.col, cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def load_contacts(
    delivery: DataFrame,
    chrom_sizes: DataFrame,
    table: str,
    quarantine: str,
    load_id: str = "initial",
    replace: bool = False,
) -> DataFrame:
    """Load ``delivery`` into the clean table at ``table``; returns the whole table.

    Its rows join those that earlier deliveries brought for the same batches, as
    late rows do.  With ``replace`` they take their place: a corrected batch
    leaves nothing of the earlier one, even if none of its rows is usable.  ``load_id`` names the delivery; a restart uses the same name.
    """
    spark = delivery.sparkSession
    usable = clean_contacts(delivery, chrom_sizes).select(CONTACT_COLUMNS)
    rejects = contact_rejects(delivery, chrom_sizes)
    merged = usable.withColumn("load_id", F.lit(load_id))
    if not replace:
        others = (
            _stored(spark, table)
            .filter(F.col("load_id") != load_id)
            .join(delivery.select("batch_id").distinct(), "batch_id", "left_semi")
            .select(*CONTACT_COLUMNS, "load_id")
        )
        again = usable.join(others, CONTACT_COLUMNS, "left_semi").withColumn("reason", F.lit("repeat"))
        rejects = rejects.unionByName(again)
        merged = merged.join(others, CONTACT_COLUMNS, "left_anti").unionByName(others)
    else:
        # A batch left without rows still has to take the place of its earlier ones: one row without contact does.
        emptied = delivery.select("batch_id").distinct().join(usable, "batch_id", "left_anti")
        merged = merged.unionByName(emptied.withColumn("load_id", F.lit(load_id)), allowMissingColumns=True)
    # Both outputs read the stored table, so both are staged before it is overwritten.
    merged = cut_lineage(merged, "contact-load")
    rejected = cut_lineage(rejects.withColumn("load_id", F.lit(load_id)), "contact-rejects")

    _overwrite_partitions(merged, table, "batch_id")
    _overwrite_partitions(rejected, quarantine, "batch_id", "load_id")
    return _stored(spark, table).select(*CONTACT_COLUMNS)
