"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet before the next stage reads it.  All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloop.llm.exact import exact_duplicates
from chromaloop.llm.near import near_duplicates
from chromaloop.llm.packing import pack_documents
from chromaloop.llm.passages import repeated_passages, without_passages
from chromaloop.llm.quality import with_verdicts
from chromaloop.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    own = docs.withColumnRenamed("quality", "_quality")  # the name that the verdicts take
    kept = with_verdicts(own).filter("quality.kept").select(own.columns)
    return kept.withColumnRenamed("_quality", "quality")


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return docs.join(verdicts.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest id."""
    return _without(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return _without(docs, near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; ``n_chars`` follows the text."""
    cut = without_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
