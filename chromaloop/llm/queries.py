"""The operators applied to whole tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromaloop.llm import bpe, chat, exact, lines, merkle, near, negatives, packing, passages, quality, shards, subwords, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations without snapshots of longer ones, rendered for training."""
    return chat.format_chats(_table(spark, data_dir, "conversations"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat a similar line."""
    return lines.without_repeated_lines(_table(spark, data_dir, "documents"))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal bytes."""
    return shards.assign_shards(_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that other documents, or the same, hold earlier."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The vocabulary is a byte-level BPE file, ``byte_bpe_50k.json`` in the folder
    that TOKENIZER_DIR names unless a path is given.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    tokens = bpe.encode_texts(_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_ids(tokens, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near.near_duplicates(_table(spark, data_dir, "documents"))


def toxicity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth of the labels."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_on(documents, labels.filter(~held_out))
    return toxicity.toxicity_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document, by a model that never saw the held-out fifth of the labels."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = subwords.train_on(documents, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return subwords.quality_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document and the one that stays."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in a Merkle tree over all sources, tried on a text that lost its line breaks.

    Half of the documents, chosen by a hash of their ids, are offered for
    verification without line breaks; it fails exactly for those that had any.
    """
    documents = _table(spark, data_dir, "documents")
    text = F.col("text").cast("string")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    offered = F.when(altered, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars")]
    leaves = documents.select(
        "doc_id", "source", merkle.row_digest(*fields, text).alias("leaf"), merkle.row_digest(*fields, offered).alias("offered")
    )
    folded = merkle.folded_root(F.col("offered"), F.col("path"))
    return (
        merkle.merkle_proofs(leaves, "source", ["doc_id"])
        .withColumn("folded_root", folded)
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            merkle.path_digest(F.col("path")).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def hard_negative_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, by the products of vectors in steps of 1/256.

    The label of every seventh vector is moved on by one, which stands for labelling errors.
    """
    vectors = _table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(
        vectors.filter(finite).select("vec_id", label.alias("label"), steps.alias("vector")), F.col("vec_id") % 50 == 0
    )
