"""Shards of near-equal size by sampled splitters.

Records are ordered by a key: the hash of the text, so that equal texts adjoin,
then the doc_id.  Splitters come from a sample drawn in proportion to size, as
a sorting job picks its range boundaries.  Ranges that still hold too much,
such as one text that fills a third of the table, are subdivided by a hash of
the doc_id.  The measured sizes of all ranges then place each of them, and each
record in it, on one line of bytes.  The few records that are large beside a
shard go first, each to the emptiest shard; the line is then cut so that it
fills up what room is left.  The shuffle moves a few numbers per record, never
a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromaloop.session import cut_lineage

RANGES = 128
#: Expected sample size per range.
SAMPLE_PER_RANGE = 40
#: No range stays above this share of all bytes, nor above this many rows.
UNIT_SHARE = 1 / 512
UNIT_ROWS = 2_000_000
#: A record is large if it is over 1 / LARGE of a shard.
LARGE = 64


def sample_splitters(records: DataFrame, total: int, ranges: int = RANGES) -> list[int]:
    """At most ``ranges`` - 1 key boundaries that split the ``total`` bytes of ``records`` about evenly.

    A record is drawn with probability min(1, size / step) and then stands for
    max(size, step) bytes, where step is the bytes per expected draw; so the
    sample is bounded whatever the table.  Draws depend on the record alone:
    a task that runs again draws the same.
    """
    step = max(1.0, total / (ranges * SAMPLE_PER_RANGE))
    draw = F.pmod(F.xxhash64(F.lit(17), "doc_id", "text_key"), F.lit(1 << 30)) / float(1 << 30)
    sample = (
        records.filter(draw * step < F.col("size"))
        .select("text_key", F.greatest("size", F.lit(step)).alias("weight"))
        .orderBy("text_key")
        .collect()
    )
    share = sum(r.weight for r in sample) / ranges
    splitters, seen = [], 0.0
    for r in sample:
        seen += r.weight
        if seen >= share * (len(splitters) + 1) and (not splitters or r.text_key > splitters[-1]):
            splitters.append(r.text_key)
            seen = max(seen, share * len(splitters))
    return splitters[: ranges - 1]


def place_large(sizes: list[int], total: int, shards: int) -> tuple[list[int], list[int], list[float]]:
    """Shard and slot of each large record, largest first, and where to cut the line of the others."""
    load, count, shard_of, slot_of = [0] * shards, [0] * shards, [], []
    for size in sizes:
        s = min(range(shards), key=load.__getitem__)
        shard_of.append(s)
        slot_of.append(count[s])
        load[s] += size
        count[s] += 1
    room = [max(0.0, total / shards - x) for x in load]
    scale = (total - sum(sizes)) / (sum(room) or 1)
    return shard_of, slot_of, [scale * sum(room[: s + 1]) for s in range(shards - 1)]


def _measured(records: DataFrame, total: int) -> DataFrame:
    """``records`` in ranges of bounded size, with the bytes and rows that lie before each range."""
    splitters = F.array(*map(F.lit, sample_splitters(records, total))).cast("array<long>")
    ranged = records.withColumn("range", F.size(F.filter(splitters, lambda s: s < F.col("text_key"))))
    pieces = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select("range", F.ceil(F.greatest(F.col("bytes") / (total * UNIT_SHARE), F.col("n") / UNIT_ROWS)).alias("pieces"))
    )
    divided = cut_lineage(
        ranged.join(pieces, "range")
        .withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_key"), "pieces"))
        .drop("pieces"),
        "ranges",
    )
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    units = divided.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    return divided.join(
        units.select(
            "range",
            "piece",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        ),
        ["range", "piece"],
    )


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the UTF-8 bytes of the text plus 1.  The law is ``bytes``: shard
    sizes are near equal.  ``slot`` numbers the rows of a shard without gaps from
    0.  Null and empty texts have size 1 and are placed like any other, and so
    are rows without doc_id.  ``grown_shard`` is null: this law deals rows anew
    when the number of shards changes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = cut_lineage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
        ),
        "records",
    )
    total = records.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    is_large = F.col("size") * shards * LARGE > total  # fewer than shards * LARGE records
    large = records.filter(is_large)
    by_size = F.row_number().over(Window.orderBy(F.desc("size"), "doc_id", "text_key"))
    sizes = [r.size_ for r in large.select(F.col("size").alias("size_")).orderBy(F.desc("size")).collect()]
    shard_of, slot_of, cuts = place_large(sizes, total, shards)

    small = _measured(records.filter(~is_large), total)
    inside = Window.partitionBy("range", "piece").orderBy("text_key", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = cut_lineage(
        small.select(
            "doc_id",
            "size",
            "text_crc32",
            (F.col("rows_before") + F.count("*").over(inside) - 1).alias("place"),
            F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c <= middle)).alias("shard"),
        ),
        "places",
    )
    taken = F.array(*[F.lit(shard_of.count(s)) for s in range(shards)])
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    slots = placed.join(first, "shard").withColumn(
        "slot", F.col("place") - F.col("first_place") + F.get(taken, F.col("shard"))
    )
    result = ["doc_id", "size", "text_crc32", "shard", "slot"]
    if sizes:
        ranked = large.withColumn("rank", by_size - 1)
        looked_up = {"shard": shard_of, "slot": slot_of}
        ranked = ranked.withColumns({k: F.get(F.array(*map(F.lit, v)), F.col("rank")) for k, v in looked_up.items()})
        slots = slots.select(result).unionByName(ranked.select(result))
    return slots.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
