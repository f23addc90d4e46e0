"""Chat formatting: snapshots of growing conversations collapse before rendering.

Chat logs often store a conversation anew after each turn.  Every turn gets a
hash of all turns up to it, built from the hash before, so a conversation is the
start of a longer one exactly if its last hash is an earlier hash of that one.
An anti-join on these hashes leaves the longest conversations, which are then
rendered with a marker before each role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Closes a turn.
TURN_END = "<|end|>\n"
#: What opens a marker, and what stands for it inside a turn, so that no text can pose as a marker.
OPENING, HARMLESS = "<|", "< |"
UNKNOWN_ROLE = "user"


def conversations_with_hashes(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, its turns in order, and the hash of each prefix.

    Rows that repeat another count once; turns that share a number are ordered
    by role and text.  A null role is a user, a null text is empty, and rows
    without conv_id are left out.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.lower(F.trim("role")), F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = (
        turns.filter("conv_id is not null")
        .select("conv_id", turn.alias("one"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_set("one")).alias("turns"))
    )
    rolling = F.aggregate(
        "turns",
        F.array(F.lit("")),
        lambda done, t: F.concat(
            done, F.array(F.sha2(F.concat_ws("\x1f", F.element_at(done, -1), t["role"], t["text"]), 256))
        ),
    )
    return ordered.select("conv_id", "turns", F.slice(rolling, 2, 1 << 30).alias("prefixes"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one starts with; of equal ones, the smallest conv_id."""
    hashed = conversations_with_hashes(turns)
    last = F.element_at("prefixes", -1)
    inner = hashed.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    maximal = hashed.select("conv_id", last.alias("whole")).join(inner, "whole", "left_anti")
    first = maximal.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    return hashed.join(first.select("conv_id", "n_equal"), "conv_id")


def format_chats(turns: DataFrame) -> DataFrame:
    """Rendered conversations: conv_id, n_turns, n_equal, text, and the spans to learn from.

    ``assistant_spans`` holds first and end character of each assistant turn's
    text, so a trainer can leave the other turns out of the loss.  ``n_equal``
    counts the conversations with exactly these turns.  A ``<|`` inside a role or text becomes ``< |``.
    """

    def harmless(part: Column) -> Column:
        return F.replace(part, F.lit(OPENING), F.lit(HARMLESS))

    chats = longest_conversations(turns).withColumn(
        "turns",
        F.transform("turns", lambda t: F.struct(harmless(t["role"]).alias("role"), harmless(t["text"]).alias("text"))),
    )
    opened = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n")))
    blocks = F.zip_with(opened, "turns", lambda o, t: F.concat(o, t["text"], F.lit(TURN_END)))
    walked = F.aggregate(
        F.arrays_zip(opened.alias("open"), F.col("turns").alias("turn")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,end:int>>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["open"]) + F.length(x["turn"]["text"]) + len(TURN_END)).alias("at"),
            F.when(
                x["turn"]["role"] == "assistant",
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(x["open"])).alias("first"),
                            (done["at"] + F.length(x["open"]) + F.length(x["turn"]["text"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )
    return chats.select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        "n_equal",
        F.array_join(blocks, "").alias("text"),
        walked["spans"].alias("assistant_spans"),
    )
