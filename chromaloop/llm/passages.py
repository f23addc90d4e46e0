"""Repeated passages: shared seeds, collinear chains and alignment.

1. Of every five adjoining five-word windows the one with the smallest hash is a
   seed, so two texts that share nine words in a row share a seed whatever
   surrounds them, and a passage with an edit every ten words still has seeds.
2. Each seed found more than once is matched with its first occurrence only,
   so a passage that a third of all documents hold makes a match per document,
   never all pairs.
3. Matches of a document with one earlier document are chained: a Fenwick tree
   finds, for each match, the best chain that ends before it in both texts,
   less a cost for the gap between them.
4. Chains are aligned word by word, on one byte per word of either text, through
   their gaps and out to both sides, which tolerates changed, missing and added
   words.  Adjoining passages, also of
   different earlier documents, join; those of over 40 words count as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chromaloop.llm.words import SPACE_CLASS, hash_words, text_slices, window_hashes
from chromaloop.session import cut_lineage

SEED_WORDS = 5
SEED_WINDOW = 5
MIN_WORDS = 40
#: Words that alignment looks at beyond a seed at once, and how far its score may drop before it ends.
REACH, DROP = 256, 8
#: Costs of a gap in a chain per word of shift and per word of length; a matched word scores 1.
SHIFT_COST, LENGTH_COST = 0.5, 0.05
#: Longest stretch between two seeds of one chain.
MAX_GAP = 64


def pick_seeds(windows: np.ndarray) -> np.ndarray:
    """Places of the smallest hash of every ``SEED_WINDOW`` adjoining windows."""
    if not len(windows):
        return np.zeros(0, dtype=np.int64)
    if len(windows) <= SEED_WINDOW:
        return np.array([windows.argmin()])
    view = np.lib.stride_tricks.sliding_window_view(windows, SEED_WINDOW)
    return np.unique(view.argmin(axis=1) + np.arange(len(view)))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for row, end, data, offsets in text_slices(batch.column("text")):
            words, _, _, at = hash_words(data, offsets)
            windows = window_hashes(words, SEED_WORDS)
            spans = [windows[at[i] : max(at[i], at[i + 1] - SEED_WORDS + 1)] for i in range(end - row)]
            places = [pick_seeds(w) for w in spans]
            seeds = np.concatenate([w[p] for w, p in zip(spans, places, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids[row:end], [len(p) for p in places]).astype(np.int64)),
                    pa.array(seeds.view(np.int64)),
                    pa.array(np.concatenate(places).astype(np.int32)),
                ],
                names=["doc_id", "seed", "at"],
            )


def _word_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            words, _, _, at = hash_words(data, offsets)
            brief = (words & np.uint64(0xFF)).astype(np.uint8).tobytes()
            made = pa.array([brief[at[i] : at[i + 1]] for i in range(end - row)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), made], ["doc_id", "words"])


class FenwickMaximum:
    """Largest (score, item) over a prefix of places, with updates in between."""

    def __init__(self, size: int) -> None:
        self.best = [(float("-inf"), -1)] * (size + 1)

    def update(self, place: int, entry: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if entry > self.best[place]:
                self.best[place] = entry
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        found = (float("-inf"), -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def joined_seeds(here: list[int], there: list[int]) -> list[tuple[int, int, int]]:
    """Stretches (place here, place there, words) of seeds that follow each other at one shift."""
    stretches: list[tuple[int, int, int]] = []
    open_at: dict[int, int] = {}  # by shift, the last stretch
    for x, y in zip(here, there, strict=True):
        k = open_at.get(x - y)
        if k is not None and x - sum(stretches[k][::2]) <= SEED_WORDS:
            first, other, _ = stretches[k]
            stretches[k] = (first, other, x + SEED_WORDS - first)
        else:
            open_at[x - y] = len(stretches)
            stretches.append((x, y, SEED_WORDS))
    return stretches


def chain_matches(matches: list[tuple[int, int, int]]) -> list[list[int]]:
    """Chains of matches, ordered in both texts, as lists of match numbers.

    Matches (place here, place there, words) come by their first place.  A chain
    scores its words less ``LENGTH_COST`` per word of both gaps; since that is a
    sum of places, one tree over the places there finds the best predecessor.  A
    gap that shifts too far or is too long to pay starts a new chain.
    """
    if len(matches) == 1:
        return [[0]]
    places = {t: i for i, t in enumerate(sorted({m[1] for m in matches}))}
    tree, previous, scores = FenwickMaximum(len(places)), [-1] * len(matches), [0.0] * len(matches)
    done = 0
    for i, (h, t, words) in enumerate(matches):
        while matches[done][0] < h:
            x, y, size = matches[done]
            tree.update(places[y], (scores[done] + LENGTH_COST * (x + y + 2 * size), done))
            done += 1
        value, j = tree.before(places[t])
        scores[i] = float(words)
        if j >= 0:
            x, y, size = matches[j]
            gain = value - LENGTH_COST * (h + t) - SHIFT_COST * abs((h - x) - (t - y))
            if gain > 0 and max(h - x, t - y) - size <= MAX_GAP:
                previous[i], scores[i] = j, words + gain
    chains, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = previous[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def aligned_words(a: bytes, b: bytes, slack: int = 2) -> int:
    """Words of ``a`` that align with the start of ``b``: the best end by +1 for equal and -1 for edited words.

    Alignment goes on until its score is more than ``DROP`` under the best.
    """
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    best, end, none = 0, 0, -2 * REACH
    # Only shifts of up to ``slack`` words count: entry k of a row stands for the shift k - slack - 1.
    row = [none, *([none] * slack), *[-k for k in range(slack + 1)], none]
    for i, x in enumerate(a):
        new = [none]
        for k in range(1, 2 * slack + 2):
            j = i + k - slack - 1
            step = row[k] + (1 if x == b[j] else -1) if 0 <= j < len(b) else none
            new.append(max(step, row[k + 1] - 1, new[k - 1] - 1))
        new.append(none)
        row, top = new, max(new)
        if top > best:
            best, end = top, i + 1
        elif top < best - DROP:
            break
    return same + end


def passages_of(here: list[int], there: list[int], a: bytes, b: bytes) -> list[tuple[int, int]]:
    """Word ranges of text ``a`` that align with text ``b``, from the places of shared seeds in both."""
    found: list[tuple[int, int]] = []
    matches = joined_seeds(here, there)
    for chain in chain_matches(matches):
        low, high = -1, -1
        for i in chain:
            x, y, words = matches[i]
            if x + words <= high:
                continue  # the alignment has come past this match
            left = x - aligned_words(a[max(0, x - REACH) : x][::-1], b[max(0, y - REACH) : y][::-1]) if x > high else low
            x, y = x + words, y + words
            right = x + aligned_words(a[x : x + REACH], b[y : y + REACH])
            if low >= 0 and left > high + SEED_WORDS:
                found.append((low, high))
                low = left
            low, high = min(left, low) if low >= 0 else left, max(right, high)
        found.append((low, high))
    return found


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple[int, int, int, int]] = []
        columns = (batch.column(n) for n in ("doc_id", "first_id", "here", "there", "a", "b"))
        for doc, first, *match in zip(*columns, strict=True):
            ranges = passages_of(*(x.as_py() for x in match))
            out += [(doc.as_py(), first.as_py(), low, high) for low, high in ranges]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in out], t) for k, t in enumerate(types)], ["doc_id", "first_id", "low", "high"]
        )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages found earlier: doc_id, first_word, end_word, first_ids.

    Words are numbered from 0 over the whole text; ``end_word`` is the first word
    after the passage.  ``first_ids`` lists the documents with the smallest ids
    that hold it.  The document that holds a passage first is never listed for it,
    and repetition within one document doesn't count.  Rows without doc_id or text have none.
    """
    texts = docs.filter("doc_id is not null and text is not null").selectExpr(
        "cast(doc_id as long) doc_id", "cast(text as string) text"
    )
    # Found anew on each of two readings: seeds take more room than the texts.
    seeds = texts.mapInArrow(_seeds, "doc_id long, seed long, at int")
    place = F.struct("doc_id", "at")
    shared = seeds.groupBy("seed").agg(F.min(place).alias("first"), F.max("doc_id").alias("last")).filter("first.doc_id < last")
    matches = (
        seeds.join(shared.select("seed", "first"), "seed")
        .filter(F.col("doc_id") != F.col("first.doc_id"))
        .groupBy("doc_id", F.col("first.doc_id").alias("first_id"))
        .agg(F.sort_array(F.collect_set(F.struct("at", F.col("first.at").alias("first_at")))).alias("places"))
    )
    pairs = cut_lineage(matches, "shared-seeds", free_shuffles=True)
    words = cut_lineage(texts.mapInArrow(_word_bytes, "doc_id long, words binary"), "words").dropDuplicates(["doc_id"])
    passages = (
        pairs.select("doc_id", "first_id", F.col("places.at").alias("here"), F.col("places.first_at").alias("there"))
        .join(words.withColumnRenamed("words", "a"), "doc_id")
        .join(words.select(F.col("doc_id").alias("first_id"), F.col("words").alias("b")), "first_id")
        .mapInArrow(_passages, "doc_id long, first_id long, low int, high int")
    )
    in_order = Window.partitionBy("doc_id").orderBy("low", "high")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("opens", (F.col("low") > F.coalesce(reached, F.lit(-9)) + 2).cast("int"))
        .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(
            F.min("low").alias("first_word"),
            F.max("high").alias("end_word"),
            F.sort_array(F.collect_set("first_id")).alias("first_ids"),
        )
        .filter(F.col("end_word") - F.col("first_word") >= min_words)
        .drop("run")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the listed word ranges cut out of ``text``; other texts stay as they are.

    White space after a removed word goes with it.  A text that is repeated as a
    whole becomes empty.
    """
    ranges = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias("_ranges")
    )
    # Every match is one word with the white space after it, the first also with that before it.
    words = F.regexp_extract_all("text", F.lit(rf"(\A[{SPACE_CLASS}]*)?[^{SPACE_CLASS}]+[{SPACE_CLASS}]*"), F.lit(0))
    spans = F.concat(F.array(F.struct(F.lit(0).alias("first_word"), F.lit(0).alias("end_word"))), "_ranges")
    parts = F.zip_with(
        spans,
        "_ranges",
        lambda a, b: F.struct(a["end_word"].alias("low"), F.coalesce(b["first_word"], F.lit(1 << 30)).alias("high")),
    )
    cut = F.element_at(
        F.transform(
            F.array(words),
            lambda w: F.array_join(F.flatten(F.transform(parts, lambda p: F.slice(w, p["low"] + 1, p["high"] - p["low"]))), ""),
        ),
        1,
    )
    joined = docs.join(ranges, "doc_id", "left")
    text = F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(cut)
    return joined.withColumn("text", text).select(docs.columns)
