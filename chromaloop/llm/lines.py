"""Fuzzy line deduplication: shared character runs, edit similarity, one occurrence per group.

Lines are normalised to lower-case letters and digits.  Two lines are linked if
their edit similarity is at least 80 %; linked lines form a group, of which the
first occurrence stays.  Short lines form groups of equal lines only, if they have
enough words and documents to be boilerplate.

1. One pass gives each line a digest, a SimHash of its five-byte runs, and keys:
   about 24 of its 16-byte runs, those with the smallest hashes, and for lines of
   up to 100 bytes also 16 of its eight-byte runs.  Equal lines collapse to one
   before anything is compared.
2. Lines that share a key are candidates if their lengths allow the similarity
   and their SimHashes don't rule it out.  SimHashes alone would not do: one
   changed word in a short line moves too many bits.
3. Candidates are compared by edit distance.  A key that many lines share lists
   no pairs; its lines are searched together, each new line reached once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaloop.llm.near import pairs_of_blocks
from chromaloop.llm.words import hash_words, mix, text_slices
from chromaloop.operators.components import connected_components
from chromaloop.session import cut_lineage

#: Bytes of a run, runs picked per line, and the longest line that has such keys.
KEYS = [(16, 24, 1 << 40), (8, 16, 100)]
#: SimHashes of similar lines differ in fewer bits than this, but for about one pair in a hundred.
MAX_BITS = 28
#: Keys with more lines than this list no pairs.
MANY_LINES = 64
MIN_PERCENT = 80
#: Shorter lines, in normalised bytes, are compared for equality only.
MIN_CHARS = 20
#: Equal short lines are boilerplate from so many words and documents on; others are fragments of text and stay.
SHORT_WORDS, SHORT_DOCUMENTS = 3, 10
#: Characters of a group that one task compares at once, times two.
BLOCK_CHARS = 8_000_000
#: SimHashes count at most so many words at a time, which a 16-bit counter holds.
COUNTED_WORDS = 1 << 15

#: Runs of characters other than letters, digits and line breaks, but for single spaces.
_RUNS = r"[^\p{L}\p{N}\n ][^\p{L}\p{N}\n]*| [^\p{L}\p{N}\n]+"

SKETCH = "doc_id long, line int, n_chars int, n_words int, digest long, simhash long, keys array<long>"


def normalised_lines(text: Column) -> Column:
    """The text in lower case with only letters, digits, single spaces and line breaks."""
    return F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _RUNS, " ")


def _bit_counters() -> np.ndarray:
    """For each half of a byte value, its four bits as 16-bit counters in one number."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.uint16)
    return np.ascontiguousarray(bits).view(np.uint64).T.copy()


_COUNTERS = _bit_counters()


def simhashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SimHash of each run of word hashes: the majority of every bit."""
    cuts = np.union1d(starts, np.arange(0, len(words), COUNTED_WORDS))
    columns = np.ascontiguousarray(words.view(np.uint8).reshape(-1, 8).T)
    counted = np.stack([np.add.reduceat(half[c], cuts) for c in columns for half in _COUNTERS], axis=1)
    ones = np.add.reduceat(counted.view(np.uint16), np.searchsorted(cuts, starts), axis=0, dtype=np.int32)
    counts = np.diff(np.append(starts, len(words)))
    return np.packbits(2 * ones > counts[:, None], axis=1).reshape(-1).view(np.int64)


def _keys_and_simhashes(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Keys and SimHash of each line ``data[low:high]``; lines under ``MIN_CHARS`` have none."""
    size = np.where(high - low >= MIN_CHARS, high - low, 0)
    line = np.repeat(np.arange(len(low)), size)
    at = np.arange(len(line)) + np.repeat(low - np.cumsum(size) + size, size)
    left = high[line] - at
    padded = np.append(data, np.zeros(16, dtype=np.uint8))
    runs = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).reshape(-1)
    hashes = np.zeros(len(low), dtype=np.int64)
    if len(line):
        whole = left >= 5
        starts = np.flatnonzero(np.diff(line[whole], prepend=-1))
        hashes[np.flatnonzero(size)] = simhashes(mix(runs[at[whole]] << np.uint64(24)), starts)
    keys, owners = [], []
    for width, picked, longest in KEYS:
        run = runs[at] if width == 8 else mix(runs[at]) ^ runs[at + 8]
        run = mix(run ^ np.uint64(0x51ED270B76A4E3C5))
        share = np.minimum(1, picked / np.maximum(1, size - width + 1))
        bound = (share * 2.0**63).astype(np.uint64) * np.uint64(2) - np.uint64(1)
        chosen = (left >= width) & (run <= bound[line]) & (size[line] <= longest)
        keys.append(mix(run[chosen] + np.uint64(width)))
        owners.append(line[chosen])
    owner = np.concatenate(owners)
    ends = np.cumsum(np.bincount(owner, minlength=len(low)))
    flat = np.concatenate(keys)[np.argsort(owner, kind="stable")].view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(flat)), hashes


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for row, _, data, offsets in text_slices(batch.column("text"), 1 << 20):
            words, first, end, _ = hash_words(data, offsets)
            breaks = np.flatnonzero(data == 0x0A)
            line_starts = np.union1d(offsets[:-1], breaks + 1)
            line = np.searchsorted(line_starts, first, "right") - 1
            opens = np.flatnonzero(np.diff(line, prepend=-1)) if len(line) else np.zeros(0, dtype=np.int64)
            if not len(opens):
                continue
            closes = np.append(opens[1:], len(words))
            place = np.arange(len(words)) - np.repeat(opens, closes - opens)
            digest = np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), opens)
            doc = np.searchsorted(offsets, first[opens], "right") - 1
            number = np.searchsorted(breaks, first[opens]) - np.searchsorted(breaks, offsets[doc])
            keys, hashes = _keys_and_simhashes(data, first[opens], end[closes - 1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[row + doc].astype(np.int64)),
                    pa.array(number.astype(np.int32)),
                    pa.array((end[closes - 1] - first[opens]).astype(np.int32)),
                    pa.array((closes - opens).astype(np.int32)),
                    pa.array(digest.view(np.int64)),
                    pa.array(hashes),
                    keys,
                ],
                names=["doc_id", "line", "n_chars", "n_words", "digest", "simhash", "keys"],
            )


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``near`` links, one for each item reached."""
    links, left, queue = [], np.arange(count), []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        one = queue.pop()
        found = near(one, left)
        links += [(one, int(i)) for i in left[found]]
        queue += left[found].tolist()
        left = left[~found]
    return links


def _may_be_similar(sizes: np.ndarray, hashes: np.ndarray, one: np.ndarray | int, other: np.ndarray) -> np.ndarray:
    """Whether lengths and SimHashes leave room for the least similarity."""
    least, most = np.minimum(sizes[one], sizes[other]), np.maximum(sizes[one], sizes[other])
    # A changed character may differ in bytes, so lengths in bytes get some room.
    fits = 100 * least >= (MIN_PERCENT - 10) * most
    return fits & (np.bitwise_count((hashes[one] ^ hashes[other]).view(np.uint64)) <= MAX_BITS)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines (src, dst) that share a key; rows come sorted by key.

    Of a key with over ``MANY_LINES`` lines, each line is returned as src with the key instead of dst.
    """
    kept = np.zeros((4, 0), dtype=np.int64)
    for batch in _with_end(batches):
        rows = kept
        if batch is not None:
            rows = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.diff(rows[0], prepend=~rows[0, 0]))
        if batch is not None:  # the last key may go on in the next batch
            kept, rows, starts = rows[:, starts[-1] :], rows[:, : starts[-1]], starts[:-1]
        key, digests, sizes, hashes = rows
        counts = np.diff(np.append(starts, len(key)))
        count = np.repeat(counts, counts)
        many = np.flatnonzero(count > MANY_LINES)
        pairs = [np.zeros((2, 0), dtype=np.int64)]
        left, step = np.flatnonzero((count > 1) & (count <= MANY_LINES)), 1
        while len(left):
            left = left[left + step < len(key)]
            left = left[key[left] == key[left + step]]
            near = left[_may_be_similar(sizes, hashes, left, left + step)]
            pairs.append(np.stack([digests[near], digests[near + step]]))
            step += 1
        src, dst = np.concatenate(pairs, axis=1)
        src, dst = np.minimum(src, dst), np.maximum(src, dst)
        src, dst = np.unique(np.stack([src, dst])[:, src != dst], axis=1)
        none = pa.nulls(len(many), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([src, digests[many]])),
                pa.concat_arrays([pa.array(dst), none]),
                pa.concat_arrays([pa.nulls(len(src), pa.int64()), pa.array(key[many])]),
            ],
            names=["src", "dst", "key"],
        )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _common_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Insertions, deletions and replacements between two strings, all rows of a column at once as bits.

    What both strings start or end with needs no edit and is left out first.  If more
    than ``most`` edits are certain, counting stops there and returns a number above ``most``.
    """
    same = _common_start(a, b)
    a, b = a[same:][::-1], b[same:][::-1]
    same = _common_start(a, b)
    a, b = a[same:], b[same:]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = every, 0
    for left_over, x in zip(range(len(b) - 1, -1, -1), b, strict=True):
        same = places.get(x, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(right & last) - bool(left & last)
        # Each character left over saves one edit at most.
        if most is not None and distance - left_over > most:
            return distance - left_over
        right = (right << 1 | 1) & every
        up, down = (left << 1 | ~(diagonal | right)) & every, right & diagonal
    return distance


def similar(a: str, b: str) -> bool:
    """Whether the edit distance is at most a fifth of the longer string."""
    allowed = (100 - MIN_PERCENT) * max(len(a), len(b))
    return 100 * abs(len(a) - len(b)) <= allowed and 100 * edit_distance(a, b, allowed // 100) <= allowed


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs with similar texts, without those whose lines a chain of earlier pairs connects."""
    for batch in batches:
        above: dict[int, int] = {}

        def top(x: int, above: dict[int, int] = above) -> int:
            while (up := above.get(x, x)) != x:
                above[x] = above.get(up, up)
                x = up
            return x

        links = []
        for src, dst, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            one, other = top(src), top(dst)
            if one != other and similar(a, b):
                above[one] = other
                links.append((src, dst))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["src", "dst"])


def _similar_lines(group: pa.Table) -> pa.Table:
    digests, sizes, hashes = (group.column(c).to_numpy() for c in ("digest", "n_chars", "simhash"))
    texts = group.column("text").to_pylist()

    def near(one: int, left: np.ndarray) -> np.ndarray:
        found = _may_be_similar(sizes, hashes, one, left)
        for k in np.flatnonzero(found):
            found[k] = similar(texts[one], texts[left[k]])
        return found

    links = spanning_links(len(texts), near)
    return pa.table({name: pa.array([int(digests[x[k]]) for x in links], pa.int64()) for k, name in enumerate(("src", "dst"))})


def _line_texts(texts: DataFrame, places: DataFrame) -> DataFrame:
    """digest and normalised text of the lines at ``places`` (digest, doc_id, line)."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "line")).alias("wanted"))
    # The array around the split text makes Spark split it once, not for every line.
    found = F.transform(
        F.array(F.split("text", "\n")),
        lambda of: F.transform("wanted", lambda w: F.struct(w["digest"].alias("digest"), F.trim(F.get(of, w["line"])).alias("text"))),
    )
    return texts.join(wanted, "doc_id").select(F.explode(F.flatten(found)).alias("found")).select("found.*").dropDuplicates(["digest"])


def line_groups(docs: DataFrame) -> DataFrame:
    """Every line of at least ``MIN_CHARS``, and short boilerplate: doc_id, line (from 0), group, kept."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    normalised = texts.filter("doc_id is not null").withColumn("text", normalised_lines(F.col("text")))
    sketches = cut_lineage(normalised.mapInArrow(_sketch, SKETCH), "lines")
    short = sketches.filter((F.col("n_chars") < MIN_CHARS) & (F.col("n_words") >= SHORT_WORDS)).select("doc_id", "line", "digest")
    boilerplate = (
        short.select("digest", "doc_id").distinct().groupBy("digest").count().filter(F.col("count") >= SHORT_DOCUMENTS)
    )
    lines = (
        sketches.filter(F.col("n_chars") >= MIN_CHARS)
        .select("doc_id", "line", "digest")
        .union(short.join(boilerplate, "digest", "left_semi").select("doc_id", "line", "digest"))
    )
    place = F.struct("doc_id", "line")
    first = lines.groupBy("digest").agg(F.min(place).alias("first")).select("digest", "first.*")
    unique = sketches.join(first, ["digest", "doc_id", "line"], "left_semi")
    keyed = unique.select(
        F.explode("keys").alias("key"), "digest", F.col("n_chars").cast("long").alias("n_chars"), "simhash"
    )
    candidates = cut_lineage(
        keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_candidates, "src long, dst long, key long"),
        "line-candidates",
        free_shuffles=True,
    )
    pairs = candidates.filter("dst is not null").select("src", "dst").distinct()
    crowds = candidates.filter("dst is null").select(F.col("src").alias("digest"), "key").distinct()
    members = candidates.select(F.explode(F.array("src", "dst")).alias("id")).filter("id is not null").distinct()
    compared = cut_lineage(
        _line_texts(normalised, first.join(members.withColumnRenamed("id", "digest"), "digest", "left_semi")),
        "line-texts",
        free_shuffles=True,
    )
    similar_pairs = (
        pairs.join(compared.select(F.col("digest").alias("dst"), F.col("text").alias("b")), "dst")
        .join(compared.select(F.col("digest").alias("src"), F.col("text").alias("a")), "src")
        .select("src", "dst", "a", "b")
        .mapInArrow(_similar_pairs, "src long, dst long")
    )
    sizes = unique.select("digest", "n_chars", "simhash")
    crowded = crowds.join(sizes, "digest").select(F.col("digest").alias("id"), F.col("key").alias("label"), F.col("n_chars").alias("weight"))
    similar_crowds = (
        pairs_of_blocks(crowded, BLOCK_CHARS)
        .withColumnRenamed("id", "digest")
        .join(sizes, "digest")
        .join(compared, "digest")
        .groupBy("label", "low", "high")
        .applyInArrow(_similar_lines, "src long, dst long")
    )
    links = cut_lineage(similar_pairs, "similar-pairs", free_shuffles=True).union(
        cut_lineage(similar_crowds, "similar-crowds", free_shuffles=True)
    )
    groups = connected_components(members, links, [])
    grouped = lines.join(groups.withColumnRenamed("id", "digest"), "digest", "left").select(
        "doc_id", "line", F.coalesce("label", "digest").alias("group")
    )
    firsts = grouped.groupBy("group").agg(F.min(place).alias("first"))
    return grouped.join(firsts, "group").select("doc_id", "line", "group", (place == F.col("first")).alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, n_lines, n_removed and ``text`` without repeated lines.

    Of each group of similar lines the one in the document with the smallest id
    stays, of these the first.  Empty lines stay, and short ones that aren't boilerplate.  Null texts stay null,
    with no lines; rows without doc_id stay as they are and repeat nothing.
    """
    gone = line_groups(docs).filter("not kept").groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: ~F.array_contains(F.col("gone"), i))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(gone, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
    )
