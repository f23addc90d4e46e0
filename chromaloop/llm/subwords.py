"""Quality scores from supervised subword embeddings.

Every word, pair of adjoining words and run of three or four characters of a word
(its ends marked) is hashed to one of ``BUCKETS`` learned vectors; all pairs of equal
words share one.  A document is the average of its vectors, and a softmax layer over
that average gives the chance of each label.  Vectors and layer are trained together by
stochastic gradient descent on a bounded sample of labelled documents.

The layer is linear, so for scoring it is applied to every vector beforehand:
what is left is one number per bucket and label but the first, averaged over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloop.llm.words import hash_words, mix, text_slices

BUCKETS = 1 << 18
DIMENSIONS = 16
#: Lengths of the character runs.
RUNS = (3, 4)
#: Labelled documents to train on: at most so many of each label, of at most so many bytes each.
TRAIN_DOCUMENTS = 1500
TRAIN_BYTES = 10_000
#: Passes over these documents: at least so many, and more for a small sample, up to about so many steps.
EPOCHS, STEPS = 4, 6000
#: Step size of the first document; it falls evenly to zero.
STEP = 4.0
LABELS = 2
#: Bytes taken apart at once; a pair of words on both sides of a cut between two pieces is left out.
PIECE_BYTES = 1 << 19

_SPACES = np.array([0x20, *range(0x09, 0x0E)], dtype=np.uint8)


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of adjoining texts, a space before, between and after them, and the first of each text."""
    marked = np.insert(data, offsets, 0x20)
    code = np.frombuffer(marked.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    before = np.concatenate([[0], np.cumsum((marked & 0xC0) != 0x80)])
    code = np.where((code >= 0x09) & (code <= 0x0D), 0x20, code).astype(np.uint64)
    return code, before[offsets + np.arange(len(offsets))]


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every feature of adjoining texts."""
    words, _, _, at = hash_words(data, offsets)
    text_of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    adjoin = text_of_word[1:] == text_of_word[:-1]
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), mix(words[:-1] * np.uint64(3) + words[1:]))
    buckets = [words, pairs[adjoin]]
    owners = [text_of_word, text_of_word[1:][adjoin]]
    code, first = _characters(data, offsets)
    space = code == 0x20
    text_of_character = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for length in RUNS:
        n = max(0, len(code) - length + 1)
        run, whole = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
        for k in range(length):
            run = run * np.uint64(0x9E3779B97F4A7C15) + code[k : k + n]
            if 0 < k < length - 1:  # a space inside would join two words
                whole &= ~space[k : k + n]
        place = np.flatnonzero(whole)
        buckets.append(mix(run[place] + np.uint64(length)))
        owners.append(text_of_character[place])
    return (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owners)


def piece_ends(data: np.ndarray) -> list[int]:
    """Where to cut bytes of over ``PIECE_BYTES``, always at white space, so that memory stays bounded."""
    ends = []
    while len(data) - (ends[-1] if ends else 0) > PIECE_BYTES:
        low = (ends[-1] if ends else 0) + PIECE_BYTES
        while low < len(data) and not (space := np.flatnonzero(np.isin(data[low : low + PIECE_BYTES], _SPACES))).size:
            low += PIECE_BYTES
        if low >= len(data):
            break
        ends.append(low + int(space[0]))
    return ends


@dataclass(frozen=True)
class SubwordModel:
    """How far each bucket, and every text from the start, favours a label over label 0."""

    table: np.ndarray
    base: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Chance of each label for each of some adjoining texts."""
        n, first = len(offsets) - 1, 0
        totals, count = np.zeros((n, len(self.base))), np.zeros(n)
        for end in [*piece_ends(data), len(data)]:
            bucket, text = text_features(data[first:end], np.clip(offsets, first, end) - first)
            count += np.bincount(text, minlength=n)
            for label, row in enumerate(self.table, 1):
                totals[:, label] += np.bincount(text, row[bucket], n)
            first = end
        return _softmax(totals / np.maximum(1, count)[:, None] + self.base)


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> SubwordModel:
    """A model from whole labelled texts; without any, every label is equally likely."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, base = np.zeros((LABELS, DIMENSIONS)), np.zeros(LABELS)
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        bucket, count = np.unique(text_features(data, np.array([0, len(data)]))[0], return_counts=True)
        bags.append((bucket, (count / max(1, count.sum())).astype(np.float32)))
    wanted = np.eye(LABELS)[labels]
    epochs = max(EPOCHS, STEPS // max(1, len(bags)))
    for done, i in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])):
        bucket, share = bags[i]
        step = STEP * (1 - done / (epochs * len(bags)))
        average = share @ vectors[bucket]
        error = wanted[i] - _softmax(layer @ average + base)
        vectors[bucket] += step * share[:, None] * (error @ layer)
        layer += step * np.outer(error, average)
        base += 0.01 * step * error
    return SubwordModel(((layer[1:] - layer[0]) @ vectors.T).astype(np.float32), base - base[0])


def train_on(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """A model from a bounded sample of the documents that ``labels`` (doc_id, label) covers.

    The sample is the same on every run: it takes the documents of each label in
    the order of a hash of their ids.  Labels other than 0 and 1 take no part.
    """
    sized = docs.select("doc_id", "text").filter(F.octet_length("text").between(1, TRAIN_BYTES))
    known = labels.filter("doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    chosen = None
    for label in range(LABELS):
        some = known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = sized.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    return train([r.text for r in rows], np.array([r.label for r in rows], dtype=np.int64))


def quality_scores(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``score``, the chance of label 1 for the whole text.

    Null texts score like empty ones, which have no features: by the share of each
    label among the training documents.  Repeated rows are scored each, and other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.probabilities(d, o)[:, 1] for _, _, d, o in text_slices(batch.column("text"), PIECE_BYTES // 2)]
            scores = np.concatenate([*parts, np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        score, "doc_id long, score double"
    )
