"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel of two strings counts the four-letter subsequences they share, each
weighted down by the gaps it spans (at most two letters), so an insult with a
letter inserted or left out stays close to the plain one.  Characters that
aren't letters are skipped, digits that stand for letters are read as these.

Training takes labelled documents apart into sentences, and these into phrases of
a few letters, which never reach over a sentence's end.  Words of the sentences
serve as Nystroem landmarks: the kernel of a phrase with each landmark, whitened
by the landmarks' own kernel matrix, is its feature vector, on which a linear
machine is trained.  Only one phrase of a toxic document need be toxic, so each
round takes the highest-scoring one as its example.

The kernel is an inner product of subsequence counts, therefore the weights of
all landmarks fold into one table with a weight per subsequence.  Scoring adds
up table entries over the whole text; a document counts as its worst phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloop.llm.words import text_slices

LETTERS = 4
MAX_GAPS = 2
GAP_WEIGHT = 0.6
#: Subsequences of one phrase begin within so many letters.
PHRASE = 12
#: Offsets of the second to fourth letter from the first.
PATTERNS = list(combinations(range(1, LETTERS + MAX_GAPS), LETTERS - 1))

#: Labelled documents to train on: at most so many toxic and so many others, of at most so many bytes each.
TRAIN_TOXIC = 1000
TRAIN_OTHERS = 2000
TRAIN_BYTES = 20_000
LANDMARKS = 200
ROUNDS = 4

SPACE, END, SKIP = 0, 31, 255


def _classes() -> np.ndarray:
    """Letter class of each byte: 1-26 for a-z, 27-30 for other letters' last bytes."""
    out = np.full(256, SKIP, dtype=np.uint8)
    out[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = SPACE
    out[0x0A] = END
    for i in range(26):
        out[65 + i] = out[97 + i] = i + 1
    for digit, letter in zip("0134578$@", "oieasTbsa".lower(), strict=True):
        out[ord(digit)] = ord(letter) - 96
    out[0x80:0xC0] = 27 + np.arange(64) % 4
    return out


_CLASS = _classes()


def letter_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of adjoining texts, each closed by a phrase of END, and where each starts.

    A line break ends a sentence, and so does ``.``, ``!`` or ``?`` before white space.
    """
    closing = np.tile(np.array([0x20] + [0x0A] * (PHRASE - 1), dtype=np.uint8), len(offsets) - 1)
    data = np.insert(data, np.repeat(offsets[1:], PHRASE), closing)
    code = _CLASS[data]
    stop = (data[:-1] == 0x2E) | (data[:-1] == 0x21) | (data[:-1] == 0x3F)
    ends = np.flatnonzero(stop & ((code[1:] == SPACE) | (code[1:] == END)))
    code[ends], code[ends + 1] = SPACE, END
    kept = code != SKIP
    starts = offsets[:-1] + PHRASE * np.arange(len(offsets) - 1)
    before = np.concatenate([[0], np.cumsum(kept)])
    return code[kept], before[starts]


def _subsequences(code: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Per pattern: the subsequence number at each position, and the pattern's weight."""
    padded = np.concatenate([code, np.full(LETTERS + MAX_GAPS, END, dtype=np.uint8)]).astype(np.int32)
    shifted = [padded << 5 * (LETTERS - 1 - k) for k in range(LETTERS)]
    n = len(code)
    for pattern in PATTERNS:
        number = shifted[0][:n].copy()
        for k, offset in enumerate(pattern, 1):
            number |= shifted[k][offset : offset + n]
        yield number, GAP_WEIGHT ** (pattern[-1] - LETTERS + 1)


def phrase_scores(code: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of the phrase that ends at each position of a letter stream."""
    total = np.zeros(len(code) + PHRASE)
    for number, weight in _subsequences(code):
        total[PHRASE:] += weights[number] * np.float32(weight)
    total = np.cumsum(total)
    return total[PHRASE:] - total[:-PHRASE]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per subsequence, and slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def worst_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest phrase score of each of some adjoining texts."""
        code, texts = letter_stream(data, offsets)
        return np.maximum.reduceat(phrase_scores(code, self.weights), texts)

    def probabilities(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _features(codes: list[np.ndarray]) -> list[dict[int, float]]:
    out = []
    for code in codes:
        counts: Counter[int] = Counter()
        for number, weight in _subsequences(code):
            for x in number[_inside(number)]:
                counts[int(x)] += weight
        out.append(counts)
    return out


def _inside(number: np.ndarray) -> np.ndarray:
    """Subsequences that don't reach over a sentence's end."""
    return np.logical_and.reduce([(number >> 5 * k) & 31 != END for k in range(LETTERS)])


def _landmarks(codes: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """Words that tell toxic documents from others, and the most frequent of the others."""
    seen = (Counter(), Counter())
    for code, label in zip(codes, toxic, strict=True):
        text = np.where(code == END, SPACE, code).astype(np.uint8).tobytes()
        seen[int(label)].update({w for w in text.split(b"\0") if len(w) > 2})
    odds = {w: (n + 0.5) / (seen[0][w] + 0.5) for w, n in seen[1].items() if n > 1}
    chosen = sorted(odds, key=lambda w: (-odds[w], w))[:LANDMARKS]
    chosen += sorted(seen[0], key=lambda w: (-seen[0][w], w))[:LANDMARKS]
    return [np.frombuffer(b"\0" + w + b"\0", dtype=np.uint8) for w in dict.fromkeys(chosen)]


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a squared-hinge support vector machine, by Newton steps on its active examples."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        xa = x[active] * share[active, None]
        w = np.linalg.solve(xa.T @ x[active] + penalty * np.eye(len(w)) / len(w), xa.T @ y[active])
    return w


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """A model from whole labelled texts; without examples of both labels all scores are the base rate."""
    weights = np.zeros(1 << 5 * LETTERS, dtype=np.float32)
    if len(set(toxic)) < 2:
        return ToxicityModel(weights, 0.0, 4.0 if len(toxic) and toxic[0] else -4.0)
    raw = [np.frombuffer(t.encode(), dtype=np.uint8) for t in texts]
    codes = [letter_stream(r, np.array([0, len(r)]))[0] for r in raw]
    landmarks = _features(_landmarks(codes, toxic))
    known = {x: i for i, x in enumerate(sorted({x for f in landmarks for x in f}))}
    position = np.full(len(weights), -1)
    position[list(known)] = list(known.values())
    basis = np.zeros((len(known), len(landmarks)))
    for j, counts in enumerate(landmarks):
        for x, n in counts.items():
            basis[known[x], j] = n
    basis /= np.sqrt((basis**2).sum(axis=0)) + 1e-9
    values, vectors = np.linalg.eigh(basis.T @ basis)
    strong = values > 1e-3 * values[-1]
    basis = basis @ (vectors[:, strong] / np.sqrt(values[strong]))  # whitened landmarks

    def kernel_features(code: np.ndarray, last: int) -> np.ndarray:
        first = max(0, last + 1 - PHRASE)
        out = np.zeros(basis.shape[1])
        for number, weight in _subsequences(code[first : last + LETTERS + MAX_GAPS]):
            at = position[number[: last + 1 - first]]
            out += weight * basis[at[at >= 0]].sum(axis=0)
        return np.append(out, 1.0)

    examples, labels = [], []
    for round_no in range(ROUNDS):
        # Before there are weights, the landmark words that only toxic documents have point out the phrases.
        current = weights if round_no else _first_guess(landmarks[: LANDMARKS // 2], len(weights))
        for code, label in zip(codes, toxic, strict=True):
            examples.append(kernel_features(code, int(phrase_scores(code, current).argmax())))
            labels.append(1.0 if label else -1.0)
            if not label and not round_no:
                examples.append(kernel_features(code, len(code) // 2))
                labels.append(-1.0)
        fitted = _fit_linear(np.array(examples), np.array(labels))
        weights = np.zeros(len(weights), dtype=np.float32)
        weights[list(known)] = basis @ fitted[:-1]
    model = ToxicityModel(weights)
    worst = np.array([phrase_scores(c, weights).max() for c in codes])
    return ToxicityModel(model.weights, *_calibrate(worst, toxic))


def _first_guess(landmarks: list[dict[int, float]], size: int) -> np.ndarray:
    weights = np.zeros(size, dtype=np.float32)
    for counts in landmarks:
        for x, n in counts.items():
            weights[x] = max(weights[x], n)
    return weights


def _calibrate(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve with even chances at the best threshold."""
    order = np.argsort(worst, kind="stable")
    label = toxic[order].astype(bool)
    wrong = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum(~label[::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    cut = int(best[len(best) // 2])
    low, high = worst[order[max(0, cut - 1)]], worst[order[min(len(order) - 1, cut)]]
    spread = worst[toxic == 1].mean() - worst[toxic == 0].mean()
    slope = 8 / max(float(spread), 1e-6)
    return slope, -slope * float(low + high) / 2


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of the documents that ``labels`` (doc_id, toxic) covers.

    The sample is the same on every run: it takes the documents in the order of
    a hash of their ids.
    """
    sized = docs.select("doc_id", "text").filter(F.octet_length("text").between(1, TRAIN_BYTES))
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = None
    for label, most in ((0, TRAIN_OTHERS), (1, TRAIN_TOXIC)):
        some = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = sized.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return train([r.text for r in rows], np.array([r.toxic for r in rows], dtype=np.int64))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``score`` (0 to 1) of the whole text.

    Null texts score like empty ones: as a phrase without letters.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                model.probabilities(model.worst_phrases(data, offsets))
                for _, _, data, offsets in text_slices(batch.column("text"), 1 << 20)
            ]
            scores = np.concatenate([*parts, np.zeros(0)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        score, "doc_id long, score double"
    )
