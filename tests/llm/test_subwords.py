"""Quality scores by subword embeddings: held-out accuracy, and texts that aren't ordinary."""

from __future__ import annotations

import os

import numpy as np
import pytest

from chromaloop.llm import queries, subwords


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scoring(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) >= 0.97 and np.mean(bad) <= 0.05


@pytest.fixture(scope="module")
def model():
    """Trained on made-up texts: plain sentences are good, rows of symbols bad."""
    good = [f"the cat number {i} sat on the mat and slept" for i in range(40)]
    bad = [f"$$$ ### {i} *** ### $$$ *** ###" for i in range(40)]
    return subwords.train(good + bad, np.repeat([1, 0], 40))


def test_odd_rows_are_scored(spark, model):
    long_text = "the cat sat on the mat and slept\n" * 60_000
    texts = ["the cat slept on the mat", "### $$$ ***", long_text, "x" * 1_200_000, "", None, " \n\t", "é漢😀", "é漢😀"]
    table = spark.createDataFrame([(i, t, "x", -1.0) for i, t in enumerate(texts)], "doc_id long, text string, label string, score double")
    found = {r.doc_id: r.score for r in subwords.quality_scores(table, model).collect()}
    assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values())
    assert found[0] > 0.9 and found[2] > 0.9 and found[1] < 0.1
    assert found[4] == found[5] == found[6] and found[7] == found[8]
    assert subwords.quality_scores(table.limit(0), model).count() == 0


def test_cutting_a_long_text_changes_little(model, monkeypatch):
    data = np.frombuffer(("the cat sat on the mat ### and slept " * 500).encode(), dtype=np.uint8)
    whole = model.probabilities(data, np.array([0, len(data)]))
    monkeypatch.setattr(subwords, "PIECE_BYTES", 1000)
    assert len(subwords.piece_ends(data)) > 10
    assert abs(model.probabilities(data, np.array([0, len(data)])) - whole).max() < 0.01


def test_texts_of_a_batch_are_scored_alone(model):
    texts = ["the cat", "### $$$", "", "sat on the mat"]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    together = model.probabilities(data, np.cumsum([0, *map(len, texts)]))
    for row, text in zip(together, texts, strict=True):
        alone = np.frombuffer(text.encode(), dtype=np.uint8)
        assert np.allclose(row, model.probabilities(alone, np.array([0, len(alone)]))[0])


def test_without_examples_every_label_is_equally_likely():
    assert subwords.train([], np.array([], dtype=int)).probabilities(np.zeros(0, np.uint8), np.array([0, 0]))[0, 1] == 0.5
