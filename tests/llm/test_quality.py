"""The compression classifier on made-up labelled texts."""

from __future__ import annotations

import numpy as np

from bazaarlens.llm import compression_quality as quality


def texts_of(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Sentences of made-up words, and as many of symbols between cut words."""
    rng = np.random.default_rng(seed)
    words = [a + b + c for a in ("lo", "mi", "ra", "te") for b in ("ta", "ne", "su") for c in ("", "n", "ser")]

    def text(good: bool) -> str:
        drawn = rng.choice(words, rng.integers(20, 300))
        return " ".join(drawn) + "." if good else " | ".join(w[:3].upper() + "#" for w in drawn)

    labels = np.array([i % 4 != 0 for i in range(n)], int)
    return [text(bool(label)) for label in labels], labels


def test_good_and_bad_texts_are_told_apart(spark):
    texts, labels = texts_of(1200, 1)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5000, None, "x"), (5001, "", "x"), (5002, texts[1] * 400, "x"), (1, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    known = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels) if i < 800] + [(900, None)], "doc_id long, quality int")
    model = quality.train(docs, known)
    found = quality.with_quality(docs, model)
    scores = {r.doc_id: r.quality for r in found.collect()}
    assert found.columns == ["doc_id", "text", "quality"] and found.count() == len(rows)
    assert np.mean([(scores[i] >= 0.7) == labels[i] for i in range(800, 1200)]) > 0.98
    assert scores[5000] == scores[5001] and 0 <= scores[5000] <= 1 and scores[5002] >= 0.7
    assert quality.with_quality(docs.where("false"), model).count() == 0


def test_scores_are_probabilities():
    texts, labels = texts_of(2000, 2)
    noisy = np.where(np.random.default_rng(3).random(2000) < 0.1, 1 - labels, labels)
    data = [t.encode() for t in texts]
    model = quality.fit(data[:1500], noisy[:1500])
    scores = np.array([quality.score(t, model) for t in data[1500:]])
    assert abs(scores.mean() - noisy[1500:].mean()) < 0.05
    assert 0.8 < scores[labels[1500:] == 1].mean() < 0.97


def test_one_label_or_none_gives_one_score():
    for texts, labels in (([], []), ([b"a", b""], [1, 1]), ([b"a", b"b", b"", b""], [1, 1, 0, 0])):
        model = quality.fit(texts, np.array(labels))
        assert 0 < quality.score(b"some text", model) < 1
    assert quality.fit([b"a"] * 3, np.ones(3)).intercept > 0


def test_each_texts_pieces_are_all_compressed():
    texts, labels = texts_of(400, 4)
    model = quality.fit([t.encode() for t in texts], labels)
    bad = texts[0].encode()
    alone, with_good = quality.size_difference(bad * 50, model), quality.size_difference(bad * 50 + texts[1].encode() * 200, model)
    assert alone < 0 < with_good
