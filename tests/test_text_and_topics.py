"""Text preparation against a plain-Python version, and topic-model invariants."""

from __future__ import annotations

import math
import os
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.functions.text import DEFAULT_SUFFIXES, stopword_list
from bazaarlens.operators import corpus, topics
from bazaarlens.operators.topic_inference import TopicWeights, log_means, mixtures
from bazaarlens.plans.marketplace import wide_table
from conftest import data_root

PUNCT = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def clean(text, stop):
    text = text.lower()
    text = "".join(ch for ch in text if ch not in PUNCT)
    text = re.sub("[0-9]", "", text)
    tokens = [t for t in re.split(r"\s+", text) if t]
    return [t for t in tokens if t not in stop]


def stem_of(token, suffixes=DEFAULT_SUFFIXES, min_stem=3):
    for s in sorted(suffixes, key=lambda s: (-len(s), s)):
        if token.endswith(s) and len(token) - len(s) >= min_stem:
            return token[: len(token) - len(s)]
    return token


def test_stems_of_examples():
    assert stem_of("produtos") == stem_of("produto") == "produt"
    assert stem_of("mas") == "mas"


def test_cleaning_and_stemming_match_python(spark):
    stop = set(stopword_list())
    # Made-up review comments for the test, with punctuation, digits, emoji and odd spaces.
    rows = [("d1", "Produto ÓTIMO!!! chegou em 2 dias 👍"),
            ("d2", "  não\r\ngostei...   entrega\tatrasada, 10/10 "),
            ("d3", "e o a de"),
            ("d4", "rápidamente; produtos novos")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = {r.doc_id: r.tokens for r in corpus.corpus_tokens(docs).collect()}
    for doc_id, text in rows:
        want = clean(text, stop)
        # Java's (?U)\s also splits on no-break spaces, as Python's \s does.
        assert got[doc_id] == want, doc_id
    vocab = {r.token: r.stem for r in
             corpus.stem_vocabulary(corpus.corpus_tokens(docs)).collect()}
    assert vocab == {t: stem_of(t) for ts in got.values() for t in ts}


@pytest.fixture(scope="module")
def tiny_corpus(spark):
    wide = wide_table(spark, os.path.join(data_root(), "sf0.01"))
    docs = corpus.review_corpus(wide).cache()
    tokens = corpus.corpus_tokens(docs).cache()
    return docs, tokens


def test_document_terms_match_python(tiny_corpus):
    docs, tokens = tiny_corpus
    n_docs = tokens.count()
    dtm = corpus.document_terms(tokens, n_docs)
    got = {(r.doc_id, r.term): r.n for r in dtm.collect()}
    counts = {}
    for r in tokens.collect():
        for t in r.tokens:
            term = stem_of(t)
            if len(term) >= 3:
                counts[(r.doc_id, term)] = counts.get((r.doc_id, term), 0) + 1
    df = {}
    for (_, term) in counts:
        df[term] = df.get(term, 0) + 1
    want = {k: v for k, v in counts.items() if df[k[1]] > 0.01 * n_docs}
    assert got == want
    lengths = {r.doc_id: r.token_count for r in corpus.document_lengths(dtm).collect()}
    freqs = corpus.term_frequencies(dtm).collect()
    assert sum(lengths.values()) == sum(r.term_count for r in freqs)
    assert min(lengths.values()) >= 1


def test_topic_invariants(tiny_corpus):
    _, tokens = tiny_corpus
    dtm = corpus.document_terms(tokens, tokens.count()).cache()
    vectors, vocabulary = topics.document_vectors(dtm)
    fit = topics.fit_topics(vectors.cache(), vocabulary, k=3, max_iter=5)
    phi = topics.topic_term_weights(fit).cache()
    sums = phi.groupBy("topic").agg(F.sum("weight").alias("s"), F.count("*").alias("n")).collect()
    assert sorted(r.topic for r in sums) == [1, 2, 3]
    assert all(abs(r.s - 1) < 1e-9 and r.n == len(vocabulary) for r in sums)
    theta = topics.document_topics(fit).cache()
    per_doc = theta.groupBy("doc_id").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-6 for r in per_doc)
    assert len(per_doc) == dtm.select("doc_id").distinct().count()
    dominant = topics.dominant_topic(theta).collect()
    assert all(r.weight >= 1 / 3 - 1e-9 for r in dominant)
    prevalence = topics.topic_prevalence(theta, corpus.document_lengths(dtm)).collect()
    assert abs(sum(r.prevalence for r in prevalence) - 1) < 1e-9
    distances = topics.topic_distances(phi).collect()
    assert len(distances) == 3
    assert all(0 <= r.divergence <= math.log(2) + 1e-12 for r in distances)
    relevance = topics.term_relevance(phi, topics.topic_prevalence(
        theta, corpus.document_lengths(dtm)), n=5).collect()
    assert len(relevance) == 3 * min(5, len(vocabulary))
    perplexity = topics.perplexity(fit)
    assert math.isfinite(perplexity) and perplexity > 1


def test_every_pass_counts_every_document_once(spark):
    # Made-up documents: half speak of delivery, half of quality.
    rows = [(f"d{i}", t, 1 + i % 3) for i in range(400) for t in (("late", "parcel") if i % 2 else ("fine", "sturdy"))]
    vectors, vocabulary = topics.document_vectors(spark.createDataFrame(rows, "doc_id string, term string, n bigint"))
    first, second = topics.fit_each(vectors.cache(), vocabulary, [2, 3], seed=1)
    for fit in (first, second):
        # Besides a prior of 1 / k for each term and topic, a model holds each token once.
        assert fit.model.weights.sum() == pytest.approx(sum(r[2] for r in rows) + len(vocabulary))
    assert vocabulary == ["fine", "late", "parcel", "sturdy"]
    late = (first.model.weights / first.model.weights.sum(axis=1, keepdims=True))[:, 1:3].sum(axis=1)
    assert sorted(late) == pytest.approx([0, 1], abs=0.01)
    assert topics.perplexities([first, second])[0] == pytest.approx(topics.perplexity(first))


def test_topics_of_a_document_satisfy_their_equation():
    model = TopicWeights(np.array([0.1, 0.2, 0.3]), np.random.default_rng(5).gamma(1, 5, (3, 7)))
    counts = np.random.default_rng(6).poisson(1.5, (50, 7)).astype(float)
    found = mixtures(counts, model, tolerance=1e-5)
    share = np.exp(log_means(found))[:, :, None] * np.exp(log_means(model.weights))
    share /= share.sum(axis=1, keepdims=True)
    assert found == pytest.approx(model.concentration + (share * counts[:, None, :]).sum(axis=2), abs=1e-3)


def test_unicode_normalisation_is_not_applied(spark):
    # Made-up text: a decomposed accent stays as typed.
    text = unicodedata.normalize("NFD", "ótimo")
    docs = spark.createDataFrame([("d", text)], "doc_id string, text string")
    assert corpus.corpus_tokens(docs).first().tokens == [text]
