"""Topic models of the review corpus: latent Dirichlet allocation by variational EM.

Document vectors are built from the pruned document-term counts with the
vocabulary in term order. Each pass over them is one Spark job in which every task
adds up what its documents say about the topics; only those sums (topics x
vocabulary) pass through the Spark driver. Topics
are numbered from 1. Statistics that only read the fitted weights (prevalence,
relevance, saliency, distances) are DataFrame aggregates over long tables of
``(topic, term, weight)`` and ``(doc_id, topic, weight)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.storagelevel import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.operators.topic_inference import (Sums, TopicWeights, as_sums, log_likelihood_bound, refined,
                                                  task_mixtures, task_statistics)

SWEEP_KS = (3, 5, 7, 10, 15, 20)


@dataclass
class TopicFit:
    model: TopicWeights
    vocabulary: list[str]
    vectors: DataFrame
    k: int


def document_vectors(dtm: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(doc_id, terms, counts)``: each document's places in the sorted vocabulary of ``dtm``, and their counts."""
    vocabulary = [r.term for r in dtm.select("term").distinct().orderBy("term").collect()]
    places = dtm.sparkSession.createDataFrame(list(enumerate(vocabulary)), "place int, term string")
    docs = dtm.join(F.broadcast(places), "term").groupBy("doc_id").agg(
        F.collect_list(F.struct("place", F.col("n").cast("bigint").alias("n"))).alias("found"))
    return docs.select("doc_id", F.col("found.place").alias("terms"), F.col("found.n").alias("counts")), vocabulary


def _sums(vectors: DataFrame, models: Sequence[TopicWeights]) -> list[Sums]:
    """What all documents add to each model, from one pass over them."""
    found = (vectors.select("terms", "counts")
                    .mapInArrow(partial(task_statistics, models=models), "model long, cell long, value double")
                    .groupBy("model", "cell").agg(F.sum("value").alias("value")).toArrow())
    model, cell, value = (c.to_numpy() for c in found.columns)
    rows = [np.zeros(m.weights.size + len(m.concentration) + 3) for m in models]
    for i, row in enumerate(rows):
        row[cell[model == i]] = value[model == i]
    return [as_sums(row, m) for row, m in zip(rows, models, strict=True)]


def fit_each(vectors: DataFrame, vocabulary: list[str], ks: Sequence[int], seed: int = 123,
             alpha: float = 0.1, max_iter: int = 20) -> list[TopicFit]:
    """One model for each topic count, all learning from the same ``max_iter`` passes over every document.

    ``alpha`` is the starting concentration of the documents' topics.
    """
    if not vocabulary:
        raise ValueError("no terms to find topics in")
    models = [TopicWeights(np.full(k, alpha), np.random.default_rng([seed, k]).gamma(100, 0.01, (k, len(vocabulary))))
              for k in ks]
    for _ in range(max_iter):
        models = [refined(m, sums) for m, sums in zip(models, _sums(vectors, models), strict=True)]
    return [TopicFit(m, vocabulary, vectors, int(k)) for k, m in zip(ks, models, strict=True)]


def fit_topics(vectors: DataFrame, vocabulary: list[str], k: int, seed: int = 123,
               alpha: float = 0.1, max_iter: int = 20) -> TopicFit:
    return fit_each(vectors, vocabulary, [k], seed, alpha, max_iter)[0]


def perplexities(fits: Sequence[TopicFit]) -> list[float]:
    """exp(-log-likelihood bound / tokens) of each fit on the training documents, which the fits share."""
    models = [fit.model for fit in fits]
    return [math.exp(-log_likelihood_bound(m, sums) / sums.tokens)
            for m, sums in zip(models, _sums(fits[0].vectors, models), strict=True)]


def perplexity(fit: TopicFit) -> float:
    return perplexities([fit])[0]


def topic_sweep(vectors: DataFrame, vocabulary: list[str], ks: Sequence[int] = SWEEP_KS,
                seed: int = 123, alpha: float = 0.1) -> DataFrame:
    """One row per k: documents, vocabulary size and perplexity. No k is chosen."""
    spark = vectors.sparkSession
    cached = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_docs = cached.count()
        fits = fit_each(cached, vocabulary, ks, seed, alpha)
        rows = [(fit.k, n_docs, len(vocabulary), p) for fit, p in zip(fits, perplexities(fits), strict=True)]
    finally:
        cached.unpersist()
    return spark.createDataFrame(rows, "k int, n_docs bigint, vocab_size bigint, "
                                       "perplexity double")


def topic_term_weights(fit: TopicFit) -> DataFrame:
    """``(topic, term, weight)`` for every topic and term; weights sum to 1 per topic."""
    shares = fit.model.weights / fit.model.weights.sum(axis=1, keepdims=True)
    return fit.vectors.sparkSession.createDataFrame(
        [(topic, term, float(share)) for topic, row in enumerate(shares, 1)
         for term, share in zip(fit.vocabulary, row, strict=True)], "topic int, term string, weight double")


def top_terms(phi: DataFrame, n: int = 10) -> DataFrame:
    order = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term"))
    return (phi.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
               .select("topic", F.col("rank").cast("int"), "term", "weight"))


def document_topics(fit: TopicFit) -> DataFrame:
    """``(doc_id, topic, weight)``: each document's inferred topic mixture."""
    id_type = fit.vectors.schema["doc_id"].dataType.simpleString()
    mixed = fit.vectors.select("doc_id", "terms", "counts").mapInArrow(
        partial(task_mixtures, model=fit.model), f"doc_id {id_type}, shares array<double>")
    return mixed.select("doc_id", F.posexplode("shares").alias("pos", "weight")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("topic"), "weight")


def dominant_topic(theta: DataFrame) -> DataFrame:
    """The heaviest topic per document, the lowest topic number winning a tie."""
    best = F.min(F.struct((-F.col("weight")).alias("neg"), F.col("topic")))
    return theta.groupBy("doc_id").agg(best.alias("b")).select(
        "doc_id", F.col("b.topic").alias("topic"), (-F.col("b.neg")).alias("weight"))


def topic_prevalence(theta: DataFrame, lengths: DataFrame) -> DataFrame:
    """Each topic's token-weighted share of the corpus."""
    weighted = theta.join(lengths, "doc_id").groupBy("topic").agg(
        F.sum(F.col("weight") * F.col("token_count")).alias("mass"))
    return weighted.select("topic", (F.col("mass") / F.sum("mass").over(Window.partitionBy()))
                           .alias("prevalence"))


def topics_by_score(theta: DataFrame, lengths: DataFrame, scores: DataFrame, phi: DataFrame,
                    n: int = 10) -> DataFrame:
    """Each topic's token-weighted share of the reviews of a score, against its share of all.

    ``scores`` has ``doc_id`` and ``review_score``. ``lift`` is above 1 where a score's
    reviews dwell on the topic more than reviews do overall.
    """
    shares = theta.join(lengths, "doc_id").join(scores, "doc_id").groupBy("review_score", "topic").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum("token_count").alias("token_count"),
        (F.sum(F.col("weight") * F.col("token_count")) / F.sum("token_count")).alias("topic_share"))
    terms = top_terms(phi, n).groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias("terms"))
    return (shares.join(topic_prevalence(theta, lengths), "topic").join(terms, "topic")
            .select("review_score", "topic", "doc_count", "token_count", "topic_share",
                    (F.col("topic_share") / F.col("prevalence")).alias("lift"), "terms"))


def term_relevance(phi: DataFrame, prevalence: DataFrame, lam: float = 0.6,
                   n: int = 30) -> DataFrame:
    """Top ``n`` terms per topic by relevance, with each term's saliency.

    relevance = lam ln phi + (1 - lam) ln(phi / p(w)), p(w) = sum_t p(t) phi;
    saliency = p(w) sum_t q(t|w) ln(q(t|w) / p(t)), q(t|w) = p(t) phi / p(w).
    """
    joint = phi.join(F.broadcast(prevalence), "topic").withColumn(
        "pw_part", F.col("prevalence") * F.col("weight"))
    by_term = Window.partitionBy("term")
    with_pw = joint.withColumn("pw", F.sum("pw_part").over(by_term))
    q = F.col("pw_part") / F.col("pw")
    with_kl = with_pw.withColumn(
        "kl_part", F.when(q > 0, q * F.log(q / F.col("prevalence"))).otherwise(F.lit(0.0)))
    scored = with_kl.select(
        "topic", "term",
        (F.lit(lam) * F.log("weight") + F.lit(1 - lam) * F.log(F.col("weight") / F.col("pw")))
        .alias("relevance"),
        (F.col("pw") * F.sum("kl_part").over(by_term)).alias("saliency"))
    order = Window.partitionBy("topic").orderBy(F.col("relevance").desc_nulls_last(),
                                                F.col("term"))
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
                  .select("topic", F.col("rank").cast("int"), "term", "relevance", "saliency"))


def topic_distances(phi: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence (natural log) of every pair of topics."""
    a = phi.select(F.col("topic").alias("topic_a"), "term", F.col("weight").alias("p"))
    b = phi.select(F.col("topic").alias("topic_b"), "term", F.col("weight").alias("q"))
    m = (F.col("p") + F.col("q")) / 2

    def part(x: str):
        return F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) / m)).otherwise(F.lit(0.0))

    pairs = a.join(b, "term").filter(F.col("topic_a") < F.col("topic_b"))
    return pairs.groupBy("topic_a", "topic_b").agg(
        (0.5 * F.sum(part("p")) + 0.5 * F.sum(part("q"))).alias("divergence"))
