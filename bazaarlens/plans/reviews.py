"""Review text jobs: the corpus, its tokens and terms, and topic models.

The pruned document-term table is stored once per job below the shared
checkpoint folder, and so are the document vectors that LDA iterates over:
each pass then reads Parquet instead of replaying the text
cleaning, and a lost executor recomputes only its share of the stored files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.text import lowercase, strip_digits, strip_punctuation
from bazaarlens.operators import corpus, topics
from bazaarlens.session import run_dir, stage
from bazaarlens.sources.tables import read_table

DEFAULT_TOPICS = 5


def review_corpus(spark: SparkSession, tables_dir: str, max_score: int = 5) -> DataFrame:
    """The commented reviews; every review is in the wide table, so its own table is enough."""
    return corpus.review_corpus(read_table(spark, tables_dir, "order_reviews"), max_score)


def review_clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_tokens(review_corpus(spark, tables_dir))


def review_stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.stem_vocabulary(review_clean_tokens(spark, tables_dir))


def _document_terms(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    folder = run_dir(spark, job)
    tokens = stage(review_clean_tokens(spark, tables_dir), f"{folder}/tokens")
    dtm = corpus.document_terms(tokens, tokens.count())
    return stage(dtm, f"{folder}/terms")


def review_document_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _document_terms(spark, tables_dir, "review_document_terms")


def negative_review_words(spark: SparkSession, tables_dir: str, max_score: int = 2) -> DataFrame:
    """Words that set reviews with a score up to ``max_score`` apart from the others."""
    documents = stage(review_corpus(spark, tables_dir), f"{run_dir(spark, 'negative_review_words')}/documents")
    return corpus.telling_words(corpus.corpus_tokens(documents), documents.select(
        "doc_id", (F.col("review_score") <= max_score).alias("is_negative")))


def review_document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.document_lengths(_document_terms(spark, tables_dir, "review_document_lengths"))


def review_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.term_frequencies(_document_terms(spark, tables_dir, "review_term_frequencies"))


DEFAULT_TRANSFORMS: tuple[Callable[[Column], Column], ...] = (
    lowercase, strip_punctuation, strip_digits, corpus.squeeze_spaces)


def review_text_transform(spark: SparkSession, tables_dir: str,
                          steps: Sequence[Callable[[Column], Column]] = DEFAULT_TRANSFORMS
                          ) -> DataFrame:
    """Each review document with ``steps`` applied to its text, in order."""
    return corpus.transform_texts(review_corpus(spark, tables_dir), steps)


def _vectors(spark: SparkSession, tables_dir: str, job: str):
    dtm = _document_terms(spark, tables_dir, job)
    vectors, vocabulary = topics.document_vectors(dtm)
    return dtm, stage(vectors, f"{run_dir(spark, job)}/vectors"), vocabulary


def topic_sweep(spark: SparkSession, tables_dir: str,
                ks: Sequence[int] = topics.SWEEP_KS) -> DataFrame:
    _, vectors, vocabulary = _vectors(spark, tables_dir, "topic_sweep")
    return topics.topic_sweep(vectors, vocabulary, ks)


def _fit(spark: SparkSession, tables_dir: str, job: str, k: int):
    dtm, vectors, vocabulary = _vectors(spark, tables_dir, job)
    return dtm, topics.fit_topics(vectors, vocabulary, k)


def topic_term_weights(spark: SparkSession, tables_dir: str,
                       k: int = DEFAULT_TOPICS) -> DataFrame:
    _, fit = _fit(spark, tables_dir, "topic_term_weights", k)
    return topics.topic_term_weights(fit)


def topic_top_terms(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOPICS,
                    n: int = 10) -> DataFrame:
    _, fit = _fit(spark, tables_dir, "topic_top_terms", k)
    return topics.top_terms(topics.topic_term_weights(fit), n)


def review_document_topics(spark: SparkSession, tables_dir: str,
                           k: int = DEFAULT_TOPICS) -> DataFrame:
    _, fit = _fit(spark, tables_dir, "review_document_topics", k)
    return topics.document_topics(fit)


def review_dominant_topic(spark: SparkSession, tables_dir: str,
                          k: int = DEFAULT_TOPICS) -> DataFrame:
    _, fit = _fit(spark, tables_dir, "review_dominant_topic", k)
    return topics.dominant_topic(topics.document_topics(fit))


def _prevalence(dtm: DataFrame, fit) -> DataFrame:
    return topics.topic_prevalence(topics.document_topics(fit), corpus.document_lengths(dtm))


def topic_prevalence(spark: SparkSession, tables_dir: str,
                     k: int = DEFAULT_TOPICS) -> DataFrame:
    dtm, fit = _fit(spark, tables_dir, "topic_prevalence", k)
    return _prevalence(dtm, fit)


def topic_term_relevance(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOPICS,
                         lam: float = 0.6, n: int = 30) -> DataFrame:
    dtm, fit = _fit(spark, tables_dir, "topic_term_relevance", k)
    return topics.term_relevance(topics.topic_term_weights(fit), _prevalence(dtm, fit), lam, n)


def topic_distances(spark: SparkSession, tables_dir: str,
                    k: int = DEFAULT_TOPICS) -> DataFrame:
    _, fit = _fit(spark, tables_dir, "topic_distances", k)
    return topics.topic_distances(topics.topic_term_weights(fit))


def review_topics_by_score(spark: SparkSession, tables_dir: str,
                           k: int = DEFAULT_TOPICS) -> DataFrame:
    """What buyers write about at each review score."""
    job = "review_topics_by_score"
    dtm, fit = _fit(spark, tables_dir, job, k)
    theta = stage(topics.document_topics(fit), f"{run_dir(spark, job)}/document_topics")
    scores = review_corpus(spark, tables_dir).select("doc_id", "review_score")
    return topics.topics_by_score(theta, corpus.document_lengths(dtm), scores, topics.topic_term_weights(fit))
