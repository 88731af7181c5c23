"""The review corpus: documents, tokens, stems and pruned document-term counts.

All steps are JVM-side expressions and aggregates. Stems come from a fixed
suffix list applied as an expression per token, so no vocabulary table has to
be joined back to the tokens. Rare-term pruning keeps terms found in more
than ``(1 - sparse)`` of the documents; at most ``avg distinct terms per
document / (1 - sparse)`` terms can pass, so the kept vocabulary is small
whatever the corpus size and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.columns import has_visible_text
from bazaarlens.functions.text import (DEFAULT_SUFFIXES, clean_tokens, map_text, stem,
                                       stopword_list)
from bazaarlens.operators.quality import first_per_key


def review_corpus(wide: DataFrame, max_score: int = 5) -> DataFrame:
    """One document per review with a non-blank comment and a score up to ``max_score``.

    Rows are filtered first, then one row is kept per review id (the lowest
    order id). The text is the comment unchanged.
    """
    rows = (wide.filter((F.col("review_score") <= max_score)
                        & has_visible_text("review_comment_message"))
                .select(F.col("review_id").alias("doc_id"), "order_id", "review_score",
                        F.col("review_comment_message").alias("text")))
    return first_per_key(rows, "doc_id",
                         [F.col("order_id"), F.col("review_score"), F.col("text")])


def corpus_tokens(corpus: DataFrame, stopwords: Iterable[str] | None = None) -> DataFrame:
    """``(doc_id, tokens)`` for every document, an empty list when nothing remains."""
    words = stopword_list() if stopwords is None else list(stopwords)
    return corpus.select("doc_id", clean_tokens("text", words).alias("tokens"))


def stem_vocabulary(tokens: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES,
                    min_stem: int = 3) -> DataFrame:
    """One row per distinct token with its stem."""
    distinct = tokens.select(F.explode("tokens").alias("token")).distinct()
    return distinct.select("token", stem("token", suffixes, min_stem).alias("stem"))


def document_terms(tokens: DataFrame, n_docs: int, suffixes: Sequence[str] = DEFAULT_SUFFIXES,
                   min_stem: int = 3, min_length: int = 3, sparse: float = 0.99) -> DataFrame:
    """Pruned ``(doc_id, term, n)`` counts of stemmed terms.

    ``n_docs`` counts every document of the corpus, also those left without a
    term. A term is kept when more than ``n_docs * (1 - sparse)`` documents hold
    it; documents without a kept term disappear.
    """
    terms = (tokens.select("doc_id", F.explode("tokens").alias("token"))
                   .select("doc_id", stem("token", suffixes, min_stem).alias("term"))
                   .filter(F.char_length("term") >= min_length)
                   .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n")))
    limit = n_docs * (1.0 - sparse)
    kept = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))
                 .filter(F.col("doc_count") > F.lit(limit)).select("term"))
    return terms.join(F.broadcast(kept), "term", "left_semi").select(
        "doc_id", "term", F.col("n").cast("bigint"))


def telling_words(tokens: DataFrame, negative: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES,
                  min_stem: int = 3, min_length: int = 3) -> DataFrame:
    """How strongly each stemmed term sets negative documents apart from the others.

    ``negative`` has ``doc_id`` and ``is_negative`` for every document. ``log_odds`` is above
    0 where a term marks negative documents; ``evidence`` is the log-likelihood ratio against
    the term having nothing to do with them. Repeats within a document don't count.
    """
    n_negative, n_other = negative.agg(F.count_if("is_negative"), F.count_if(~F.col("is_negative"))).first()
    found = (tokens.select("doc_id", F.explode(F.array_distinct(F.transform("tokens", lambda t: stem(t, suffixes, min_stem)))).alias("term"))
                   .filter(F.char_length("term") >= min_length).join(negative, "doc_id")
                   .groupBy("term").agg(F.count_if("is_negative").alias("negative_docs"),
                                        F.count_if(~F.col("is_negative")).alias("other_docs")))
    a, b = F.col("negative_docs"), F.col("other_docs")
    c, d, every = F.lit(n_negative) - a, F.lit(n_other) - b, float(n_negative + n_other)

    def part(count: Column, of_kind: int, of_term: Column) -> Column:
        return F.when(count > 0, count * F.ln(count * every / (F.lit(float(of_kind)) * of_term))).otherwise(0.0)

    evidence = 2 * (part(a, n_negative, a + b) + part(b, n_other, a + b)
                    + part(c, n_negative, c + d) + part(d, n_other, c + d))
    return found.select("term", "negative_docs", "other_docs",
                        F.ln((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).alias("log_odds"),
                        F.greatest(evidence, F.lit(0.0)).alias("evidence"))


def document_lengths(dtm: DataFrame) -> DataFrame:
    return dtm.groupBy("doc_id").agg(F.sum("n").cast("bigint").alias("token_count"))


def term_frequencies(dtm: DataFrame) -> DataFrame:
    return dtm.groupBy("term").agg(F.sum("n").cast("bigint").alias("term_count"),
                                   F.count(F.lit(1)).cast("bigint").alias("doc_count"))


def squeeze_spaces(c: Column) -> Column:
    """Collapse runs of Unicode white space into one space and trim the ends."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"^ | $", "")


def transform_texts(corpus: DataFrame, steps: Sequence[Callable[[Column], Column]]) -> DataFrame:
    """Apply ``Column -> Column`` steps, in order, to each document's text.

    A step can be any column expression, including a caller's ``pandas_udf``.
    """
    return corpus.select("doc_id", "text", map_text("text", *steps).alias("transformed"))
