"""From raw documents to packed training sequences.

Each stage reads what the one before it kept: toxic documents go, then exact copies,
then near copies, and the rest is packed into sequences of 2048 tokens. A stage is a
function of (spark, docs, tables_dir); all but the last return whole rows of ``docs``.
Documents are told apart by ``doc_id``: rows that repeat an id are kept or dropped
together, and rows without one are dropped with the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.llm.exact_dedup import exact_duplicates
from bazaarlens.llm.jobs import TOXIC_FROM
from bazaarlens.llm.ngram_join import near_duplicates
from bazaarlens.llm.packing import pack_documents
from bazaarlens.llm.token_ids import tokenizer_json
from bazaarlens.llm.toxicity import train, with_toxicity
from bazaarlens.session import run_dir, stage
from bazaarlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, does not find toxic."""
    model = train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return with_toxicity(docs, model).where(f"toxicity < {TOXIC_FROM}").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of equal texts, the document with the smallest id."""
    return docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    return docs.join(near_duplicates(docs).where("doc_id = component_id").select("doc_id"),
                     "doc_id", "left_semi")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, each result stored and read again by the next."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
