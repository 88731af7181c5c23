"""The operators applied to whole tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm import (
    byte_bpe,
    compression_quality,
    exact_dedup,
    filter_audit,
    license_scan,
    main_text,
    ngram_join,
    packing,
    token_alignment,
    token_files,
    toxicity,
    vector_graph,
)
from bazaarlens.llm.token_ids import tokenizer_json
from bazaarlens.session import run_dir
from bazaarlens.sources.tables import table_path

#: The score from which a document counts as toxic.
TOXIC_FROM = 0.3
#: The score from which a document counts as good.
GOOD_FROM = 0.7


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in Arrow token files, read back from them."""
    folder = run_dir(spark, "token_files")
    index = token_files.write_token_files(documents(spark, tables_dir), folder, tokenizer_json())
    return token_files.read_token_files(index, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file", "file_start")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_join.near_duplicates(documents(spark, tables_dir))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_json())


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's ids by token ranks, and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(documents(spark, tables_dir), ranks)
    return byte_bpe.with_decoded(encoded, ranks).select(
        "doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_graph.near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out from training."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out from training."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = compression_quality.train(docs, labels.where(~held_out))
    return compression_quality.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return main_text.with_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"),
        F.char_length("main_text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.scan_licenses(documents(spark, tables_dir))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five usual text filters remove in every order, per language.

    A: under 200 words; B: under half of the words distinct; C: over 3 % capitals; D: symbols
    of markup or tables; E: the text of an earlier document. Documents labelled good or toxic
    are counted where they are removed.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels")).groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    docs = filter_audit.counts_and_copies(documents(spark, tables_dir).select("doc_id", "lang", "text"))
    return filter_audit.filter_interactions(
        docs.join(labels, "doc_id", "left"),
        {"A": F.expr("n_words < 200"), "B": F.expr("100 * n_distinct_words < 50 * n_words"),
         "C": F.expr("100 * n_capitals > 3 * n_code_points"), "D": F.expr("n_symbols > 0"), "E": F.col("is_copy")},
        F.coalesce("lang", F.lit("")), {"good_lost": F.expr("quality = 1"), "toxic_lost": F.expr("toxic = 1")})


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.align_tokenizers(documents(spark, tables_dir), tokenizer_json(), token_alignment.piece_model())
