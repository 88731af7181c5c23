"""Exact duplicates of whole texts by an extendible-hash index on shared files.

Texts are keyed by a 64-bit hash. The directory maps leading bits of the hash to
buckets: it starts with one bucket and doubles while a bucket is overfull, so a
bucket's depth follows the data. Each bucket is a key range that one task owns: it
gets all texts of the range and no others. There, texts with equal keys form a chain,
and only equal bytes share an entry, so a hash collision never merges different texts.

A bucket that stays overfull, as when one text fills a third of the table, is cut into
parts with a task each, and what the parts found is added up by checksum.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.session import run_dir, stage

#: Leading bits of the key that the directory may use: at most 2**16 entries.
DIRECTORY_BITS = 16
#: Index entries of frequent texts that every task may hold.
HELD = 10_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory_of(counts: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> list[int]:
    """The bucket of each prefix: a list of 2**depth numbers, doubled as buckets split.

    ``counts`` has the keys for each prefix of ``bits`` bits. A bucket with more
    than ``capacity`` keys is split in two until it is a single prefix of ``bits``
    bits, which keeps all its keys.
    """
    before = [0, *accumulate(counts.get(p, 0) for p in range(1 << bits))]
    directory, depth = [0], 0
    while depth < bits:
        width = 1 << (bits - depth)
        entries = [i for i, b in enumerate(directory) if directory[i - 1] != b or i == 0]
        ends = [*entries[1:], len(directory)]
        overfull = {directory[i] for i, end in zip(entries, ends, strict=True)
                    if end - i == 1 and before[end * width] - before[i * width] > capacity}
        if not overfull:
            break
        directory = [2 * b + (half if b in overfull else 0) for b in directory for half in (0, 1)]
        depth += 1
    return directory


def owners(counts: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> list[tuple[int, int]]:
    """For each entry of the directory its bucket, and the parts that the bucket's rows are cut into."""
    directory = directory_of(counts, capacity, bits)
    shift = bits - (len(directory).bit_length() - 1)
    rows: dict[int, int] = {}
    for prefix, n in counts.items():
        bucket = directory[prefix >> shift]
        rows[bucket] = rows.get(bucket, 0) + n
    return [(bucket, max(1, -(-rows.get(bucket, 0) // capacity))) for bucket in directory]


def dealt_to_owners(texts: DataFrame, directory: list[tuple[int, int]]) -> DataFrame:
    """``texts`` with ``bucket`` and ``part``, each pair in one task."""
    depth = len(directory).bit_length() - 1
    slot = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int")
    entry = F.get(F.from_json(F.lit(json.dumps(directory)), "array<array<long>>"),
                  F.shiftright(slot, DIRECTORY_BITS - depth))
    return (texts.withColumn("_entry", entry)
            .select("*", F.get("_entry", F.lit(0)).alias("bucket"),
                    F.pmod(F.xxhash64("id"), F.get("_entry", F.lit(1))).alias("part"))
            .drop("_entry").repartition("bucket", "part"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = 10_000, key: Callable[[Column], Column] = F.xxhash64,
                     folder: str | None = None) -> DataFrame:
    """One row for each row of ``docs`` with the smallest id that has the same text.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text). Texts are equal when :func:`normalised` gives the same
    bytes. Rows with a repeated id count as copies and are ``kept`` together. An
    empty table gives an empty result; other columns are not read.

    A task gets about ``capacity`` rows at a time, however often a text recurs. The index
    files (in ``folder``, or a new folder of the session's shared one) hold one entry for
    each distinct text. Rows find their entry by a join; entries of the most frequent texts,
    at most :data:`HELD` of them, are sent to every task instead.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "text_index")
    texts = (docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
             .withColumn("key", key(F.col("text"))))
    digest = F.sha2("text", 256).alias("text_sha256")

    prefix = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int")
    counts = {r["prefix"]: r["n"] for r in
              texts.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("n")).collect()}

    # Grouping by the text itself compares bytes among the texts of one key.
    found = (dealt_to_owners(texts, owners(counts, capacity)).groupBy("bucket", "part", "key", "text")
             .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    index = stage(found.select("key", digest, "keep_id", "group_size").groupBy("key", "text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")), f"{folder}/index")

    rows = stage(texts.select("id", "key", digest), f"{folder}/rows")
    frequent = F.col("group_size") > max(capacity, sum(counts.values()) // HELD)
    held, by = F.broadcast(index.where(frequent)), ["key", "text_sha256"]
    joined = rows.join(held, by).unionByName(rows.join(held, by, "left_anti").join(index.where(~frequent), by))
    return joined.select(F.col("id").alias(id_col), "keep_id", "group_size",
                         (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")
