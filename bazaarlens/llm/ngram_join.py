"""Near-duplicate texts: a Jaccard join on word shingles, filtered by several token orders.

If two sets are similar enough, the first tokens of both under any fixed order of
all tokens overlap. Candidates share such a prefix token under one order that puts
frequent shingles last, at places in it that leave enough tokens to share. They are
kept only if short signatures of the sets allow the similarity and if they also
share a prefix token under two other orders; then the full sets decide.

Groups of near copies would give a pair for each two members. As only the groups
are wanted, each token first links its documents to a few of them, and tokens choose
alike, so that a group has few such centres. What remains are pairs across different groups, all of which are
compared, so no link between two groups is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.components import connected_components
from bazaarlens.llm.shingles import mixed, shingle_sets
from bazaarlens.session import run_dir, stage

#: Bits of the filter that tells which texts to read again: 8 MB, whatever the input's size.
FILTER_BITS = 1 << 26
#: Documents of each token that its other documents are compared with at first.
HUBS = 16
#: Bits of the smallest signature; it doubles until a set has no more tokens than bits.
SIGNATURE_BITS = 1024
#: Counters of the shingle frequency sketch: two rows of this many, whatever the input's size.
COUNTERS = 1 << 16


def counter_slots(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two counters of each token."""
    return ((tokens >> np.uint64(48)).astype(np.int64),
            (tokens & np.uint64(COUNTERS - 1)).astype(np.int64) + COUNTERS)


def count_tokens(batches, words: int):
    """Counts of all shingles of a task, by counter."""
    counts = np.zeros(2 * COUNTERS, np.int64)
    for batch in batches:
        held, size = [], 0
        for tokens in shingle_sets(batch.column(0), words):
            held.append(tokens)
            size += len(tokens)
            if size > COUNTERS:
                add_counts(counts, held)
                held, size = [], 0
        add_counts(counts, held)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])


def add_counts(counts: np.ndarray, held: list[np.ndarray]) -> None:
    for slots in counter_slots(np.concatenate([np.zeros(0, np.uint64), *held])):
        counts += np.bincount(slots, minlength=len(counts))


def frequency_ranks(counts: np.ndarray) -> np.ndarray:
    """Zero for counters that hold what evenly spread rare shingles would, else their count."""
    mean = counts.mean()
    return np.where(counts > mean + 4 * np.sqrt(mean) + 8, counts, 0)


def prefix_size(n: int, percent: int) -> int:
    """Tokens of which a set of ``n`` must share one with any set that is similar enough."""
    return n - -(-percent * n // 100) + 1 if n else 0


def rare_prefix(tokens: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The first tokens of a set when frequent ones come last and the others by a hash."""
    one, two = counter_slots(tokens)
    order = np.lexsort((mixed(tokens), np.minimum(ranks[one], ranks[two])))
    return tokens[order[:prefix_size(len(tokens), percent)]]


def as_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def signature(tokens: np.ndarray) -> np.ndarray:
    """For each of some power of two of bits, whether an odd number of tokens fall on it.

    A token in both sets changes no bit of the difference of two signatures, so
    that difference has at most as many bits as tokens are in one set only. The two
    halves of a signature together make the one of half its size.
    """
    bits = max(SIGNATURE_BITS, 1 << (len(tokens) - 1).bit_length()) if len(tokens) else SIGNATURE_BITS
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def rare_prefixes(batches, words: int, percent: int, ranks: np.ndarray):
    """For each text its set's size, a 128-bit name of the set, its signature and its rare tokens."""
    from hashlib import blake2b

    for batch in batches:
        sizes, names, signatures, prefixes = [], [], [], []
        for tokens in shingle_sets(batch.column(1), words):
            sizes.append(len(tokens))
            names.append(blake2b(tokens.tobytes(), digest_size=16).digest())
            signatures.append(signature(tokens))
            prefixes.append(rare_prefix(tokens, ranks, percent))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
             as_lists(signatures), as_lists(prefixes)],
            names=["id", "n", "set_name", "signature", "prefix"])


def full_sets(batches, words: int, wanted: np.ndarray):
    """The whole set, in ascending order of its hashes, of each text whose filter bit is set."""
    for batch in batches:
        slot = batch.column(2).to_numpy()
        batch = batch.filter(pa.array((wanted[slot >> 6] >> (slot & 63)) & 1 == 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), as_lists([s.view(np.int64) for s in shingle_sets(batch.column(1), words)])],
            names=["id", "tokens"])


def sets_of(ids: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the texts with the given distinct ids.

    A filter of fixed size drops most other texts where they are read, so they
    are not shuffled; the join removes the few that pass it by chance.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    wanted = np.zeros(FILTER_BITS >> 6, np.int64)
    wanted[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return texts.withColumn("slot", slot).mapInArrow(
        partial(full_sets, words=words, wanted=wanted), "id long, tokens array<long>").join(
        ids, "id", "left_semi")


def beside(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """The pairs ``(a, b)`` with columns of ``table`` for both sides, named ``column_a`` and ``column_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *(
            F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def possible_pairs(pairs: DataFrame, docs_sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures do not rule out the similarity."""
    size = F.least(F.size("signature_a"), F.size("signature_b"))

    def fitted(bits: str):
        halves = F.slice(bits, 1, size), F.slice(bits, size + 1, size)
        return F.when(F.size(bits) == size, F.col(bits)).otherwise(
            F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y)))

    apart = F.aggregate(F.zip_with(fitted("signature_a"), fitted("signature_b"), lambda x, y: F.bit_count(
        x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    both = F.col("n_a") + F.col("n_b")
    # shared <= (both - apart) / 2, and shared / (both - shared) >= percent / 100
    # Sizes of similar sets differ by less than half, so signatures by one doubling at most.
    return beside(pairs, docs_sets, "n", "signature").where(
        (100 + percent) * (both - apart) >= 2 * percent * both).select("a", "b")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that share a token early in two other orders and whose sets are similar enough."""
    def first(side: str, descending: bool):
        size = F.size(f"tokens_{side}")
        prefix = (size - F.ceil(size * percent / 100) + 1).cast("int")
        return F.slice(f"tokens_{side}", size - prefix + 1 if descending else 1, prefix)

    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    either = F.size("tokens_a") + F.size("tokens_b") - shared
    return (beside(pairs, sets, "tokens")
            .where(F.arrays_overlap(first("a", False), first("b", False)))
            .where(F.arrays_overlap(first("a", True), first("b", True)))
            .where(100 * shared >= percent * either).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80, folder: str | None = None) -> DataFrame:
    """One row for each document: the size of its shingle set and its group of near copies.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. Returns ``id_col``,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to. A text
    without words, or null, is linked with nothing. Rows that repeat an id should be removed
    before. An empty table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    counts = np.zeros(2 * COUNTERS, np.int64)
    for slot, n in texts.select("text").mapInArrow(
            partial(count_tokens, words=words), "slot long, n long").groupBy("slot").agg(
            F.sum("n")).collect():
        counts[slot] = n
    ranks = frequency_ranks(counts)

    docs_sets = stage(texts.mapInArrow(partial(rare_prefixes, words=words, percent=percent, ranks=ranks),
                                       "id long, n long, set_name binary, signature array<long>, prefix array<long>"),
                      f"{folder}/prefixes")
    # Equal sets are one node, named by the smallest id.
    nodes = docs_sets.where("n > 0").groupBy("set_name").agg(F.min("id").alias("node"))
    postings = docs_sets.select(F.posexplode("prefix").alias("place", "token"), "id", "n")
    # Most tokens have one document and end here, before anything else is joined.
    shared = postings.groupBy("token").count().where("count > 1").select("token")
    postings = stage(postings.join(shared, "token").join(
        nodes.select(F.col("node").alias("id")), "id", "left_semi"), f"{folder}/postings")

    def may_link(x: str, y: str):
        """If this is the first token they share, at most what follows it is shared."""
        needed = f"{percent} * ({x}.n + {y}.n)"
        return F.expr(f"{100 + percent} * least({x}.n - {x}.place, {y}.n - {y}.place) >= {needed}")

    def pair(x: str, y: str):
        return F.least(f"{x}.id", f"{y}.id").alias("a"), F.greatest(f"{x}.id", f"{y}.id").alias("b")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stage(possible_pairs(pairs.distinct(), docs_sets, percent), f"{folder}/{name}_pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = stage(sets_of(ids, texts, words), f"{folder}/{name}_sets")
        return stage(similar_pairs(pairs, sets, percent), f"{folder}/{name}_links")

    hubs = postings.groupBy("token").agg(F.array_distinct(F.array(*(
        F.min_by(F.struct("id", "n", "place"), F.xxhash64("id", F.lit(i))) for i in range(HUBS)))).alias("hubs")
        ).select("token", F.explode("hubs").alias("hub"))
    links = linked(postings.alias("x").join(hubs.select("token", "hub.*").alias("y"), "token").where(
        may_link("x", "y") & F.expr("x.id != y.id")).select(*pair("x", "y")), "hub")
    groups = stage(connected_components(links), f"{folder}/hub_groups")

    grouped = postings.join(groups, F.col("id") == F.col("node"), "left").select(
        "token", "id", "n", "place", F.coalesce("component", "id").alias("component"))
    main = grouped.groupBy("token", "component").count().groupBy("token").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.count(F.lit(1)).alias("groups")).where("groups > 1")
    grouped = stage(grouped.join(main, "token"), f"{folder}/grouped")
    across = grouped.where("component != main").alias("x").join(grouped.alias("y"), F.expr(
        "x.token = y.token and x.component != y.component and (y.component = y.main or x.id < y.id)")
        & may_link("x", "y")).select(*pair("x", "y"))
    groups = connected_components(links.union(linked(across, "other")))

    return docs_sets.join(nodes, "set_name", "left").join(
        groups.withColumnRenamed("node", "grouped"), F.col("node") == F.col("grouped"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "node", "id").alias("component_id"))
