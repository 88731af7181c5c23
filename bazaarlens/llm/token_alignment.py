"""How the tokens of two tokenizers line up in each text and over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text is
cut into groups; tokens of one group are linked. The links come from sparse matrix products,
row by row: tokens by bytes, times bytes by tokens, gives the tokens that overlap, and token
ids by groups, times groups by token ids, gives the linked ids with how often each pair is
linked. Matrices are in compressed rows and span several texts at once.

The corpus then tells how many texts link a pair. The pairs with the highest counts are held by
every task, at most ``HELD_PAIRS`` of them; the texts' other pairs are joined with theirs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.token_ids import BYTE_CHARACTERS, word_encoder
from bazaarlens.session import run_dir, stage

#: Bytes of text that share one set of matrices, and entries of a product made at once.
BLOCK_BYTES, BLOCK_ENTRIES = 1 << 19, 1 << 22
#: Pairs of ids, with their counts, that every task holds.
HELD_PAIRS = 1 << 20


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row i has ``columns[starts[i]:starts[i + 1]]`` and their values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def rows_of(rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> Rows:
    """The matrix that counts how often each row and column occur together."""
    cells, counts = np.unique(rows * n_columns + columns, return_counts=True)
    return Rows(np.searchsorted(cells, np.arange(n_rows + 1) * n_columns), cells % n_columns, counts)


def product(left: Rows, right: Rows, n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of ``left`` times ``right``, for a block of rows at a time.

    Each row of the product is the sum of the rows of ``right`` that the row of ``left`` names.
    """
    size = np.diff(right.starts)[left.columns]
    before = np.concatenate([[0], np.cumsum(size)])[left.starts]
    first = 0
    while first < len(left.starts) - 1:
        last = max(first + 1, int(np.searchsorted(before, before[first] + BLOCK_ENTRIES, "right")) - 1)
        inside = slice(left.starts[first], left.starts[last])
        n = size[inside]
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(left.starts[first:last + 1])), n)
        at = np.arange(n.sum()) + np.repeat(right.starts[left.columns[inside]] - np.cumsum(n) + n, n)
        cells, cell = np.unique(row * n_columns + right.columns[at], return_inverse=True)
        values = np.bincount(cell, np.repeat(left.values[inside], n) * right.values[at], len(cells))
        yield cells // n_columns, cells % n_columns, values.astype(np.int64)
        first = last


class Vocabulary(NamedTuple):
    """What encodes a text, and the bytes and their number for each token id."""

    encode: callable
    tokens: list[bytes]
    sizes: np.ndarray


@lru_cache(maxsize=2)
def byte_level_vocabulary(definition: str) -> Vocabulary:
    """A byte-level BPE tokenizer, given as its file's text."""
    encoder = word_encoder(definition)
    byte_of = {character: byte for byte, character in BYTE_CHARACTERS.items()}
    entries = encoder.tokenizer.get_vocab(with_added_tokens=False)
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        tokens[number] = bytes(byte_of.get(c, ord(c) & 255) for c in entry)
    return Vocabulary(lambda text: np.frombuffer(encoder.encode(text), "<u4").astype(np.int64), tokens,
                      np.array([len(t) for t in tokens]))


@lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> Vocabulary:
    """A SentencePiece model with byte fallback, given as its file's bytes."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
              else b"" if pieces.is_control(i) or pieces.is_unknown(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return Vocabulary(lambda text: np.array(pieces.encode(text), np.int64), tokens, np.array([len(t) for t in tokens]))


@lru_cache(maxsize=1)
def numbers(size: int) -> list[str]:
    """Every id in decimal digits, followed by nothing, a comma, a bar or a semicolon."""
    return [f"{i}{mark}" for i in range(size) for mark in ("", ",", "|", ";")]


class Alignment(NamedTuple):
    """What the texts of a block have in common columns; ``pairs`` lie text by text, ``n_pairs`` of each."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_overlaps: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    n_pairs: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def align(texts: list[str], a: Vocabulary, b: Vocabulary) -> Alignment:
    """Groups and links of some texts; a text that one of the vocabularies can't spell has none."""
    found_a, found_b, n_bytes = [], [], []
    for text in texts:
        ids_a, ids_b = (a.encode(f" {text}"), b.encode(text)) if text else (np.zeros(0, np.int64),) * 2
        spelled = f" {text}".encode() if text else b""
        if any(b"".join(map(v.tokens.__getitem__, ids.tolist())) != spelled for v, ids in ((a, ids_a), (b, ids_b))):
            ids_a, ids_b, spelled = ids_a[:0], ids_b[:0], b""
        found_a.append(ids_a)
        found_b.append(ids_b)
        n_bytes.append(len(spelled))
    n_a, n_b = np.array([*map(len, found_a)]), np.array([*map(len, found_b)])
    ids_a, ids_b, n, total = np.concatenate(found_a), np.concatenate(found_b), len(texts), sum(n_bytes)
    text_of_a = np.repeat(np.arange(n), n_a)
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    one = np.ones(total, np.int64)

    # Tokens by bytes: a token's row has the bytes that it covers, a byte's row the token that covers it.
    by_byte = Rows(np.concatenate([[0], ends_a]), np.arange(total), one)
    of_byte = Rows(np.arange(total + 1), np.repeat(np.arange(len(ids_b)), b.sizes[ids_b]), one)
    n_overlaps = sum((np.bincount(text_of_a[token], minlength=n) for token, _, _ in product(by_byte, of_byte, max(1, len(ids_b)))),
                     start=np.zeros(n, np.int64))

    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)

    # Token ids of a text by groups, times groups by token ids: how often the text links each pair.
    own, row = np.unique(text_of_a * len(a.tokens) + ids_a, return_inverse=True)
    by_group = rows_of(row, group_a, len(own), max(1, len(cuts)))
    of_group = rows_of(group_b, ids_b, len(cuts), len(b.tokens))
    parts = [(np.zeros(0, np.int64),) * 3, *product(by_group, of_group, len(b.tokens))]
    left, right, times = (np.concatenate([p[i] for p in parts]) for i in range(3))
    text_of_pair = own[left] // len(a.tokens)

    # The groups in digits: each group's ids of a, then those of b, each with the mark that follows it.
    n_groups = np.bincount(text_of_a[np.searchsorted(ends_a, cuts)], minlength=n)
    last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    marked = np.empty(len(ids_a) + len(ids_b), np.int64)
    marked[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = 4 * ids_a + np.where(last_a, 2, 1)
    marked[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = 4 * ids_b + np.where(last_b, 3, 1)
    ends = np.cumsum(n_a + n_b)
    marked[ends[n_a > 0] - 1] &= ~3
    digits = list(map(numbers(max(len(a.tokens), len(b.tokens))).__getitem__, marked.tolist()))
    groups = ["".join(digits[end - size:end]) for end, size in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)]
    return Alignment(n_a, n_b, n_groups, n_overlaps, np.bincount(text_of_pair, times, n).astype(np.int64), groups,
                     np.bincount(text_of_pair, minlength=n), own[left] % len(a.tokens) * len(b.tokens) + right, times)


ALIGNED = "n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def align_batches(batches, tokenizer: str, model: bytes):
    """Row number, id and text in; row number, id and the columns of ``ALIGNED`` out."""
    from hashlib import sha256

    a, b = byte_level_vocabulary(tokenizer), piece_vocabulary(model)
    for batch in batches:
        texts, first, size = batch.column(2), 0, 0
        for i in range(batch.num_rows):
            size += len(texts[i].as_buffer() or b"")
            if size < BLOCK_BYTES and i < batch.num_rows - 1:
                continue
            found = align([t or "" for t in texts[first:i + 1].to_pylist()], a, b)
            at = np.concatenate([[0], np.cumsum(found.n_pairs)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c)[first:i + 1] for c in (0, 1)), *(pa.array(column, pa.int64()) for column in found[:5]),
                 pa.array([sha256(g.encode()).hexdigest() if g else "" for g in found.groups]),
                 *(pa.ListArray.from_arrays(at, pa.array(values, pa.int64())) for values in (found.pairs, found.times))],
                names=["row", "id", *(field.split()[0] for field in ALIGNED.split(", "))])
            first, size = i + 1, 0


def look_up_batches(batches, held: np.ndarray, n_texts: np.ndarray, is_best: np.ndarray, kept: int):
    """Adds up what the held pairs say of each text, and passes its other pairs on."""
    for batch in batches:
        pairs, times = batch.column(kept), batch.column(kept + 1)
        sizes = np.diff(pairs.offsets.to_numpy())
        text = np.repeat(np.arange(batch.num_rows), sizes)
        pair, n = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        at = np.minimum(np.searchsorted(held, pair), max(0, len(held) - 1))
        known = held[at] == pair if len(held) else np.zeros(len(pair), bool)

        def total(values, known=known, text=text, rows=batch.num_rows):
            sums = np.zeros(rows, np.int64)
            np.add.at(sums, text[known], values)
            return pa.array(sums)

        rest = np.concatenate([[0], np.cumsum(np.bincount(text[~known], minlength=batch.num_rows))]).astype(np.int32)
        found = [total(n[known] * is_best[at[known]]), total(n[known] * n_texts[at[known]])] if len(held) else [total(n[:0])] * 2
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:kept], *found,
             *(pa.ListArray.from_arrays(rest, pa.array(v[~known])) for v in (pair, n))],
            names=[*batch.schema.names[:kept], "n_best", "count_sum", "pairs", "times"])


def piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file's bytes; by default of ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def pair_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """For each linked ``pair`` of ids, ``n_texts`` that link it and ``is_best``: no other pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_texts"))
    first = F.expr(f"pair div {n_b}").alias("first_id")
    # At most one row for each token of the first vocabulary.
    best = counts.groupBy(first).agg(F.max("n_texts").alias("most"))
    return counts.withColumn("first_id", first).join(F.broadcast(best), "first_id").select(
        "pair", "n_texts", (F.col("n_texts") == F.col("most")).cast("long").alias("is_best"))


def align_tokenizers(docs: DataFrame, tokenizer: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     folder: str | None = None, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """For each text, how the tokens of a byte-level BPE (a) and a SentencePiece model (b) line up.

    ``n_a`` and ``n_b`` count tokens of a space and the text, ``n_groups`` the groups that common
    token ends cut them into, ``n_overlaps`` the token pairs that share bytes, ``n_links`` those
    that share a group. ``n_best`` counts links whose pair of ids is linked in as many texts as
    any with its first id, and ``count_sum`` adds up those numbers of texts over the links.
    ``groups_sha256`` is the checksum of all groups' ids.

    Null and empty texts, and those that a vocabulary can't spell byte by byte, have zeros and
    an empty checksum. Rows that repeat an id are separate texts; an empty table stays empty.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "token_alignment")
    aligned = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                F.col(text_col).alias("text")).mapInArrow(
        partial(align_batches, tokenizer=tokenizer, model=model),
        f"row long, id {docs.schema[id_col].dataType.simpleString()}, {ALIGNED}"), f"{folder}/aligned")
    counts = stage(pair_counts(aligned, len(piece_vocabulary(model).tokens)), f"{folder}/pairs")

    # Pairs by the power of two that their count reaches: at most 63 rows.
    reached, bound, held = dict(counts.groupBy(F.floor(F.log2("n_texts"))).count().collect()), 63, 0
    while bound and held + reached.get(bound - 1, 0) <= held_pairs:
        bound -= 1
        held += reached.get(bound, 0)
    known = counts.where(F.col("n_texts") >= 1 << bound).toPandas().sort_values("pair")
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    looked_up = stage(aligned.mapInArrow(
        partial(look_up_batches, held=known["pair"].to_numpy(), n_texts=known["n_texts"].to_numpy(),
                is_best=known["is_best"].to_numpy(), kept=len(kept)),
        f"{types}, n_best long, count_sum long, pairs array<long>, times array<long>"), f"{folder}/looked_up")

    rest = looked_up.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnsRenamed(
        {"pairs": "pair"}).join(counts.where(F.col("n_texts") < 1 << bound), "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("is_best")).alias("rest_best"), F.sum(F.col("times") * F.col("n_texts")).alias("rest_sum"))
    return looked_up.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_overlaps", "n_links",
        (F.col("n_best") + F.coalesce("rest_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rest_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
