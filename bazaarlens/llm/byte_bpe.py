"""Byte-level BPE by ranks.

A text is split by a pattern, and in each piece the neighbours whose joined bytes
have the lowest rank are merged again and again. Texts are encoded where they lie, without
a shuffle. Pieces recur, so each Python worker keeps the ids of those it has met.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How these vocabularies split texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces in each of the two generations that a worker remembers, and the longest piece kept.
REMEMBERED_PIECES, LONGEST_REMEMBERED = 200_000, 48
#: Characters of text that a worker returns together.
BATCH_CHARS = 1 << 22


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks; by default of ``byte_bpe_multi_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def tokens_by_id(ranks: dict[bytes, int]) -> tuple[bytes, ...]:
    """The bytes of each id, empty where no token has it."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tuple(tokens)


def merged_ids(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece: of all neighbours, those with the lowest rank merge first, the leftmost of equals.

    A heap holds the possible merges, so the time grows little faster than the piece.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    # Where the part that begins at a place ends, and where the part before it begins.
    ends, before = [*range(1, n + 1), 0], list(range(-1, n))
    merges = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
    heapify(merges)
    while merges:
        _, start, end = heappop(merges)
        middle = ends[start]
        if ends[middle] != end:
            continue  # one of the two parts has merged with another
        ends[start], ends[middle], before[end] = end, n, start
        if end < n and (new := piece[start:ends[end]]) in ranks:
            heappush(merges, (ranks[new], start, ends[end]))
        if start and (new := piece[before[start]:end]) in ranks:
            heappush(merges, (ranks[new], before[start], end))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return ids


class PieceEncoder(dict):
    """Maps pieces to their ids as little-endian unsigned 32-bit integers.

    When it is full, its pieces become the older generation and it starts anew;
    pieces that recur move over from there, so frequent ones are never lost.
    """

    def __init__(self, tokens: tuple[bytes, ...]):
        import regex

        self.split = regex.compile(PATTERN).findall
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("I", merged_ids(piece.encode(), self.ranks)).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=1)
def piece_encoder(tokens: tuple[bytes, ...]) -> PieceEncoder:
    """One encoder in a Python worker, kept between tasks."""
    return PieceEncoder(tokens)


def encode_batches(batches, tokens: tuple[bytes, ...]):
    encoder = piece_encoder(tokens)
    for batch in batches:
        first, size, found = 0, 0, []
        for i, text in enumerate(batch.column(1)):
            text = text.as_py()
            found.append(encoder.encode(text))
            size += len(text)
            if size >= BATCH_CHARS or i == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), pa.array(found, pa.binary())],
                                                 names=["id", "tokens"])
                first, size, found = i + 1, 0, []


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``tokens``, the ids of each whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. There are no special tokens: their names in a
    text are plain text. Rows with repeated ids are kept, an empty table stays empty,
    and other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(partial(encode_batches, tokens=tokens_by_id(ranks)),
                            "id long, tokens binary").withColumnRenamed("id", id_col)


def decode_batches(batches, tokens: tuple[bytes, ...], at: int):
    import numpy as np

    for batch in batches:
        texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist()))
                 for ids in batch.column(at)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                         names=[*batch.schema.names, "decoded"])


def with_decoded(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``: the bytes of all tokens of a row, joined."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(partial(decode_batches, tokens=tokens_by_id(ranks), at=encoded.columns.index("tokens")),
                              f"{schema}, decoded binary")
