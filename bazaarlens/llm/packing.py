"""Packing documents into token sequences of one length with little padding.

Documents are encoded and cut into pieces of at most one sequence. How many
pieces there are of each length is a table with at most ``capacity`` rows, and it
is all that the packing needs: a sequence is filled with the lengths that leave
the least room (minimum bin slack), found by a subset-sum over bits, and the same
filling is repeated while its lengths last. Spark then deals the pieces out.
"""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.token_ids import word_encoder
from bazaarlens.session import run_dir, stage

#: Pieces of one length that one task numbers in order.
PIECES_PER_SLOT = 1000


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Encode whole texts, add ``end_id`` and cut the ids into pieces of up to ``capacity``.

    Returns ``id_col``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). A null or
    empty text is one piece with the end id alone. ``tokenizer`` is the text of a
    tokenizer file. Other columns are not read.
    """
    end = end_id.to_bytes(4, "little")
    types = {"key": pa.int64(), "start": pa.int64(), "length": pa.int32(),
             "doc_tokens": pa.int64(), "ids": pa.binary()}

    def cut(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((key.as_py(), at // 4, len(piece) // 4, len(ids) // 4, piece))
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)],
                names=list(types))

    return docs.select(F.col(id_col).cast("long").alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        cut, "key long, start long, length int, doc_tokens long, ids binary").withColumnRenamed(
        "key", id_col)


def fullest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, and how often each, that fill a sequence best with its longest piece in it.

    Bit ``s`` of ``reach`` says that some of the lengths seen so far sum to ``s``.
    The steps are walked back from the best sum to find which of them it took.
    """
    longest = max(counts)
    room = capacity - longest
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0 and not reach >> room & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & mask
            left, times = left - times, times * 2
    total, used = reach.bit_length() - 1, {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return used


def fillings(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use each filling, so that every piece lies in exactly one sequence."""
    left, out = {k: v for k, v in counts.items() if v}, []
    while left:
        used = fullest_filling(left, capacity)
        times = min(left[length] // n for length, n in used.items())
        out.append((times, used))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return out


def places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length, runs of its pieces: (first number, first sequence, pieces a sequence, offset)."""
    runs, sequence, taken = {}, 0, {}
    for times, used in plan:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            runs.setdefault(length, []).append((taken.get(length, 0), sequence, n, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return runs


def pack_pieces(pieces: DataFrame, keys: list[str], capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Offsets within a sequence are gapless from 0. A sequence shorter than
    ``capacity`` is padded to it, or kept as it is when its length is a power of
    two. ``keys`` are columns that tell pieces apart; pieces that repeat each other in
    them still get places of their own. ``pieces`` is read more than once, so pass a
    stored table. An empty table stays empty.

    Pieces of one length are numbered in slots of about 1,000 by a hash, so a
    length that many documents share is spread over many tasks.
    """
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = places(fillings(counts, capacity))
    slots = ceil(max(counts.values(), default=1) / PIECES_PER_SLOT)
    slotted = pieces.withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)))
    numbered = slotted.withColumn("nth", F.row_number().over(
        Window.partitionBy("length", "slot").orderBy(*keys)) - 1)
    before = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slotted.groupBy("length", "slot").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    placed = numbered.join(starts, ["length", "slot"]).withColumn(
        "nth", F.col("nth") + F.col("earlier")).select(*pieces.columns, "nth")
    columns = pieces.columns
    at = columns.index("length")

    def place(batches):
        import numpy as np

        tables = {length: np.array(r, np.int64) for length, r in runs.items()}
        for batch in batches:
            length = batch.column(at).to_numpy().astype(np.int64)
            nth = batch.column(len(columns)).to_numpy()
            sequence, offset = np.empty_like(nth), np.empty_like(nth)
            for one in np.unique(length):
                rows, table = np.flatnonzero(length == one), tables[int(one)]
                run = table[np.searchsorted(table[:, 0], nth[rows], side="right") - 1]
                ahead = nth[rows] - run[:, 0]
                sequence[rows] = run[:, 1] + ahead // run[:, 2]
                offset[rows] = run[:, 3] + ahead % run[:, 2] * one
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return placed.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The ids of each sequence, joined in order of offset, from packed pieces that keep ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(parts, F.lit(b""), lambda whole, p: F.concat(whole, p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 1, capacity: int = 2048, folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies: the two steps above with the pieces' checksums.

    Returns ``id_col``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. The ids themselves are not stored; encode again with
    :func:`token_pieces` and join on ``id_col`` and ``start`` where they are needed.
    """
    pieces = token_pieces(docs, tokenizer, id_col, text_col, end_id, capacity).select(
        id_col, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    stored = stage(pieces, folder or run_dir(docs.sparkSession, "token_pieces"))
    return pack_pieces(stored, [id_col, "start"], capacity)
