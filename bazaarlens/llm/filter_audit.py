"""How text filters act on one another: what each removes in every order they can run in.

The counts that filters ask for come from one pass over a text's bytes by a finite-state
transducer. Its state is whether the last byte was inside a word; a table gives, for each
state and class of byte, what the byte starts, ends or counts as. The next state depends on
the byte alone, so a whole window of text goes through the table at once, and only the
state and the open word pass on to the next one. Words go into a hash table by their span of
bytes; equal hashes are verified by comparing the bytes.

The audit itself works on counts of documents by the set of filters that they fail, so its
size depends on the number of filters, not of documents.
"""

from __future__ import annotations

import json
from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.session import run_dir, stage

#: Classes of bytes.
SPACE, CAPITAL, SYMBOL, CONTINUATION, OTHER = range(5)
SPACES, SYMBOLS = b"\x09\x0a\x0b\x0c\x0d\x20", b"#$%&*|"
CLASS_OF = bytes(SPACE if b in SPACES else SYMBOL if b in SYMBOLS else CAPITAL if 65 <= b <= 90
                 else CONTINUATION if 128 <= b < 192 else OTHER for b in range(256))
#: What a byte does; a byte can do several of these.
STARTS, ENDS, IS_CAPITAL, IS_SYMBOL, IS_CODE_POINT = (1 << i for i in range(5))
#: The transducer: OUTPUT[inside a word, class], and whether the next byte finds a word open.
OUTPUT = np.array([[(IS_CODE_POINT if c != CONTINUATION else 0) | (IS_CAPITAL if c == CAPITAL else 0)
                    | (IS_SYMBOL if c == SYMBOL else 0) | (STARTS if c != SPACE and not inside else 0)
                    | (ENDS if c == SPACE and inside else 0) for c in range(5)] for inside in (0, 1)], np.uint8)
INSIDE = np.array([c != SPACE for c in range(5)], np.uint8)
#: Bytes of text that go through the table at once.
WINDOW = 1 << 20

COUNTS = ("n_words", "n_distinct_words", "n_capitals", "n_symbols", "n_code_points")


def text_counts(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a text in UTF-8; words are runs of bytes that are not ASCII white space."""
    words, capitals, symbols, code_points = 0, 0, 0, 0
    seen: set[bytes] = set()
    inside, opened = 0, []
    for at in range(0, len(text), WINDOW):
        classes = np.frombuffer(text[at:at + WINDOW].translate(CLASS_OF), np.uint8)
        state = np.empty_like(classes)
        state[0], state[1:] = inside, INSIDE[classes[:-1]]
        out = OUTPUT.ravel()[state * np.uint8(5) + classes]
        starts = opened + (np.flatnonzero(out & STARTS) + at).tolist()
        ends = (np.flatnonzero(out & ENDS) + at).tolist()
        seen.update(map(text.__getitem__, map(slice, starts, ends)))
        words += len(ends)
        capitals += np.count_nonzero(out & IS_CAPITAL)
        symbols += np.count_nonzero(out & IS_SYMBOL)
        code_points += np.count_nonzero(out & IS_CODE_POINT)
        inside, opened = int(INSIDE[classes[-1]]), starts[len(ends):]
    if opened:
        seen.add(text[opened[0]:])
        words += 1
    return words, len(seen), capitals, symbols, code_points


def count_batches(batches, at: int):
    for batch in batches:
        counts = [text_counts(text.as_py() or b"") for text in batch.column(at)]
        kept = [i for i in range(batch.num_columns) if i != at]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in kept),
             *(pa.array(c, pa.int64()) for c in (zip(*counts, strict=True) if counts else [[]] * len(COUNTS)))],
            names=[*(batch.schema.names[i] for i in kept), *COUNTS])


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``COUNTS`` of each whole text in place of the text.

    A null text counts as empty; columns that are named like the counts are replaced.
    """
    docs = docs.drop(*COUNTS).withColumn(text_col, F.col(text_col).cast("binary"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col),
                        *(f"{c} long" for c in COUNTS)])
    return docs.mapInArrow(partial(count_batches, at=docs.columns.index(text_col)), schema)


def counts_and_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      folder: str | None = None) -> DataFrame:
    """``docs`` without the text, with its ``COUNTS`` and ``is_copy``: a row with a smaller id has the same text.

    Rows that repeat an id as well as the text are no copies of each other; a row without an
    id is a copy where one with an id has its text. Only ids and checksums are shuffled, by
    both, so a text that fills a third of the table does not meet in one task.
    """
    folder = folder or run_dir(docs.sparkSession, "text_counts")
    hashed = docs.drop("text_hash", "is_copy").withColumn(
        "text_hash", F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)))
    counted = stage(with_text_counts(hashed, text_col), f"{folder}/counts")
    firsts = counted.groupBy("text_hash").agg(F.min(id_col).alias("first_id")).withColumnRenamed("text_hash", "first_hash")
    return counted.join(firsts, F.col(id_col).eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")),
                        "left").withColumn("is_copy", F.col("first_hash").isNull()).drop("text_hash", "first_hash", "first_id")


def filter_interactions(docs: DataFrame, fails: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """What each filter does at each step of every order of the filters, per part of the documents.

    ``fails`` maps one-letter filter names to conditions (null: passes), ``losses`` names
    conditions whose documents are counted where a step removes them. A row has ``part``,
    ``filter_order``, ``step`` (from 1) and the counts ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fails here, but was removed before), ``unique_fails`` (fails this filter
    alone), one for each loss, and ``shapley``: what the filter removes, added up over all
    orders. Every part has a row for every step; an empty table has none.
    """
    names = list(fails)
    bits = sum((F.when(condition, F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(fails.values())),
               start=F.lit(0))
    counted = docs.select(part.alias("part"), bits.alias("failed"), *(c.alias(f"is_{n}") for n, c in losses.items())).groupBy(
        "part", "failed").agg(F.count(F.lit(1)).alias("n"), *(F.count_if(f"is_{n}").alias(n) for n in losses))
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": 1 << names.index(order[k]),
              "before": sum(1 << names.index(name) for name in order[:k])}
             for order in permutations(names) for k in range(len(names))]
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    failed, own, before = F.col("failed"), F.col("own"), F.col("before")
    here, passed = failed.bitwiseAND(own) > 0, failed.bitwiseAND(before) == 0

    def total(count: str | Column, condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, count if isinstance(count, Column) else F.col(count)).otherwise(F.lit(0))).alias(name)

    return counted.select("*", F.inline(every_step)).groupBy("part", "filter_order", "step").agg(
        total("n", passed & ~here, "kept"), total("n", passed & here, "removed"), total("n", ~passed & here, "redundant"),
        total("n", failed == own, "unique_fails"), *(total(n, passed & here, n) for n in losses),
        # A filter comes first among the k that a document fails in one of k orders.
        total(F.col("n") * F.expr(f"{factorial(len(names))} div greatest(bit_count(failed), 1)"), here, "shapley"))
