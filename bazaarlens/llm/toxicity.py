"""A toxicity score for whole texts from character n-grams.

A linear classifier on the presence of n-grams, where each n-gram's feature is
its naive Bayes log-count ratio: how much more often toxic texts have it than
others. The ratio and the classifier's weight multiply into one number for each
n-gram, so scoring looks up one table. n-grams are hashed into a table of fixed
size; those that too few training texts have, or that tell too little, are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lengths of the n-grams, and the table that they are hashed into.
LENGTHS = (4, 5)
SLOTS = 1 << 20
#: Characters handled at once.
CHUNK = 1 << 19


@dataclass
class ToxicityModel:
    """The number that each n-gram's presence adds to the log-odds, and what all texts start from."""

    weights: np.ndarray
    intercept: float


def ngram_slots(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of text number and n-gram slot, with repeats, for some whole texts at a time."""
    first, waiting, size = 0, [], 0
    for i, text in enumerate(texts):
        waiting.append(f" {(text or '').lower()} ")
        size += len(waiting[-1])
        if size >= CHUNK or i == len(texts) - 1:
            codes = np.frombuffer("".join(waiting).encode("utf-32-le", "surrogatepass"), np.uint32)
            ends = np.cumsum([len(codes_of) for codes_of in waiting])
            owner = np.repeat(np.arange(first, i + 1), np.diff(ends, prepend=0))
            hashes, owners, slots = np.zeros(len(codes), np.uint32), [], []
            for n in range(1, max(LENGTHS) + 1):
                # hashes[p] is that of the n characters from p on
                hashes = hashes[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
                if n in LENGTHS:
                    inside = owner[:len(hashes)] == owner[n - 1:]
                    mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                    owners.append(owner[:len(hashes)][inside])
                    slots.append((mixed >> np.uint32(12))[inside])
            yield np.concatenate(owners), np.concatenate(slots)
            first, waiting, size = i + 1, [], 0


def distinct(texts: list[str | None], keep: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs of text number and slot, where ``keep`` is true, for some whole texts at a time."""
    for owner, slot in ngram_slots(texts):
        kept = keep[slot]
        pairs = np.unique(owner[kept].astype(np.int64) * SLOTS + slot[kept])
        yield pairs // SLOTS, pairs % SLOTS


def present(texts: list[str | None], keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All those pairs at once, for a ``keep`` that few slots pass."""
    parts = [(np.zeros(0, np.int64),) * 2, *distinct(texts, keep)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def fit(texts: list[str | None], toxic: np.ndarray, least_texts: int = 5, features: int = 20_000,
        steps: int = 300, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on labelled texts held in memory. Without both labels, every text gets the share of toxic ones."""
    toxic = np.asarray(toxic, float)
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model = ToxicityModel(np.zeros(SLOTS), float(np.log(prior / (1 - prior))))
    if not 0 < toxic.sum() < len(toxic):
        return model
    have, with_toxic = np.zeros(SLOTS), np.zeros(SLOTS)
    for owner, slot in distinct(texts, np.ones(SLOTS, bool)):
        have += np.bincount(slot, minlength=SLOTS)
        with_toxic += np.bincount(slot, toxic[owner], SLOTS)
    ratio = np.log((with_toxic + 1) / (toxic.sum() + 2)) - np.log(
        (have - with_toxic + 1) / (len(toxic) - toxic.sum() + 2))
    # A log-count ratio in units of its sampling error tells the telling n-grams.
    error = np.sqrt(1 / (with_toxic + 1) + 1 / (have - with_toxic + 1))
    telling = np.where(have >= least_texts, np.abs(ratio) / error, 0)
    chosen = np.argsort(-telling, kind="stable")[:features]
    chosen = chosen[telling[chosen] > 3]
    number = np.full(SLOTS, -1)
    number[chosen] = np.arange(len(chosen))
    owner, slot = present(texts, number >= 0)
    feature = number[slot]
    value = ratio[chosen][feature]

    # Logistic regression by Adam steps over all texts.
    w, b = np.zeros(len(chosen)), model.intercept
    m, v = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for t in range(1, steps + 1):
        odds = b + np.bincount(owner, value * w[feature], len(toxic))
        miss = 1 / (1 + np.exp(-odds)) - toxic
        slope = np.append(np.bincount(feature, value * miss[owner], len(chosen)) / len(toxic)
                          + penalty * w, miss.mean())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        step = 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    model.weights[chosen], model.intercept = w * ratio[chosen], float(b)
    return model


def score(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic; an empty or null text has the intercept's."""
    owner, slot = present(texts, model.weights != 0)
    odds = model.intercept + np.bincount(owner, model.weights[slot], len(texts))
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most_rows: int = 4_000) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents, drawn by a hash of the id.

    Labels that are null are left out. The bound keeps the fit within the
    driver's memory; it does not touch which documents are scored.
    """
    drawn = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(most_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(drawn), "id").select("text", "label").toArrow()
    return fit(rows["text"].to_pylist(), rows["label"].to_numpy())


def score_batches(batches, model: ToxicityModel, at: int):
    for batch in batches:
        scores = score(batch.column(at).to_pylist(), model)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                         names=[*batch.schema.names, "toxicity"])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; a column of that name is replaced.

    Whole texts are scored; nulls and empty texts get the score of a text without
    any telling n-gram.
    """
    docs = docs.drop("toxicity")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(score_batches, model=model, at=docs.columns.index(text_col)),
                           f"{schema}, toxicity double")
