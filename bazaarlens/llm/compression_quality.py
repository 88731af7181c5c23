"""A quality score for whole texts from how well they compress.

Text compresses better with a dictionary built from text like it. One Zstandard
dictionary is built from good labelled texts and one from bad ones; a text is cut into
short pieces, each compressed with both, and the difference of the two total sizes for
each byte of text tells which kind it resembles. A logistic curve, fitted on labelled
texts that no dictionary has seen, turns that difference into a probability.

Short pieces keep the comparison about the dictionaries: in one long frame, a text would
mostly be compressed by what it said before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at once, and bytes of each dictionary.
PIECE, DICTIONARY = 512, 1 << 16
#: Pieces that one text gives to a dictionary, evenly spread over the text.
PIECES_OF_A_TEXT = 16
#: Added to a text's length, so that a few bytes prove little.
LEAST_LENGTH = 32


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve from size difference to log-odds; no dictionaries: one score for all."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


def pieces(text: bytes) -> Iterator[bytes]:
    return (text[at:at + PIECE] for at in range(0, len(text), PIECE))


def dictionary_of(texts: list[bytes]) -> bytes:
    """A trained dictionary, or plain text where there is too little to train one."""
    import zstandard

    samples = []
    for text in texts:
        found = list(pieces(text))
        samples += found[::-(-len(found) // PIECES_OF_A_TEXT) or 1]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY:]


@lru_cache(maxsize=4)
def compressor(dictionary: bytes):
    """One compressor for each dictionary in a Python worker, kept between tasks."""
    import zstandard

    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False)


def size_difference(text: bytes, model: QualityModel) -> float:
    """Bytes that the bad dictionary needs more than the good one, for each byte of text."""
    if not model.good or not model.bad:
        return 0.0
    good, bad = compressor(model.good).compress, compressor(model.bad).compress
    return sum(len(bad(p)) - len(good(p)) for p in pieces(text)) / (len(text) + LEAST_LENGTH)


def logistic_curve(values: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of the log-odds of a label of 1, by Newton steps on scaled values."""
    scale = float(values.std()) or 1.0
    x = np.column_stack([values / scale, np.ones(len(values))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) / len(x) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]) / scale, float(w[1])


def fit(texts: list[bytes], good: np.ndarray) -> QualityModel:
    """Fit on labelled texts held in memory: every other text of a label for its dictionary, the rest for the curve.

    Without at least two texts of both labels, every text gets the share of good ones.
    """
    good = np.asarray(good, float)
    share = (good.sum() + 0.5) / (len(good) + 1)
    nothing = QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    if min(good.sum(), (1 - good).sum()) < 2:
        return nothing
    of_label = {label: np.flatnonzero(good == label) for label in (0, 1)}
    bad_text, good_text = (dictionary_of([texts[i] for i in of_label[label][::2]]) for label in (0, 1))
    if not bad_text or not good_text:
        return nothing
    model = QualityModel(good_text, bad_text, 0.0, 0.0)
    rest = np.concatenate([of_label[0][1::2], of_label[1][1::2]])
    slope, intercept = logistic_curve(np.array([size_difference(texts[i], model) for i in rest]), good[rest])
    return QualityModel(good_text, bad_text, slope, intercept)


def score(text: bytes, model: QualityModel) -> float:
    """The probability that a text is good; an empty one has the curve's value at no difference."""
    odds = model.intercept + model.slope * size_difference(text, model)
    return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most_rows: int = 6_000) -> QualityModel:
    """Fit on at most ``most_rows`` labelled documents, drawn by a hash of the id.

    Labels that are null are left out, and null texts count as empty. The bound keeps
    the fit within the driver's memory; it does not touch which documents are scored.
    """
    drawn = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(most_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).join(
        F.broadcast(drawn), "id").orderBy(F.xxhash64("id"), "id").select("text", "label").toArrow()
    return fit(rows["text"].to_pylist(), rows["label"].to_numpy())


def score_batches(batches, model: QualityModel, at: int):
    for batch in batches:
        texts = batch.column(at).cast(pa.large_binary())
        scores = [score(text.as_py() or b"", model) for text in texts]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                         names=[*batch.schema.names, "quality"])


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``quality`` from 0 (bad) to 1 (good); a column of that name is replaced.

    Whole texts are scored, null ones as if empty. Rows with equal ids are all kept, and
    an empty table stays empty.
    """
    docs = docs.drop("quality")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(score_batches, model=model, at=docs.columns.index(text_col)),
                           f"{schema}, quality double")
