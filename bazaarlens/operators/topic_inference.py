"""How documents mix topics: the arithmetic of latent Dirichlet allocation on blocks of documents.

A block is a matrix of term counts, one row per document. Each topic has one Dirichlet
parameter per term (``weights``, topics x terms) and each document one per topic. What tasks
find about their documents is a sum over them, so it can be added up in any order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Cells of the count matrix that is worked on at once.
BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class TopicWeights:
    """A topic model: its documents' prior (``concentration``, by topic) and its topics' term weights."""

    concentration: np.ndarray
    weights: np.ndarray


def _series(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``x + 6``, and digamma of ``x`` less the logarithm of that."""
    y, u = x + 6, x * (x + 5)
    r = 1 / y
    z = r * r
    # The fraction is the sum of 1 / (x + i) for i from 0 to 5.
    steps = (2 * x + 5) * ((3 * u + 20) * u + 24) / (u * (u + 4) * (u + 6))
    return y, -0.5 * r - z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z / 240))) - steps


def exp_digamma(x: np.ndarray) -> np.ndarray:
    y, rest = _series(x)
    return y * np.exp(rest)


def digamma(x: np.ndarray) -> np.ndarray:
    y, rest = _series(x)
    return np.log(y) + rest


def trigamma(x: np.ndarray) -> np.ndarray:
    y, z = x + 6, 1 / (x + 6) ** 2
    return (1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z * (1 / 42 - z / 30)))
            + sum(1 / (x + i) ** 2 for i in range(6)))


def log_gamma(x: np.ndarray) -> np.ndarray:
    y, u = x + 6, x * (x + 5)
    z = 1 / (y * y)
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi)
            + (1 / 12 - z * (1 / 360 - z * (1 / 1260 - z / 1680))) / y - np.log(u * (u + 4) * (u + 6)))


def log_means(x: np.ndarray) -> np.ndarray:
    """Expected logarithms of what Dirichlet distributions draw, one distribution per row."""
    return digamma(x) - digamma(x.sum(axis=-1, keepdims=True))


def mixtures(counts: np.ndarray, model: TopicWeights, tolerance: float = 1e-3, most: int = 1000) -> np.ndarray:
    """Dirichlet parameters of each document's topics, refined until they change by ``tolerance`` on average.

    Documents that have settled are left alone while the others go on. Single precision is
    enough for that; of very long documents, it can't tell smaller changes than a millionth.
    """
    kind = np.float32
    prior, terms = model.concentration.astype(kind), np.exp(log_means(model.weights)).astype(kind)
    back, even = np.ascontiguousarray(terms.T), np.full(len(prior), 1 / len(prior), kind)
    counts = counts.astype(kind, copy=False)
    found = prior + (counts / terms.sum(axis=0)) @ back
    moving, now = np.arange(len(counts)), found.copy()
    limit = np.maximum(tolerance, 1e-6 * counts.sum(axis=1))
    for _ in range(most):
        share = exp_digamma(now)
        ratio = share @ terms
        np.divide(counts, ratio, out=ratio)
        new = ratio @ back
        new *= share
        new += prior
        now -= new
        still = np.abs(now, out=now) @ even > limit
        now = new
        if 4 * np.count_nonzero(still) <= 3 * len(still):
            found[moving] = now
            moving, now, counts, limit = moving[still], now[still], counts[still], limit[still]
            if not len(moving):
                break
    found[moving] = now
    return found.astype(float)


def statistics(counts: np.ndarray, model: TopicWeights) -> np.ndarray:
    """What a block adds to a model, in one row of numbers; :func:`as_sums` names them."""
    found = mixtures(counts, model)
    logs, prior = log_means(found), model.concentration
    share, terms = np.exp(logs), np.exp(log_means(model.weights))
    expected = share @ terms
    bound = ((counts * np.log(expected)).sum() + ((prior - found) * logs + log_gamma(found) - log_gamma(prior)).sum()
             + len(counts) * log_gamma(prior.sum()) - log_gamma(found.sum(axis=1)).sum())
    return np.concatenate([(terms * (share.T @ (counts / expected))).ravel(), logs.sum(axis=0),
                           [bound, counts.sum(), len(counts)]])


@dataclass(frozen=True)
class Sums:
    """Over all documents: expected term counts by topic, log topic shares, likelihood bound, tokens, documents."""

    terms: np.ndarray
    logs: np.ndarray
    bound: float
    tokens: float
    documents: float


def as_sums(row: np.ndarray, model: TopicWeights) -> Sums:
    size = model.weights.size
    return Sums(row[:size].reshape(model.weights.shape), row[size:-3], *map(float, row[-3:]))


def blocks(batch: pa.RecordBatch, n_terms: int) -> Iterator[np.ndarray]:
    """Count matrices of a batch whose last two columns list each document's term numbers and their counts."""
    rows = max(1, BLOCK_CELLS // n_terms)
    for at in range(0, batch.num_rows, rows):
        terms, counts = (c.slice(at, rows) for c in batch.columns[-2:])
        size = len(terms)
        owner = np.repeat(np.arange(size), terms.value_lengths().to_numpy(zero_copy_only=False))
        cells = owner * n_terms + terms.flatten().to_numpy(zero_copy_only=False)
        yield np.bincount(cells, counts.flatten().to_numpy(zero_copy_only=False), size * n_terms).reshape(size, n_terms)


def task_statistics(batches: Iterator[pa.RecordBatch], models: Sequence[TopicWeights]) -> Iterator[pa.RecordBatch]:
    """The sums of one task's documents for each of ``models``, as ``(model, cell, value)``."""
    totals = None
    for batch in batches:
        for counts in blocks(batch, models[0].weights.shape[1]):
            found = [statistics(counts, m) for m in models]
            totals = found if totals is None else [a + b for a, b in zip(totals, found, strict=True)]
    for i, total in enumerate(totals or []):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), i)), pa.array(np.arange(len(total))), pa.array(total)],
                                         names=["model", "cell", "value"])


def task_mixtures(batches: Iterator[pa.RecordBatch], model: TopicWeights) -> Iterator[pa.RecordBatch]:
    """``(doc_id, shares)`` of each document: the share of every topic, in topic order."""
    for batch in batches:
        at = 0
        for counts in blocks(batch, model.weights.shape[1]):
            found = mixtures(counts, model)
            shares = found / found.sum(axis=1, keepdims=True)
            ends = np.arange(len(shares) + 1, dtype=np.int32) * shares.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(shares)),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.ravel()))],
                                             names=["doc_id", "shares"])
            at += len(shares)


def refined(model: TopicWeights, sums: Sums) -> TopicWeights:
    """The model that fits the documents' ``sums`` best: new term weights and one Newton step of the prior."""
    prior = model.concentration
    slope = sums.documents * (digamma(prior.sum()) - digamma(prior)) + sums.logs
    own, common = -sums.documents * trigamma(prior), sums.documents * trigamma(prior.sum())
    step = (slope - (slope / own).sum() / (1 / common + (1 / own).sum())) / own
    moved = prior - step
    return TopicWeights(moved if (moved > 0).all() else prior, 1 / len(prior) + sums.terms)


def log_likelihood_bound(model: TopicWeights, sums: Sums) -> float:
    """Lower bound of the documents' log-likelihood under ``model``, its topics' own prior included."""
    w, even = model.weights, 1 / len(model.weights)
    topics = (((even - w) * log_means(w) + log_gamma(w) - log_gamma(np.array(even))).sum()
              + len(w) * log_gamma(np.array(even * w.shape[1])) - log_gamma(w.sum(axis=1)).sum())
    return sums.bound + float(topics)
