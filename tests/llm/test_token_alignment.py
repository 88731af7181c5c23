"""Token alignment against all pairs in plain Python, on made-up texts with odd cases."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from bazaarlens.llm import token_alignment as ta
from bazaarlens.llm.token_ids import tokenizer_json

TEXTS = ["The quick brown fox's antidisestablishment", "", None, " ", "a▁b", "naïve 漢字\U0001F600  \n\n\tx <s> <|endoftext|>",
         "<0x41>", "12345 12345 unbelievable", "The quick brown fox", "The quick brown fox", "ab" * 3000, "    " * 50]


def expected(texts):
    a, b = ta.byte_level_vocabulary(tokenizer_json()), ta.piece_vocabulary(ta.piece_model())
    rows, counts = [], Counter()
    for text in texts:
        spans = [[], []]
        for found, vocabulary, given in ((spans[0], a, f" {text}"), (spans[1], b, text)):
            at = 0
            for token in vocabulary.encode(given).tolist() if text else []:
                found.append((token, at, at := at + len(vocabulary.tokens[token])))
            if b"".join(vocabulary.tokens[t] for t, _, _ in found) != f" {text}".encode():
                spans = [[], []]
                break
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[t for t, _, e in side if low < e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        overlaps = sum(s < f and r < e for _, s, e in spans[0] for _, r, f in spans[1]) if len(spans[0]) < 500 else None
        line = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        counts.update(set(links))
        rows.append((len(spans[0]), len(spans[1]), len(groups), overlaps, links, hashlib.sha256(line.encode()).hexdigest() if line else ""))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    return [(*r[:4], len(r[4]), sum(counts[p] == most[p[0]] for p in r[4]), sum(counts[p] for p in r[4]), r[5]) for r in rows]


@pytest.mark.parametrize("held_pairs", [0, 12, 1 << 20])
def test_alignment_matches_all_pairs(spark, held_pairs):
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, row string").repartition(3)
    found = ta.align_tokenizers(docs, tokenizer_json(), ta.piece_model(), held_pairs=held_pairs).collect()
    want = [(i // 2, *row) for i, row in enumerate(expected(TEXTS))]
    assert sorted((r[0], *r[1:4], r[5], r[6], r[7], r[8]) for r in found) == sorted((*w[:4], *w[5:]) for w in want)
    assert sum(w[4] is None for w in want) == 1
    assert sorted(r.n_overlaps for r in found if r.n_a < 500) == sorted(w[4] for w in want if w[4] is not None)


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokenizers(docs, tokenizer_json(), ta.piece_model()).count() == 0


def test_products_match_dense_matrices_in_any_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 3, (30, 20)) * (rng.random((30, 20)) < 0.2), rng.integers(0, 3, (20, 25)) * (rng.random((20, 25)) < 0.3)

    def sparse(m):
        row, column = np.nonzero(m)
        n = m[row, column]
        return ta.rows_of(np.repeat(row, n), np.repeat(column, n), *m.shape)

    for entries in (1, 40, 1 << 20):
        monkeypatch.setattr(ta, "BLOCK_ENTRIES", entries)
        dense = np.zeros((30, 25), int)
        for row, column, value in ta.product(sparse(x), sparse(y), 25):
            dense[row, column] += value
        assert (dense == x @ y).all()
