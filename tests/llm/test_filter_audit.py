"""The filter audit and its text counts against plain Python, on made-up texts with odd cases."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from bazaarlens.llm import filter_audit

TEXTS = ["one two one", "", None, " \t\n", "A|b  C#\x0bD", "é漢\xa0x É", "\x1c a", "W" * 50, "a b " * 9 + "END", "one two one", "B A a"]


def test_text_counts_match_patterns_across_windows(monkeypatch):
    rng = np.random.default_rng(1)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice(list("aB é漢#|\n\t\U0001F600\xa0"), 200)) for _ in range(50)]
    for window in (1, 2, 7, 1 << 20):
        monkeypatch.setattr(filter_audit, "WINDOW", window)
        for text in texts:
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            assert filter_audit.text_counts(text.encode()) == (
                len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)), len(text))


def test_every_order_matches_filters_applied_in_turn(spark):
    rows = [(i // 2 * 2 if i == 7 else i, t, ["en", None, "de"][i % 3], i % 2, "x") for i, t in enumerate(TEXTS * 3)]
    rows.append(rows[4])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int, n_words string")
    counted = filter_audit.counts_and_copies(docs)
    filters = {"A": F.expr("n_words < 3"), "B": F.expr("n_capitals > 0"), "C": F.col("is_copy")}
    found = filter_audit.filter_interactions(counted, filters, F.coalesce("lang", F.lit("")), {"good_lost": F.expr("good = 1")})
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = [(lang or "", good, {name for name, failed in (
        ("A", len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) < 3), ("B", re.search("[A-Z]", text or "")),
        ("C", i != first[text or ""])) if failed}) for i, text, lang, good, _ in rows]
    expected, removed_by = {}, {}
    for part in ("", "de", "en"):
        for order in permutations("ABC"):
            left = [d for d in fails if d[0] == part]
            for step, name in enumerate(order):
                gone = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step + 1] = (
                    len(left), len(gone), sum(d[0] == part and name in d[2] for d in fails) - len(gone),
                    sum(d[0] == part and d[2] == {name} for d in fails), sum(d[1] for d in gone))
    assert {(r.part, r.filter_order, r.step): (*r[3:8], r.shapley) for r in found.collect()} == {
        k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert filter_audit.filter_interactions(counted.where("false"), filters, F.lit(""), {}).count() == 0
