"""The text operators against plain Python, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.llm import byte_bpe, exact_dedup, license_scan, ngram_join, packing, token_files
from bazaarlens.llm.token_ids import tokenizer_json

WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(f"{w}{i % 7}" for i in range(900) for w in ("the", "Größe", "été,", "n°", "x"))
#: Made up: two near copies, exact copies but for white space, nulls, blanks, symbols and a long text.
TEXTS = [
    (1, " ".join(WORDS)), (2, " ".join(WORDS[:-2] + ["other", "END"])), (3, "  " + "\t".join(WORDS)),
    (4, None), (5, ""), (6, " \n "), (7, "one two"), (8, "ONE two"), (9, LONG),
    (10, "it's 12°C — ok?\r\n\r\n  <|endoftext|> \x1c\x1c! naïve 漢字\U0001F600\xa0 x"), (11, " ".join(WORDS)),
    (12, "unlike anything else in this small table of texts"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns that are named like the operators' own must not disturb them.
    rows = [(i, t, "x", 0, i) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, length int, id long").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def expected_ids(tokenizer, end: int) -> dict[int, list[int]]:
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in TEXTS}


def little_endian(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_token_files_hold_every_id_in_order(docs, tokenizer):
    folder = tempfile.mkdtemp()
    index = token_files.write_token_files(docs, folder, tokenizer_json(), length=16)
    rows = token_files.read_token_files(index, folder).orderBy("doc_id").collect()
    before = 0
    for row, (i, ids) in zip(rows, expected_ids(tokenizer, 0).items(), strict=True):
        assert (row.doc_id, row.start, bytes(row.ids)) == (i, before, little_endian(ids))
        before += len(ids)
    filesystem, path = token_files.open_folder(f"{folder}/sequences")
    ids, mask = token_files.SequenceFile(filesystem, f"{path}/{rows[0].file}").sequence(0)
    assert len(ids) == len(mask) == 16 and not ids.flags.owndata
    assert token_files.write_token_files(docs.where("false"), f"{folder}/empty", tokenizer_json()).count() == 0


def test_packing_places_each_id_once(docs, tokenizer):
    rows = packing.pack_documents(docs, tokenizer_json(), capacity=64).collect()
    expected, seen, places = expected_ids(tokenizer, 1), {}, {}
    for r in rows:
        ids = expected[r.doc_id]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(little_endian(ids[r.start:r.start + r.length]))
        seen[r.doc_id] = seen.get(r.doc_id, 0) + r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {i: len(ids) for i, ids in expected.items()}
    for pieces in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack_documents(docs.where("false"), tokenizer_json()).count() == 0


def test_fillings_use_every_piece_and_leave_little_room():
    counts = dict(zip(*(a.tolist() for a in np.unique(np.random.default_rng(5).integers(1, 101, 4000), return_counts=True)),
                      strict=True))
    used, sequences = {}, 0
    for times, filling in packing.fillings(counts, 100):
        assert sum(k * n for k, n in filling.items()) <= 100
        sequences += times
        for k, n in filling.items():
            used[k] = used.get(k, 0) + n * times
    assert used == counts
    assert sequences <= 1.01 * sum(k * n for k, n in counts.items()) / 100 + 1


def test_rank_merges_match_tiktoken_and_decode_to_the_text(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.with_decoded(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    texts = dict(TEXTS)
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert bytes(r.tokens) == little_endian(library.encode_ordinary(texts[r.doc_id] or ""))
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_long_pieces_match_tiktoken(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Made up for the test: texts without a space, each a single piece.
    texts = ["abcab" * 40_000, "-" * 100_001, "\u00e9a" * 30_000]
    rows = byte_bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    assert {r.doc_id: bytes(r.tokens) for r in rows} == {
        i: little_endian(library.encode_ordinary(t)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: F.shiftleft(F.length(text).cast("long"), 62)])
def test_exact_copies_even_if_keys_collide(docs, key):
    groups = {}
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS}
    for i, t in normal.items():
        groups.setdefault(t, []).append(i)
    rows = exact_dedup.exact_duplicates(docs, capacity=2, key=key).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in normal.items()}
    assert exact_dedup.exact_duplicates(docs.where("false")).count() == 0


def test_directory_doubles_only_where_buckets_are_overfull():
    assert exact_dedup.directory_of({0: 5, 1: 5, 9: 3}, capacity=9, bits=4) == exact_dedup.directory_of(
        {0: 5, 1: 5, 9: 3}, capacity=9, bits=4)
    directory = exact_dedup.directory_of({0: 5, 1: 5, 9: 3}, capacity=6, bits=4)
    assert len(directory) == 16 and directory[0] != directory[1] and len(set(directory[8:])) == 1


def test_near_copies_match_a_comparison_of_all_pairs(spark, docs):
    rng = np.random.default_rng(3)
    base = [f"v{i}" for i in range(120)]
    rows = [(100 + i, " ".join(w if rng.random() > 0.01 else f"n{rng.integers(9999)}" for w in base)) for i in range(60)]
    texts = TEXTS + rows
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = ngram_join.near_duplicates(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.near_duplicates(docs.where("false")).count() == 0


def test_licences_by_runs_of_sentences(spark):
    # Made-up texts that quote well-known licence sentences.
    apache = ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in '
              "compliance with the License.\nYou may obtain a copy of the License at\n\n http://www.apache.org/licenses/LICENSE-2.0\n")
    rows = [(1, apache), (2, "Text.\nReleased under the MIT License.\nAll rights reserved."), (3, "A licence is a licence."),
            (4, None), (5, ""), (5, "")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licenses) for r in found) == [
        (1, ["Apache-2.0"]), (2, ["LicenseRef-all-rights-reserved", "MIT"]), (3, []), (4, []), (5, []), (5, [])]


#: The notices as their publishers word and wrap them, by the licence that they state.
NOTICES = [
    ("GPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("GPL-2.0-or-later", """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
NOTICES.append(("BSD-2-Clause", dict(NOTICES)["BSD-3-Clause"].split("3. Neither")[0]))


def test_official_notices_are_found_in_plain_text_and_in_comments(spark):
    texts = [(name, shape(notice)) for name, notice in NOTICES for shape in (
        str, lambda t: "/*\n" + "\n".join(f" * {line.strip()}" for line in t.split("\n")) + "\n */\nint main() {}",
        lambda t: "# Copyright (C) 2020 A. Writer\n#\n" + "\n".join(f"# {line.strip()}" for line in t.split("\n")))]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licenses) for r in found] == [(name, [name]) for name, _ in texts]


def test_every_rule_finds_its_own_sentences(spark):
    rows = [(i, ". ".join(license_scan.SENTENCES[n] for n in run)) for i, (run, _) in enumerate(license_scan.RULES)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (tuple(r.sentences), r.licenses) for r in found} == {
        i: (run, [name]) for i, (run, name) in enumerate(license_scan.RULES)}
