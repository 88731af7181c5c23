"""The corpus pipeline on made-up documents: each stage's decisions must take effect."""

from __future__ import annotations

import tempfile

import numpy as np

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark):
    rng = np.random.default_rng(7)
    words = [a + b + c for a in ("lo", "mi", "ra", "te", "vo") for b in ("ta", "ne", "su", "ki") for c in ("", "n", "ser", "l")]
    texts = {i: " ".join(rng.choice(words, 80)) for i in range(300)}
    toxic = {i for i in texts if i % 5 == 0}
    for i in toxic:
        texts[i] += " dreadful nonsense"
    texts[400] = texts[1].replace(" ", "  ")  # an exact copy but for white space
    texts[401] = texts[2] + " " + "end"  # a near copy
    texts[402], texts[403] = None, ""
    tables = tempfile.mkdtemp()
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, source string").write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(250)], "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == set(texts) - toxic - {400, 401, 403}
    ends: dict = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
