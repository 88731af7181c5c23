"""Statistics from weighted input rows against the wide table itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F
from test_profile_bruteforce import close

from bazaarlens.operators import describe, quality
from bazaarlens.plans import exploration
from bazaarlens.plans.marketplace import wide_table
from bazaarlens.schemas import WIDE_INPUTS
from bazaarlens.sources.tables import load_tables


def tables_of(spark, name: str) -> dict:
    tables = load_tables(spark, os.path.join(data_root(), name), WIDE_INPUTS, register=False)
    if name == "odd":
        # Made-up rows: repeated and null keys on every side of the joins.
        for t, key in (("shop_orders", "order_id"), ("customers", "customer_id"), ("products", "product_id"),
                       ("sellers", "seller_id"), ("order_payments", "order_id"), ("order_reviews", "order_id")):
            some = tables[t].orderBy(*tables[t].columns).limit(9)
            tables[t] = tables[t].unionAll(some).unionAll(some.limit(2).withColumn(key, F.lit(None).cast("string")))
    return tables


def same(found, expected) -> None:
    found, expected = ({r[0]: r for r in rows.collect()} for rows in (found, expected))
    assert found.keys() == expected.keys()
    for name, row in expected.items():
        for got, want in zip(found[name], row, strict=True):
            assert close(got, want, 1e-6) if isinstance(want, float) else got == want, (name, found[name], row)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_copies_of_inputs_are_the_copies_of_wide_rows(spark, name):
    folder = os.path.join(data_root(), name)
    wide = wide_table(spark, folder).cache()
    for found, expected in ((exploration.wide_fact_deduplicated, quality.drop_duplicates(wide)),
                            (exploration.wide_fact_duplicate_rows, quality.duplicate_rows(wide))):
        assert sorted(map(str, found(spark, folder).collect())) == sorted(map(str, expected.collect()))


def test_no_shuffle_is_keyed_by_all_columns(spark):
    plan = exploration.wide_fact_deduplicated(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().toString()
    keys = [line.split("hashpartitioning(")[1].split("),")[0] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert keys and max(k.count(",") for k in keys) < 15


@pytest.mark.parametrize("last_range", [1, 7, 100_000])
def test_values_at_ranks_match_sorted_values(spark, last_range):
    rng = np.random.default_rng(1)
    columns = {"a": rng.integers(0, 400, 3000).astype(float), "b": np.full(50, 2.0), "c": rng.normal(size=300)}
    counts = spark.createDataFrame([(name, float(v), int(n)) for name, values in columns.items()
                                    for v, n in zip(*np.unique(values, return_counts=True), strict=True)],
                                   "column_name string, value double, n long")
    ranks = {name: {0, len(v) // 3, len(v) - 1} for name, v in columns.items()}
    found = describe.values_at_ranks(counts, ranks, last_range, buckets=8)
    assert found == {(name, r): np.sort(columns[name])[r] for name in columns for r in ranks[name]}
