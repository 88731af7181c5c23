"""Repeats in the wide table, counted from the rows around repeated input rows only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import fact, quality
from bazaarlens.schemas import WIDE_COLUMNS, WIDE_INPUTS
from bazaarlens.session import run_dir
from bazaarlens.sources.tables import load_tables


@pytest.mark.parametrize("name", [None, "customers", "products", "sellers", "order_payments"])
def test_rows_around_copies_hold_every_repeat(spark, tiny_dir, name):
    tables = {n: df.dropDuplicates() for n, df in load_tables(spark, tiny_dir, WIDE_INPUTS, register=False).items()}
    key = tables[name or "shop_orders"].columns[0]
    if name:
        # A few rows come three times, one of them without its key.
        some = tables[name].orderBy(*tables[name].columns).limit(3)
        keyless = some.limit(1).withColumn(key, F.lit(None).cast("string"))
        tables[name] = tables[name].unionAll(some).unionAll(some).unionAll(keyless).unionAll(keyless)
    found = fact.around_copies(tables, run_dir(spark, "around-copies-test"))
    got = quality.repeats_after_first(fact.wide_from_tables(fact.without_copies(found)), fact.COPIES).select(*WIDE_COLUMNS)
    wide = fact.wide_from_tables(tables).groupBy(*WIDE_COLUMNS).count().filter("count > 1")
    want = wide.select(*WIDE_COLUMNS, F.explode(F.expr("sequence(2, count)"))).select(*WIDE_COLUMNS)
    assert (got.count() > 0) == (name is not None)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert found["shop_orders"].count() < tables["shop_orders"].count() / 2
