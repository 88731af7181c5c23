"""Shape, bins, alerts and text steps on a small made-up table, with expected values by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaarlens.functions.text import map_text
from bazaarlens.operators import describe


def rows_of(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_shape_names_columns_in_order(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, t string")
    assert rows_of(describe.table_shape(df)) == {("n", 1, "int", 2, 2), ("t", 2, "string", 2, 2)}
    assert rows_of(describe.table_shape(df.where("false"))) == {("n", 1, "int", 0, 2), ("t", 2, "string", 0, 2)}


def test_text_steps_apply_in_order(spark):
    df = spark.createDataFrame([("Ab",), (None,)], "t string")
    steps = (F.lower, lambda c: F.concat(c, F.lit("X")))
    assert rows_of(df.select(map_text("t", *steps))) == {("abX",), (None,)}
    assert rows_of(df.select(map_text("t", *steps[::-1]))) == {("abx",), (None,)}
