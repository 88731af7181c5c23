"""Stock forecasts and telling words on small made-up tables and the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from bazaarlens.operators import corpus, stock
from bazaarlens.plans import insights, reviews


def test_stock_is_the_fewest_units_that_suffice(spark):
    rates = [0.01, 0.3, 1.0, 7.5, 150.0]
    for spread in (1e-3, 0.5):
        found = spark.createDataFrame([(r,) for r in rates], "rate double").select(
            "rate", stock.fewest_units(F.col("rate"), spread, 0.9)).collect()
        for rate, units in found:
            size, upto = 1 / spread, 0.0
            for k in range(units + 1):
                before = upto
                upto += math.exp(math.lgamma(k + size) - math.lgamma(size) - math.lgamma(k + 1)
                                 + size * math.log(size / (size + rate)) + k * math.log(rate / (size + rate)))
            assert before < 0.9 <= upto + 1e-9


def test_stock_forecast_follows_each_products_sales(spark):
    # Made-up sales: a steady product, one that sold once, a repeated line, and one first sold in the month.
    sales = [(f"a{m}{i}", dt.datetime(2020, m, 3), "s", "steady") for m in range(1, 7) for i in range(5)]
    sales += [("b", dt.datetime(2020, 1, 9), "s", "once"), ("b", dt.datetime(2020, 1, 9), "s", "once"), ("c", dt.datetime(2020, 6, 9), "s", "new")]
    orders = spark.createDataFrame(list({(o, t) for o, t, *_ in sales}), "order_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([(o, 1, s, p) for o, _, s, p in sales], "order_id string, order_item_id int, seller_id string, product_id string")
    for month, actual in ((dt.date(2020, 6, 1), (5, 0)), (dt.date(2020, 7, 1), (None, None))):
        rows = {r.product_id: r for r in stock.stock_forecast(stock.product_history(orders, items, month), month, 0.9).collect()}
        assert set(rows) == {"steady", "once"} | ({"new"} if month.month == 7 else set())
        assert rows["steady"].units_forecast > 3 and rows["once"].units_forecast < 1.5 and rows["steady"].stock_units >= 4
        assert (rows["steady"].actual_units, rows["once"].actual_units) == actual
    assert stock.stock_forecast(stock.product_history(orders, items.where("false"), month), month, 0.9).count() == 0


def test_stock_forecast_beats_repeating_the_last_month(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = insights.product_stock_forecast(spark, folder).toPandas()
    last = insights.product_stock_forecast(spark, folder, dt.date(2018, 7, 1)).toPandas()[["seller_id", "product_id", "actual_units"]]
    rows = rows.merge(last, on=["seller_id", "product_id"], how="left", suffixes=("", "_before")).fillna({"actual_units_before": 0})
    error = ((rows.units_forecast - rows.actual_units) ** 2).sum()
    assert error < (rows.actual_units ** 2).sum() and error < ((rows.actual_units_before - rows.actual_units) ** 2).sum()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_words_of_negative_reviews_match_counts_in_python(spark, name):
    folder = os.path.join(data_root(), name)
    stems = {r.token: r.stem for r in reviews.review_stem_vocabulary(spark, folder).collect()}
    score = {r.doc_id: r.review_score for r in reviews.review_corpus(spark, folder).collect()}
    terms = {r.doc_id: {stems[t] for t in r.tokens if len(stems[t]) >= 3} for r in reviews.review_clean_tokens(spark, folder).collect()}
    negative = [terms[d] for d in score if score[d] <= 2]
    other = [terms[d] for d in score if score[d] > 2]
    found = {r.term: r for r in reviews.negative_review_words(spark, folder).collect()}
    assert found.keys() == set().union(*terms.values())
    for term, r in found.items():
        a, b = (sum(term in t for t in docs) for docs in (negative, other))
        c, d = len(negative) - a, len(other) - b
        n = a + b + c + d
        ratio = 2 * sum(x * math.log(x * n / (k * t)) for x, k, t in (
            (a, a + c, a + b), (b, b + d, a + b), (c, a + c, c + d), (d, b + d, c + d)) if x)
        assert (r.negative_docs, r.other_docs) == (a, b) and math.isclose(r.evidence, ratio, abs_tol=1e-6)
        assert math.isclose(r.log_odds, math.log((a + .5) * (d + .5) / ((b + .5) * (c + .5))), abs_tol=1e-9)


def test_swapping_the_kinds_turns_the_sign(spark):
    tokens = spark.createDataFrame([("1", ["ruim", "ruim", "caro"]), ("2", ["otimo"]), ("3", []), ("4", ["ruim"])], "doc_id string, tokens array<string>")
    kinds = spark.createDataFrame([("1", True), ("2", False), ("3", False), ("4", True)], "doc_id string, is_negative boolean")
    a, b = ({r.term: r for r in corpus.telling_words(tokens, k).collect()}
            for k in (kinds, kinds.withColumn("is_negative", ~F.col("is_negative"))))
    assert a["ruim"].log_odds > 0 and a["ruim"].negative_docs == 2
    assert all(math.isclose(a[t].log_odds, -b[t].log_odds) and math.isclose(a[t].evidence, b[t].evidence) for t in a)
