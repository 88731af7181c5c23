"""Forecasts, review risk, seller segments and topics by score: what they may know and how well they do."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import affinity, outlook, topics
from bazaarlens.sources.tables import load_tables

MONTH = dt.date(2018, 5, 1)
AS_OF = dt.datetime(2017, 8, 29, 15, 0, 37)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return load_tables(spark, small_dir, ("shop_orders", "order_items", "order_payments", "order_reviews"),
                       register=False)


def test_forecast_beats_last_month_and_ignores_later_sales(tables):
    orders, items = tables["shop_orders"], tables["order_items"]
    history = outlook.seller_history(orders, items, MONTH)
    rows = {r.seller_id: r for r in outlook.demand_forecast(history, MONTH).collect()}
    last = {r.seller_id: r.revenue[0] for r in history.collect()}
    missed = sum(abs(r.revenue_forecast - float(r.actual_revenue)) for r in rows.values())
    assert missed <= sum(abs(last[s] - float(r.actual_revenue)) for s, r in rows.items())

    earlier = orders.where(F.col("order_purchase_timestamp") < F.lit(MONTH))
    blind = outlook.demand_forecast(outlook.seller_history(earlier, items, MONTH), MONTH).collect()
    assert {r.seller_id for r in blind} == set(rows)
    for r in blind:
        assert (r.revenue_forecast, r.units_forecast) == pytest.approx(
            (rows[r.seller_id].revenue_forecast, rows[r.seller_id].units_forecast))
        assert r.actual_revenue is None and r.actual_units is None


def test_forecast_of_steady_and_new_sellers(spark):
    history = spark.createDataFrame(
        [("steady", [10.0] * 15, [2.0] * 15, None, None), ("new", [7.0], [1.0], None, None)],
        "seller_id string, revenue array<double>, units array<double>, "
        "actual_revenue decimal(22,2), actual_units bigint")
    found = {r.seller_id: (r.revenue_forecast, r.units_forecast)
             for r in outlook.demand_forecast(history, MONTH).collect()}
    assert found == {"steady": (10.0, 2.0), "new": (7.0, 1.0)}
    assert outlook.demand_forecast(history.limit(0), MONTH).count() == 0


def test_risk_ranks_orders_and_ignores_later_reviews(tables):
    reviews = tables["order_reviews"]

    def risks(reviews):
        return outlook.order_dissatisfaction_risk(
            tables["shop_orders"], tables["order_items"], tables["order_payments"], reviews, AS_OF).collect()

    rows = risks(reviews)
    bad = [r.risk for r in rows if r.dissatisfied == 1]
    good = [r.risk for r in rows if r.dissatisfied == 0]
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert wins / (len(bad) * len(good)) >= 0.6
    assert sum(bad + good) / len(bad + good) == pytest.approx(len(bad) / len(bad + good), abs=0.05)

    turned = reviews.withColumn("review_score", F.when(
        F.col("review_answer_timestamp") > F.lit(AS_OF), 6 - F.col("review_score")).otherwise(F.col("review_score")))
    before = {r.order_id: r.risk for r in rows}
    assert {r.order_id: r.risk for r in risks(turned)} == pytest.approx(before)
    assert {r.risk for r in risks(reviews.limit(0))} == {0.5}


def cards(spark, rows):
    return affinity.segment_metrics(spark.createDataFrame(
        rows, "seller_id string, order_count bigint, avg_order_value double, avg_installments double, "
              "avg_freight double, avg_review_score double"))


def test_segments_are_numbered_by_size(spark):
    sizes, rows = {"a": 12, "b": 8, "c": 5, "d": 2}, [("gap", 3, None, 1.0, 1.0, 1.0)]
    for i, (group, n) in enumerate(sizes.items()):
        rows += [(f"{group}{j}", 10 ** i, 50.0 * (i % 2) + j / 100, 2.0, 9.0 * (i // 2), 1.0 + i) for j in range(n)]
    found = affinity.seller_segments(cards(spark, rows), 4)
    assert {(r.seller_id[0], r.segment) for r in found.collect()} == {("a", 1), ("b", 2), ("c", 3), ("d", 4)}
    profiles = {r.segment: (r.sellers, r.order_count) for r in affinity.segment_profiles(found).collect()}
    assert profiles == {1: (12, 1), 2: (8, 10), 3: (5, 100), 4: (2, 1000)}


def test_segments_of_few_sellers(spark):
    two = [("x", 1, 1.0, 1.0, 1.0, 1.0), ("y", 9, 5.0, 1.0, 1.0, 4.0)]
    assert sorted(r.segment for r in affinity.seller_segments(cards(spark, two), 4).collect()) == [1, 2]
    assert affinity.seller_segments(cards(spark, two).limit(0), 4).count() == 0


def test_topic_shares_by_score(spark):
    theta = spark.createDataFrame([("d1", 1, 0.75), ("d1", 2, 0.25), ("d2", 1, 0.0), ("d2", 2, 1.0)],
                                  "doc_id string, topic int, weight double")
    lengths = spark.createDataFrame([("d1", 4), ("d2", 4)], "doc_id string, token_count bigint")
    scores = spark.createDataFrame([("d1", 5), ("d2", 1)], "doc_id string, review_score int")
    phi = spark.createDataFrame([(1, "late", 0.2), (1, "good", 0.8), (2, "late", 0.9), (2, "good", 0.1)],
                                "topic int, term string, weight double")
    found = {(r.review_score, r.topic): (r.doc_count, r.token_count, r.topic_share, round(r.lift, 6), r.terms)
             for r in topics.topics_by_score(theta, lengths, scores, phi).collect()}
    assert found == {
        (5, 1): (1, 4, 0.75, 2.0, ["good", "late"]), (5, 2): (1, 4, 0.25, 0.4, ["late", "good"]),
        (1, 1): (1, 4, 0.0, 0.0, ["good", "late"]), (1, 2): (1, 4, 1.0, 1.6, ["late", "good"])}
