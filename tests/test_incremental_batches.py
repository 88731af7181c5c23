"""The incrementally kept scorecard against a full rebuild when a later batch
re-sends an order whose lines now belong to another seller."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import fact, scorecard
from bazaarlens.plans.incremental import BATCH_TABLES, OrderStore, _by_batch, apply_batch, apply_batches
from bazaarlens.session import run_dir
from bazaarlens.sources.tables import load_tables


def _by_seller(df):
    return {r.seller_id: r.asDict() for r in df.fillna("<null>", ["seller_id"]).collect()}


def _same_scorecard(got, want):
    got, want = _by_seller(got), _by_seller(want)
    assert got.keys() == want.keys()
    for seller, row in want.items():
        for col, v in row.items():
            x = got[seller][col]
            if isinstance(v, float) and x is not None:
                assert math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9) or (
                    math.isnan(x) and math.isnan(v)), (seller, col, x, v)
            else:
                assert x == v, (seller, col, x, v)


@pytest.mark.parametrize("ids", [("2017-01", "2017-02"), ("2017-03", "2017-02")], ids=["in order", "late"])
def test_resent_order_moves_to_another_seller(spark, tiny_dir, ids):
    t = load_tables(spark, tiny_dir, None, register=False)
    items = t["order_items"]
    # The order and the seller it moves to are picked from the data: the order
    # of the smallest id among single-seller orders, and a seller that is not its own.
    one_seller = (items.groupBy("order_id").agg(F.count_distinct("seller_id").alias("s"),
                                                F.min("seller_id").alias("seller_id"))
                       .filter("s = 1").orderBy("order_id").first())
    moved, old_seller = one_seller.order_id, one_seller.seller_id
    new_seller = (t["sellers"].filter(F.col("seller_id") != old_seller)
                              .orderBy("seller_id").first().seller_id)

    first = {name: t[name] for name in BATCH_TABLES}
    second = {name: t[name].filter(F.col("order_id") == moved) for name in BATCH_TABLES}
    second["order_items"] = second["order_items"].withColumn("seller_id", F.lit(new_seller))

    store = OrderStore(spark, run_dir(spark, "resent-order-test"))
    fixed = (t["products"], t["customers"], t["sellers"])
    assert apply_batch(store, ids[0], first, *fixed, with_scorecard=True)
    assert apply_batch(store, ids[1], second, *fixed, with_scorecard=True)
    assert not apply_batch(store, ids[1], second, *fixed, with_scorecard=True)

    items_now = items.filter(F.col("order_id") != moved).unionByName(second["order_items"])
    want = scorecard.seller_scorecard(fact.enrich(fact.order_rows(
        t["shop_orders"], items_now, t["order_payments"], t["order_reviews"], *fixed)))
    _same_scorecard(store.current_scorecard(), want)


def test_side_tables_are_joined_once_for_all_batches(spark):
    buyers = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)], "customer_id string, n int")
    batches = {b: spark.createDataFrame([(k,) for k in keys], "customer_id string")
               for b, keys in {"2017-01": ["a", "a", None], "2017-02": ["a", "b"], "2017-03": ["x"]}.items()}
    found = _by_batch(buyers, "customer_id", batches, run_dir(spark, "side-tables-test"))
    assert {b: sorted(tuple(r) for r in df.collect()) for b, df in found.items()} == {
        "2017-01": [("a", 1), ("a", 1)], "2017-02": [("a", 1), ("a", 1), ("b", 2)], "2017-03": []}


def test_earlier_orders_are_read_again_only_if_they_come_again(spark, tiny_dir):
    class WatchedStore(OrderStore):
        def _all(self, path, batches):
            read.append((path, len(batches)))
            return super()._all(path, batches)

    read = []
    t = load_tables(spark, tiny_dir, None, register=False)
    part = F.pmod(F.xxhash64("order_id"), F.lit(3))
    batches = {str(i): {name: t[name].filter(part == i) for name in BATCH_TABLES} for i in range(3)}
    fixed = (t["products"], t["customers"], t["sellers"])
    store = WatchedStore(spark, run_dir(spark, "three-batches-test"))
    assert apply_batches(store, batches, batches.get, *fixed, with_scorecard=True) == 3
    assert read == []
    _same_scorecard(store.current_scorecard(), scorecard.seller_scorecard(fact.enrich(fact.order_rows(
        *(t[name] for name in BATCH_TABLES), *fixed))))

    # Two later batches: orders that lost their lines, then one of these as it was.
    again = t["shop_orders"].join(t["order_items"], "order_id", "left_semi").orderBy("order_id").limit(5).select("order_id").collect()
    ids = [r.order_id for r in again]
    batches["3"] = {name: t[name].filter(F.col("order_id").isin(ids)) for name in BATCH_TABLES}
    batches["3"]["order_items"] = t["order_items"].limit(0)
    batches["4"] = {name: t[name].filter(F.col("order_id") == ids[0]) for name in BATCH_TABLES}
    assert apply_batches(store, batches, batches.get, *fixed, with_scorecard=True) == 2
    lines = t["order_items"].filter(~F.col("order_id").isin(ids[1:]))
    _same_scorecard(store.current_scorecard(), scorecard.seller_scorecard(fact.enrich(fact.order_rows(
        t["shop_orders"], lines, t["order_payments"], t["order_reviews"], *fixed))))
