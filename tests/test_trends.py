"""Distance bands and repeat buyers on small hand-built tables, against plain Python."""

from __future__ import annotations

import decimal
import math

from pyspark.sql import types as T

from bazaarlens.operators import trends
from bazaarlens.schemas import TABLES


def haversine(a, b):
    (lat1, lng1), (lat2, lng2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def frame(spark, name, rows):
    schema = TABLES[name]
    def value(f, v):
        is_money = isinstance(f.dataType, T.DecimalType) and v is not None
        return decimal.Decimal(v) if is_money else v
    full = [tuple(value(f, r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_freight_by_distance_small(spark):
    # Made-up locations: prefix 1 averages two rows, prefix 3 has no coordinates.
    geo = frame(spark, "geolocation", [
        {"geolocation_zip_code_prefix": 1, "geolocation_lat": -23.0, "geolocation_lng": -46.0},
        {"geolocation_zip_code_prefix": 1, "geolocation_lat": -24.0, "geolocation_lng": -47.0},
        {"geolocation_zip_code_prefix": 2, "geolocation_lat": -22.9, "geolocation_lng": -43.2},
        {"geolocation_zip_code_prefix": 3, "geolocation_lat": None, "geolocation_lng": -40.0},
        {"geolocation_zip_code_prefix": 4, "geolocation_lat": -3.7, "geolocation_lng": -38.5},
    ])
    sellers = frame(spark, "sellers", [
        {"seller_id": "s1", "seller_zip_code_prefix": 1},
        {"seller_id": "s1", "seller_zip_code_prefix": 9},   # repeated key: prefix 1 wins
        {"seller_id": "s3", "seller_zip_code_prefix": 3},
    ])
    customers = frame(spark, "customers", [
        {"customer_id": "c1", "customer_zip_code_prefix": 1},
        {"customer_id": "c2", "customer_zip_code_prefix": 2},
        {"customer_id": "c4", "customer_zip_code_prefix": 4},
    ])
    orders = frame(spark, "shop_orders", [
        {"order_id": "o1", "customer_id": "c1"},
        {"order_id": "o2", "customer_id": "c2"},
        {"order_id": "o4", "customer_id": "c4"},
        {"order_id": "o5", "customer_id": "c2"},
    ])
    items = frame(spark, "order_items", [
        {"order_id": "o1", "seller_id": "s1", "price": 10, "freight_value": 1},
        {"order_id": "o2", "seller_id": "s1", "price": 20, "freight_value": 4},
        {"order_id": "o4", "seller_id": "s1", "price": 30, "freight_value": 9},
        {"order_id": "o4", "seller_id": "s1", "price": 30, "freight_value": 9},
        {"order_id": "o5", "seller_id": "s3", "price": 5, "freight_value": 2},    # no centroid
        {"order_id": "o9", "seller_id": "s1", "price": 7, "freight_value": 1},    # no order
        {"order_id": "o2", "seller_id": "zz", "price": 8, "freight_value": None},  # no seller
    ])
    centre = {1: (-23.5, -46.5), 2: (-22.9, -43.2), 4: (-3.7, -38.5)}
    lines = [(centre[1], centre[1], 10, 1), (centre[1], centre[2], 20, 4),
             (centre[1], centre[4], 30, 9), (centre[1], centre[4], 30, 9)]
    want = {}
    for a, b, price, freight in lines:
        km = haversine(a, b)
        band = 1 + sum(km >= e for e in trends.DISTANCE_EDGES_KM)
        want.setdefault(band, []).append((km, price, freight))
    want[None] = [(None, 5, 2), (None, 7, 1), (None, 8, None)]

    got = {r.band: r for r in trends.freight_by_distance(
        orders, items, sellers, customers, geo).collect()}
    assert set(got) == set(want)
    for band, rows in want.items():
        r = got[band]
        assert r.line_count == len(rows)
        assert float(r.price_total) == sum(p for _, p, _ in rows)
        freights = [f for _, _, f in rows if f is not None]
        assert float(r.freight_total) == sum(freights)
        assert math.isclose(r.mean_freight, sum(freights) / len(freights))
        if band is None:
            assert r.mean_distance_km is None and r.from_km is None
        else:
            assert math.isclose(r.mean_distance_km, sum(k for k, _, _ in rows) / len(rows))
            assert r.from_km == (0.0, *trends.DISTANCE_EDGES_KM)[band - 1]


def test_repeat_buyers_small(spark):
    # Made-up buyers: u1 orders twice (once repeated), u2 once, u3 in two states.
    customers = frame(spark, "customers", [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "SP"},
        {"customer_id": "c2", "customer_unique_id": "u1", "customer_state": "SP"},
        {"customer_id": "c3", "customer_unique_id": "u2", "customer_state": "SP"},
        {"customer_id": "c4", "customer_unique_id": "u3", "customer_state": "RJ"},
        {"customer_id": "c5", "customer_unique_id": "u3", "customer_state": None},
        {"customer_id": "c6", "customer_unique_id": None, "customer_state": "RJ"},
    ])
    orders = frame(spark, "shop_orders", [
        {"order_id": "o1", "customer_id": "c1"}, {"order_id": "o1", "customer_id": "c1"},
        {"order_id": "o2", "customer_id": "c2"}, {"order_id": "o3", "customer_id": "c3"},
        {"order_id": "o4", "customer_id": "c4"}, {"order_id": "o5", "customer_id": "c5"},
        {"order_id": "o6", "customer_id": "c6"}, {"order_id": None, "customer_id": "c3"},
    ])
    got = {r.customer_state: (r.buyer_count, r.repeat_buyer_count, r.order_count)
           for r in trends.repeat_buyers(orders, customers).collect()}
    assert got == {"SP": (2, 1, 3), "RJ": (1, 0, 1), None: (1, 0, 1)}


def test_sql_select_over_named_frames(spark):
    from bazaarlens.sources.tables import sql_select
    # Made-up orders and lines, with a line of an unknown order.
    orders = frame(spark, "shop_orders", [{"order_id": "o1"}, {"order_id": "o2"}])
    items = frame(spark, "order_items", [
        {"order_id": "o1", "price": 3}, {"order_id": "o1", "price": 4},
        {"order_id": "o9", "price": 5}])
    got = sql_select(spark, "SELECT o.order_id, count(i.order_id) AS n, sum(i.price) AS total "
                            "FROM {o} o LEFT JOIN {i} i ON i.order_id = o.order_id GROUP BY o.order_id",
                     o=orders, i=items)
    assert {(r.order_id, r.n, None if r.total is None else float(r.total))
            for r in got.collect()} == {("o1", 2, 7.0), ("o2", 0, None)}


def test_review_score_by_delay_small(spark):
    import datetime as dt
    day = dt.datetime(2018, 3, 10, 12, 0, 0)

    def order(oid, late_days, hour=0):
        delivered = None if late_days is None else day + dt.timedelta(days=late_days, hours=hour)
        return {"order_id": oid, "order_estimated_delivery_date": day,
                "order_delivered_customer_date": delivered}
    # Made-up orders: one per band, a delivery late by hours on the same day,
    # one crossing midnight, and one never delivered.
    orders = frame(spark, "shop_orders", [
        order("o1", -9), order("o2", -1), order("o3", 0, 5), order("o4", 0, 13),
        order("o5", 30), order("o6", 31), order("o7", None)])
    # Made-up reviews: a repeated row, one review covering two orders, two
    # reviews of one order, and a review of an absent order.
    reviews = frame(spark, "order_reviews", [
        {"review_id": "r1", "order_id": "o1", "review_score": 5},
        {"review_id": "r1", "order_id": "o1", "review_score": 5},
        {"review_id": "r2", "order_id": "o2", "review_score": 1},
        {"review_id": "r2", "order_id": "o3", "review_score": 1},
        {"review_id": "r3", "order_id": "o4", "review_score": 4},
        {"review_id": "r4", "order_id": "o5", "review_score": 2},
        {"review_id": "r5", "order_id": "o5", "review_score": 3},
        {"review_id": "r6", "order_id": "o6", "review_score": 1},
        {"review_id": "r7", "order_id": "o7", "review_score": 2},
        {"review_id": "r8", "order_id": "o9", "review_score": 5},
    ])
    got = {r.band_no: (r.delay_band, r.order_count, r.review_count, r.mean_score,
                       r.dissatisfied_share)
           for r in trends.review_score_by_delay(orders, reviews).collect()}
    assert got == {
        0: ("not delivered", 1, 1, 2.0, 1.0),
        1: ("early by 8 days or more", 1, 1, 5.0, 0.0),
        2: ("early by 1 to 7 days", 1, 1, 1.0, 1.0),
        3: ("on the estimated day", 1, 1, 1.0, 1.0),
        4: ("late by 1 to 7 days", 1, 1, 4.0, 0.0),
        5: ("late by 8 to 30 days", 1, 2, 2.5, 0.5),
        6: ("late by more than 30 days", 1, 1, 1.0, 1.0),
    }
