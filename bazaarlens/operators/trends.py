"""Delivery by route, revenue by category over time, freight by distance, repeat buyers,
review scores by delivery delay.

Both read the raw tables rather than the wide table, whose payment and review
rows would repeat each order line. Each is two aggregations: rows are first
reduced per ``(group, order_id)``, a shuffle keyed by the order as well as the
group, so a state or category that holds a third of all lines still spreads
over many tasks; the per-group totals that follow are map-side combined and
leave one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.columns import hours_between, ratio


def _one_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per non-null ``key`` with the smallest ``value``, so repeated keys add no rows."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def route_delays(orders: DataFrame, items: DataFrame, sellers: DataFrame,
                 customers: DataFrame) -> DataFrame:
    """Orders, lateness and delivery time per ``(seller_state, customer_state)`` route.

    An order is on a route when one of its lines comes from a seller in the
    first state and the order's buyer lives in the second; an order with
    sellers in two states is on two routes. Unknown sellers or buyers give a
    null state, kept as its own group. Per route and order, the order is late
    when a copy of it was delivered after its estimate, known when a copy has
    both dates, and its delivery hours are the mean over its copies.
    """
    lines = (items.select("order_id", "seller_id")
             .join(orders.select("order_id", "customer_id", "order_purchase_timestamp",
                                 "order_delivered_customer_date",
                                 "order_estimated_delivery_date"), "order_id")
             .join(_one_per_key(sellers, "seller_id", "seller_state"), "seller_id", "left")
             .join(_one_per_key(customers, "customer_id", "customer_state"), "customer_id",
                   "left"))
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    per_order = lines.groupBy("seller_state", "customer_state", "order_id").agg(
        F.max((delivered > estimated).cast("int")).alias("late"),
        F.max((delivered.isNotNull() & estimated.isNotNull()).cast("int")).alias("known"),
        F.avg(hours_between("order_purchase_timestamp", delivered)).alias("hours"))
    routes = per_order.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("hours").alias("delivered_count"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late_count"),
        F.sum("known").alias("_known"),
        F.avg("hours").alias("mean_delivery_hours"))
    return routes.select(
        "seller_state", "customer_state",
        (F.col("seller_state") != F.col("customer_state")).alias("cross_state"),
        "order_count", "delivered_count", "late_count",
        ratio(F.col("late_count"), F.col("_known")).alias("late_share"),
        "mean_delivery_hours")


def category_revenue_trend(orders: DataFrame, items: DataFrame, products: DataFrame,
                           category_names: DataFrame) -> DataFrame:
    """Item revenue, freight, lines and orders per purchase month and product category.

    The month is the calendar month (``yyyy-MM``) of the order's earliest
    purchase time; lines of orders missing from ``orders`` are left out. A
    product's category, and a category's English name, is the smallest one
    given for it, so repeated keys add no lines. Lines of unknown products or
    products without a category fall in the null category. ``avg_item_price``
    is the mean over lines with a price; ``revenue_share`` is the category's
    part of its month's item revenue.
    """
    bought = _one_per_key(orders, "order_id", "order_purchase_timestamp")
    lines = (items.select("order_id", "product_id", "price", "freight_value")
             .join(bought, "order_id")
             .join(_one_per_key(products, "product_id", "product_category_name"), "product_id",
                   "left")
             .join(_one_per_key(category_names, "product_category_name",
                                "product_category_name_english"),
                   "product_category_name", "left")
             .withColumn("month", F.date_format("order_purchase_timestamp", "yyyy-MM")))
    group = ["month", "product_category_name", "product_category_name_english"]
    per_order = lines.groupBy(*group, "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("price").alias("priced"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"))
    totals = per_order.groupBy(*group).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("lines").alias("line_count"),
        F.sum("priced").alias("_priced"),
        F.sum("revenue").alias("item_revenue"),
        F.sum("freight").alias("freight_value"))
    month_total = F.sum("item_revenue").over(Window.partitionBy("month"))
    return totals.select(
        *group, "order_count", "line_count", "item_revenue", "freight_value",
        ratio(F.col("item_revenue"), F.col("_priced")).alias("avg_item_price"),
        ratio(F.col("item_revenue"), month_total)
        .alias("revenue_share"))


# Upper edges, in kilometres, of the distance bands of freight_by_distance; the
# last band is open.
DISTANCE_EDGES_KM = (100.0, 500.0, 1000.0, 2000.0)
EARTH_RADIUS_KM = 6371.0


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip-code prefix, over rows with both coordinates."""
    known = geolocation.filter(F.col("geolocation_zip_code_prefix").isNotNull()
                               & F.col("geolocation_lat").isNotNull()
                               & F.col("geolocation_lng").isNotNull())
    return known.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # Rounding can push a just above 1; least() would also turn a null into 1.
    capped = F.when(a > F.lit(1.0), F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(capped))


def distance_band(km, edges=DISTANCE_EDGES_KM):
    """Band number from 1 for a distance; null for a null distance."""
    band = F.lit(len(edges) + 1)
    for i, edge in reversed(list(enumerate(edges, start=1))):
        band = F.when(km < F.lit(edge), F.lit(i)).otherwise(band)
    return F.when(km.isNotNull(), band)


def freight_by_distance(orders: DataFrame, items: DataFrame, sellers: DataFrame,
                        customers: DataFrame, geolocation: DataFrame,
                        edges=DISTANCE_EDGES_KM) -> DataFrame:
    """Freight and price of order lines per band of seller-to-buyer distance.

    The distance of a line runs between the centroids of its seller's and its
    buyer's zip-code prefixes. A seller's or buyer's prefix, and an order's
    buyer, is the smallest one given for it, so repeated keys add no lines.
    Lines whose order, seller, buyer or prefix centroid is unknown fall in the
    null band. The centroid table has one row per prefix; the joins to it are
    left to Spark, which broadcasts it when its measured size is small.
    """
    centroids = zip_centroids(geolocation)
    seller_at = (_one_per_key(sellers, "seller_id", "seller_zip_code_prefix")
                 .join(centroids.withColumnRenamed("zip", "seller_zip_code_prefix"),
                       "seller_zip_code_prefix")
                 .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    buyer_at = (_one_per_key(customers, "customer_id", "customer_zip_code_prefix")
                .join(centroids.withColumnRenamed("zip", "customer_zip_code_prefix"),
                      "customer_zip_code_prefix")
                .select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")))
    lines = (items.select("order_id", "seller_id", "price", "freight_value")
             .join(_one_per_key(orders, "order_id", "customer_id"), "order_id", "left")
             .join(seller_at, "seller_id", "left")
             .join(buyer_at, "customer_id", "left")
             .withColumn("km", haversine_km("s_lat", "s_lng", "c_lat", "c_lng")))
    bands = lines.groupBy(distance_band(F.col("km"), edges).alias("band")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("km").alias("mean_distance_km"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
        F.avg(F.col("freight_value").cast("double")).alias("mean_freight"))
    lower = F.element_at(F.array(*[F.lit(x) for x in (0.0, *edges)]), F.col("band"))
    upper = F.when(F.col("band") <= F.lit(len(edges)),
                   F.element_at(F.array(*[F.lit(x) for x in edges]), F.col("band")))
    return bands.select(
        F.col("band").cast("int").alias("band"),
        F.when(F.col("band").isNotNull(), lower).alias("from_km"), upper.alias("to_km"),
        "line_count", "mean_distance_km", "price_total", "freight_total", "mean_freight",
        ratio(F.col("freight_total"), F.col("price_total")).alias("freight_to_price"))


def repeat_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers and repeat buyers per buyer state.

    A buyer is a ``customer_unique_id``; each order counts for the buyer and
    state of its ``customer_id`` (every customer row of that id, so a buyer
    recorded in two states counts in both). A repeat buyer has two or more
    distinct orders in the state. Orders of unknown customers are left out.
    """
    per_buyer = (orders.select("order_id", "customer_id").filter(F.col("order_id").isNotNull())
                 .join(customers.select("customer_id", "customer_unique_id", "customer_state")
                       .filter(F.col("customer_unique_id").isNotNull()), "customer_id")
                 .groupBy("customer_state", "customer_unique_id")
                 .agg(F.count_distinct("order_id").alias("orders")))
    states = per_buyer.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("buyer_count"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_buyer_count"),
        F.sum("orders").alias("order_count"))
    return states.select(
        "customer_state", "buyer_count", "repeat_buyer_count", "order_count",
        ratio(F.col("repeat_buyer_count"), F.col("buyer_count")).alias("repeat_rate"),
        ratio(F.col("order_count"), F.col("buyer_count")).alias("orders_per_buyer"))


# Delivery-delay bands in whole calendar days of delivery after the estimated
# date (negative: early), as (band_no, label, lowest delay, highest delay).
DELAY_BANDS = (
    (1, "early by 8 days or more", None, -8),
    (2, "early by 1 to 7 days", -7, -1),
    (3, "on the estimated day", 0, 0),
    (4, "late by 1 to 7 days", 1, 7),
    (5, "late by 8 to 30 days", 8, 30),
    (6, "late by more than 30 days", 31, None),
)
UNDELIVERED_BAND = (0, "not delivered")


def delay_band(delivered: str, estimated: str) -> tuple:
    """``(band_no, delay_band)`` columns of an order's delivery delay in calendar days."""
    days = F.datediff(F.to_date(delivered), F.to_date(estimated))
    no = F.when(days.isNull(), F.lit(UNDELIVERED_BAND[0]))
    label = F.when(days.isNull(), F.lit(UNDELIVERED_BAND[1]))
    for band, name, low, high in DELAY_BANDS:
        inside = F.lit(True)
        if low is not None:
            inside = inside & (days >= low)
        if high is not None:
            inside = inside & (days <= high)
        no, label = no.when(inside, F.lit(band)), label.when(inside, F.lit(name))
    return no.alias("band_no"), label.alias("delay_band")


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews, mean score and dissatisfied share per band of delivery delay.

    Each review counts once per order it covers (repeated rows of the same
    order and review are one review). Reviews of orders missing from the
    orders table have no delay and are left out; orders never delivered form
    their own band. A review is dissatisfied at a score of 2 or less.
    """
    # Partitioned by order alone, the de-duplication and the join share one
    # shuffle of the reviews; repeated rows are too rare for a map-side combine.
    per_review = (reviews.filter(F.col("order_id").isNotNull() & F.col("review_id").isNotNull())
                  .repartition("order_id")
                  .groupBy("order_id", "review_id")
                  .agg(F.min("review_score").alias("review_score")))
    band_no, band = delay_band("order_delivered_customer_date", "order_estimated_delivery_date")
    banded = (orders.select("order_id", band_no, band)
                    .join(per_review, "order_id"))
    per_band = banded.groupBy("band_no", "delay_band").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("review_count"),
        F.avg("review_score").alias("mean_score"),
        F.count(F.when(F.col("review_score") <= 2, True)).alias("dissatisfied_count"))
    return per_band.select(
        F.col("band_no").cast("int"), "delay_band", "order_count", "review_count",
        "mean_score", ratio(F.col("dissatisfied_count"), F.col("review_count"))
        .alias("dissatisfied_share"))
