"""Jobs that look ahead or group: demand forecasts, review risk, seller segments, product pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import affinity, outlook, returns, stock
from bazaarlens.plans import marketplace
from bazaarlens.session import run_dir, stage
from bazaarlens.sources.tables import load_tables


def seller_demand_forecast(spark: SparkSession, tables_dir: str,
                           month: dt.date = dt.date(2018, 8, 1)) -> DataFrame:
    """Each seller's revenue and units in a month as forecast from earlier sales, and as they were."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items"), register=False)
    history = outlook.seller_history(t["shop_orders"], t["order_items"], month)
    return outlook.demand_forecast(stage(history, f"{run_dir(spark, 'seller_demand_forecast')}/history"), month)


def order_dissatisfaction_risk(spark: SparkSession, tables_dir: str,
                               as_of: dt.datetime = dt.datetime(2017, 8, 29, 15, 0, 37)) -> DataFrame:
    """How likely each later order is to draw a negative review, and whether it did."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items", "order_payments", "order_reviews"),
                    register=False)
    return outlook.order_dissatisfaction_risk(t["shop_orders"], t["order_items"], t["order_payments"],
                                              t["order_reviews"], as_of)


def seller_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Sellers in a few typical groups; ``segment_profiles``, stored beside them, describes each group."""
    folder = run_dir(spark, "seller_segments")
    sellers = stage(affinity.segment_metrics(marketplace.seller_scorecard(spark, tables_dir)), f"{folder}/sellers")
    segments = stage(affinity.seller_segments(sellers, k), f"{folder}/seller_segments")
    stage(affinity.segment_profiles(segments), f"{folder}/segment_profiles")
    return segments


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that the same buyers purchase."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items", "customers"), register=False)
    bought = affinity.buyer_products(t["shop_orders"], t["order_items"], t["customers"])
    return affinity.bought_together(stage(bought, f"{run_dir(spark, 'products_bought_together')}/bought"))


def product_stock_forecast(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2018, 8, 1),
                           service: float = 0.9) -> DataFrame:
    """Each seller's units of each product in a month: expected, to have in stock, and as sold."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items"), register=False)
    history = stock.product_history(t["shop_orders"], t["order_items"], month)
    return stock.stock_forecast(stage(history, f"{run_dir(spark, 'product_stock_forecast')}/history"), month, service)


def buyer_return_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers have come back by each day after their first order, by how they rated it."""
    t = load_tables(spark, tables_dir, ("shop_orders", "customers", "order_reviews"), register=False)
    latest = t["shop_orders"].agg(F.max("order_purchase_timestamp")).first()[0]
    return returns.return_curve(returns.return_waits(
        returns.buyer_orders(t["shop_orders"], t["customers"]), latest, t["order_reviews"]))


def next_purchase_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buyers of a product category purchase in their next order, and how soon."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items", "customers", "products"), register=False)
    folder = run_dir(spark, "next_purchase_categories")
    categories = stage(t["order_items"].select("order_id", "product_id").distinct().join(
        t["products"].select("product_id", F.col("product_category_name").alias("category")), "product_id", "left").select(
        "order_id", "category").distinct(), f"{folder}/categories")
    placed = returns.buyer_orders(t["shop_orders"], t["customers"]).join(categories.select("order_id"), "order_id", "left_semi")
    return returns.next_categories(stage(returns.purchase_steps(placed), f"{folder}/steps"), categories)
