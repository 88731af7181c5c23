"""Demand per seller and month, returning buyers, and how orders are paid.

A sale is an order line whose order is known; identical repeated lines count once.
Lines are first reduced per order, so a seller with a third of all lines is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _purchases(orders: DataFrame) -> DataFrame:
    """Buyer record and earliest purchase time of each order."""
    return orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_purchase_timestamp").alias("bought"))


def _month(time: str):
    return F.to_date(F.date_trunc("month", time))


def seller_demand_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue per seller and month, with zeros in months without sales.

    A seller's months run from its first sale to the last month in which anyone sold.
    """
    per_order = (items.distinct().groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("price"))
                 .join(_purchases(orders), "order_id"))
    sold = per_order.groupBy("seller_id", _month("bought").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("units").alias("units"), F.sum("price").alias("revenue"))
    last = sold.agg(F.max("month")).scalar()
    months = sold.groupBy("seller_id").agg(F.min("month").alias("first")).withColumn("last", last).select(
        "seller_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return months.join(sold, ["seller_id", "month"], "left").select(
        "seller_id", "month", F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def seller_repeat_buyers(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller: orders, buyers, those with a second order from it, and what came after the first."""
    people = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("buyer"))
    per_order = (items.distinct().groupBy("seller_id", "order_id").agg(F.sum("price").alias("price"))
                 .join(_purchases(orders), "order_id").join(people, "customer_id"))
    visits = Window.partitionBy("seller_id", "buyer").orderBy("bought", "order_id")
    seen = per_order.select("seller_id", "price", F.row_number().over(visits).alias("visit"), (
        F.unix_timestamp("bought") - F.unix_timestamp(F.lag("bought").over(visits))).alias("seconds"))
    buyers, repeat = F.count_if(F.col("visit") == 1), F.count_if(F.col("visit") == 2)
    return seen.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"), buyers.alias("buyer_count"), repeat.alias("repeat_buyers"),
        (repeat / buyers).alias("repeat_share"), F.sum("price").cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("visit") > 1, F.col("price"))), F.lit(0)).cast("decimal(22,2)")
        .alias("repeat_revenue"),
        (F.avg(F.when(F.col("visit") == 2, F.col("seconds"))) / 86400).alias("avg_days_to_return"))


def payment_mix_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month, payment type and instalment band: orders, payments, value and its share."""
    n = F.col("payment_installments")
    band = (F.when(n <= 1, "1").when(n <= 3, "2-3").when(n <= 6, "4-6").when(n <= 12, "7-12").otherwise("13+"))
    group = ["month", "payment_type", "installment_band"]
    per_order = payments.join(_purchases(orders), "order_id").groupBy(
        _month("bought").alias("month"), "payment_type", band.alias("installment_band"), "order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value"))
    mix = per_order.groupBy(*group).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("payments").alias("payment_count"),
        F.sum("value").cast("decimal(22,2)").alias("payment_value"))
    total = F.sum(F.col("payment_value").cast("double")).over(Window.partitionBy("month"))
    return mix.withColumn("value_share", F.try_divide(F.col("payment_value").cast("double"), total))
