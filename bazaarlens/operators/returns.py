"""When buyers come back, and what they purchase then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``(buyer, order_id, at)`` for every order of a known person."""
    return orders.join(customers.select("customer_id", F.col("customer_unique_id").alias("buyer")), "customer_id").select(
        "buyer", "order_id", F.col("order_purchase_timestamp").alias("at"))


def return_waits(placed: DataFrame, latest, reviews: DataFrame) -> DataFrame:
    """Per buyer, ``first_score``, ``wait`` in whole days until the second order, and whether it ``returned``.

    Buyers with one order have waited until ``latest``. The first two orders come from two
    aggregates, so a buyer with very many orders is no burden to one task.
    """
    place = F.struct("at", "order_id")
    first = placed.groupBy("buyer").agg(F.min(place).alias("first"))
    second = placed.join(first, "buyer").where(place > F.col("first")).groupBy("buyer").agg(F.min("at").alias("second"))
    scores = reviews.groupBy("order_id").agg(F.min("review_score").alias("first_score"))
    until = F.coalesce("second", F.lit(latest))
    return first.join(second, "buyer", "left").withColumn("order_id", F.col("first.order_id")).join(scores, "order_id", "left").select(
        "buyer", "first_score", F.floor(F.timestamp_diff("SECOND", F.col("first.at"), until) / 86400).cast("int").alias("wait"),
        F.col("second").isNotNull().alias("returned"))


def return_curve(waits: DataFrame) -> DataFrame:
    """The share of buyers that have returned by each day, by the score of their first order.

    A product-limit estimate: buyers who have not returned yet count as long as they have
    been seen, and not as lost. Once counted per day, the rows depend on the days alone.
    """
    days = waits.groupBy("first_score", "wait").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("returned"))
    every = days.groupBy("first_score").agg(F.sum("n").alias("buyers"), F.max("wait").alias("last")).select(
        F.col("first_score").alias("score"), "buyers", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("day"))
    upto = Window.partitionBy("first_score").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, returned = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "returned"))
    counted = every.join(days, F.col("score").eqNullSafe(F.col("first_score")) & (F.col("day") == F.col("wait")), "left").select(
        F.col("score").alias("first_score"), "day", "buyers", n, returned).withColumn(
        "at_risk", F.col("buyers") - F.sum("n").over(upto) + F.col("n")).withColumn(
        "stay", 1 - F.col("returned") / F.col("at_risk"))
    # A day on which all return leaves nobody, whatever comes after.
    staying = F.when(F.min("stay").over(upto) <= 0, 0.0).otherwise(F.exp(F.sum(F.ln("stay")).over(upto)))
    return counted.select("first_score", "day", "at_risk", "returned", (1 - staying).alias("returned_share"))


def purchase_steps(placed: DataFrame) -> DataFrame:
    """Each order with the same buyer's next one: ``(buyer, order_id, next_order_id, days)``."""
    later = Window.partitionBy("buyer").orderBy("at", "order_id")
    return placed.select("buyer", "order_id", F.lead("order_id").over(later).alias("next_order_id"),
                         (F.timestamp_diff("SECOND", F.col("at"), F.lead("at").over(later)) / 86400).alias("days")).where(
        "next_order_id is not null")


def next_categories(steps: DataFrame, categories: DataFrame) -> DataFrame:
    """What follows each category in a buyer's next order, how soon, and how far above chance.

    ``categories`` has each order's distinct categories, null being one of its own. Both
    tables are read several times and should be stored.
    """
    earlier = steps.join(categories, "order_id")
    later = categories.select(F.col("order_id").alias("next_order_id"), F.col("category").alias("next_category"))
    pairs = earlier.join(later, "next_order_id").groupBy("category", "next_category").agg(
        F.count(F.lit(1)).alias("step_count"), F.count_distinct("buyer").alias("buyer_count"), F.avg("days").alias("avg_days"))
    before = earlier.groupBy(F.col("category").alias("c")).agg(F.count(F.lit(1)).alias("steps_before"))
    after = steps.join(later, "next_order_id").groupBy(F.col("next_category").alias("next_c")).agg(F.count(F.lit(1)).alias("steps_after"))
    share = F.col("step_count") / F.col("steps_before")
    return pairs.join(before, F.col("category").eqNullSafe(F.col("c"))).join(
        after, F.col("next_category").eqNullSafe(F.col("next_c"))).select(
        "category", "next_category", "step_count", "buyer_count", "avg_days", share.alias("next_share"),
        (share * steps.count() / F.col("steps_after")).alias("lift"))
