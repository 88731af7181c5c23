"""What is likely to come: each seller's next month, and which orders will disappoint."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months that a forecast may look back over, and past months on which the ways are compared.
WINDOWS, TRIALS = (1, 2, 3, 6, 12), (1, 2, 3)
#: What is known of an order when its risk is estimated.
ORDER_FACTS = ("late", "undelivered", "days_late", "lines", "price", "freight_share", "instalments")


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


WAYS = {"mean": _mean, "median": _median}


def _recent(series: str, months: Column | int, skipped: Column | int = 0) -> Column:
    """The last ``months`` months of a series, or all it has, before the ``skipped`` latest ones."""
    skipped = F.lit(skipped) if isinstance(skipped, int) else skipped
    months = F.lit(months) if isinstance(months, int) else months
    return F.slice(series, skipped + 1, F.least(months, F.size(series) - skipped))


def seller_history(orders: DataFrame, items: DataFrame, month: dt.date) -> DataFrame:
    """Each seller's ``revenue`` and ``units`` in the months before ``month``, and those in it.

    The latest month comes first, and months without a sale count zero. Sellers without an
    earlier sale are left out. The real figures are null when no order was bought in the
    month or later.
    """
    back = F.months_between(F.lit(month), F.date_trunc("month", "order_purchase_timestamp")).cast("int")
    sales = (items.distinct().groupBy("seller_id", "order_id")
             .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
             .join(orders.select("order_id", back.alias("back")), "order_id"))
    span = max(WINDOWS) + max(TRIALS)

    def total(value: str, months_back: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("back") == months_back, F.col(value))), F.lit(0))

    def history(value: str) -> Column:
        months = F.array(*(total(value, i).cast("double") for i in range(1, span + 1)))
        return F.slice(months, 1, F.least(F.max("back"), F.lit(span))).alias(value)

    ended = orders.agg(F.coalesce(F.max("order_purchase_timestamp") < F.lit(month), F.lit(True))).scalar()
    return sales.groupBy("seller_id").agg(
        F.max("back").alias("age"), total("revenue", 0).cast("decimal(22,2)").alias("actual_revenue"),
        total("units", 0).alias("actual_units"), history("revenue"), history("units")).where("age > 0").select(
        "seller_id", "revenue", "units",
        *(F.when(~ended, F.col(c)).alias(c) for c in ("actual_revenue", "actual_units")))


def demand_forecast(history: DataFrame, month: dt.date) -> DataFrame:
    """Revenue and units of each seller in ``month``, forecast from earlier sales, beside the real ones.

    A forecast is the mean or the median of a seller's last months. Which of the two, and
    over how many months, is what would have had the smallest absolute error over all
    sellers in the three months before. ``history`` is what ``seller_history`` returns.
    """
    past = history.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("name"), F.col(name).alias("series")) for name in ("revenue", "units")))))
    trials = (past.withColumn("months", F.explode(F.array(*map(F.lit, WINDOWS))))
              .withColumn("trial", F.explode(F.array(*map(F.lit, TRIALS)))).where("size(series) > trial")
              .select("name", "months", F.get("series", F.col("trial") - 1).alias("sold"),
                      _recent("series", F.col("months"), F.col("trial")).alias("recent")))
    errors = trials.groupBy("name", "months").agg(*(
        F.sum(F.abs(way("recent") - F.col("sold"))).alias(kind) for kind, way in WAYS.items())).collect()

    def forecast(name: str) -> Column:
        tried = [(row[kind], row["months"], kind) for row in errors if row["name"] == name for kind in WAYS]
        _, months, kind = min(tried, default=(0.0, 1, "mean"))
        return WAYS[kind](_recent(name, months)).alias(f"{name}_forecast")

    return history.select("seller_id", F.lit(month).alias("month"), forecast("revenue"), forecast("units"),
                          "actual_revenue", "actual_units")


def order_facts(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """``ORDER_FACTS`` of every order; what is missing counts zero."""
    lines = items.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast("double").alias("price"),
        F.sum("freight_value").cast("double").alias("freight"))
    paid = payments.groupBy("order_id").agg(F.max("payment_installments").alias("instalments"))
    days = F.datediff("order_delivered_customer_date", "order_estimated_delivery_date")
    facts = orders.join(lines, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "order_purchase_timestamp", (days > 0).cast("double").alias("late"),
        F.isnull("order_delivered_customer_date").cast("double").alias("undelivered"),
        F.greatest(F.lit(-30), F.least(F.lit(30), days)).cast("double").alias("days_late"),
        F.col("lines").cast("double").alias("lines"), F.log1p("price").alias("price"),
        F.try_divide("freight", F.col("price") + F.col("freight")).alias("freight_share"),
        F.col("instalments").cast("double").alias("instalments"))
    return facts.fillna(0.0, list(ORDER_FACTS))


def order_dissatisfaction_risk(orders: DataFrame, items: DataFrame, payments: DataFrame,
                               reviews: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How likely each order bought after ``as_of`` is to get a score of 2 or less.

    A logistic regression on ``ORDER_FACTS`` learns from the orders bought, and the reviews
    answered, up to then. Without both kinds of reviewed order to learn from, all orders get
    the share of dissatisfied ones, as if one more of each kind had been seen.
    """
    def dissatisfied(found: DataFrame) -> DataFrame:
        return found.groupBy("order_id").agg(F.max((F.col("review_score") <= 2).cast("int")).alias("dissatisfied"))

    facts = VectorAssembler(inputCols=list(ORDER_FACTS), outputCol="facts").transform(
        order_facts(orders, items, payments))
    seen = facts.where(F.col("order_purchase_timestamp") <= F.lit(as_of)).join(
        dissatisfied(reviews.where(F.col("review_answer_timestamp") <= F.lit(as_of))), "order_id").select(
        "facts", F.col("dissatisfied").cast("double").alias("label")).persist()
    try:
        n, bad = seen.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        model = LogisticRegression(featuresCol="facts", regParam=1e-4).fit(seen) if 0 < bad < n else None
    finally:
        seen.unpersist()
    later = facts.where(F.col("order_purchase_timestamp") > F.lit(as_of))
    if model:
        scored = model.transform(later).withColumn("risk", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        scored = later.withColumn("risk", F.lit((bad + 1) / (n + 2)))
    return scored.join(dissatisfied(reviews), "order_id", "left").select("order_id", "risk", "dissatisfied")
