"""Seller scorecards.

Written naively, each metric is its own grouped table and a dozen of them are
joined on ``seller_id``. Spark cannot fuse such joined aggregates, so each
would be a full scan and shuffle of the wide table. Here the enriched
wide rows are reduced once, map-side combined, to a *grain* of
``(seller, order, product, payment type, category)`` holding additive partial
sums, null counts and the first-seen ordering key. Every metric is then a
cheap aggregate of that grain:

* row-level means and sums re-aggregate the partial sums; "strict" metrics are
  null when the count of non-null inputs falls short of the row count;
* per-order figures (payment-sequence and instalment maxima, order value) come
  from grouping the grain by ``(seller, order)``, and add up over a seller's orders;
* the preferred payment type and category are group modes: count per
  ``(seller, value)`` plus the earliest ordering key, then one ``min`` over a
  struct of (-count, first key, value). No Python, no window over a seller, so
  one seller holding a third of all rows is spread over many tasks.

Null keys are groups of their own: the null seller (orders without lines,
unsold products, idle buyers, payments and reviews of absent orders) gets a
scorecard row like any other seller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.columns import comment_length, seconds_between

GRAIN = ("seller_id", "order_id", "product_id", "payment_type", "product_category_name")

SCORECARD_COLUMNS = [
    "seller_id", "order_count", "sales_volume", "avg_order_value", "avg_installments",
    "max_installments", "avg_payment_seq", "max_payment_seq", "avg_freight",
    "avg_dispatch_hours", "top_payment_type", "top_category", "cross_state_count",
    "late_count", "dissatisfied_count", "freight_to_payment", "avg_review_score",
    "avg_comment_length", "nonempty_comment_count", "avg_review_response_hours",
    "avg_delivery_hours", "dispatch_share",
]

BASIC_SCORECARD_COLUMNS = [
    "seller_id", "line_count", "distinct_products", "avg_freight", "top_payment_type",
    "top_category", "cross_state_count", "late_count", "dissatisfied_count",
]


def _sum_count(name: str, x: Column) -> list[Column]:
    return [F.sum(x).alias(f"{name}_sum"), F.count(x).alias(f"{name}_n")]


def row_place() -> Column:
    """A wide row's place in its order: by line, then by payment, nulls first.

    Both numbers share one ``bigint``, as Spark can only sort, not hash, to find the
    least struct or string of a group.
    """
    line, payment = (F.coalesce(F.col(c).cast("bigint") + 1, F.lit(0)) for c in ("order_item_id", "payment_sequential"))
    return F.shiftleft(line, 32) + payment


def seller_grain(enriched: DataFrame, key: str = "seller_id") -> DataFrame:
    """Partial aggregates of enriched wide rows at the scorecard grain."""
    grain = [key, *GRAIN[1:]]
    purchase = "order_purchase_timestamp"
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        *_sum_count("price", F.col("price")),
        *_sum_count("freight", F.col("freight_value")),
        *_sum_count("payment", F.col("payment_value")),
        F.max("payment_sequential").alias("payment_seq_max"),
        F.max("payment_installments").alias("installments_max"),
        *_sum_count("dispatch_s", seconds_between(purchase, "order_delivered_carrier_date")),
        *_sum_count("delivery_s", seconds_between(purchase, "order_delivered_customer_date")),
        *_sum_count("response_s", seconds_between("review_creation_date",
                                                  "review_answer_timestamp")),
        *_sum_count("cross", F.col("cross_state")),
        *_sum_count("late", F.col("is_late")),
        F.sum("is_dissatisfied").alias("dissatisfied_sum"),
        *_sum_count("score", F.col("review_score")),
        F.sum(comment_length("review_comment_message")).alias("comment_len_sum"),
        F.count("review_comment_message").alias("comment_n"),
        F.sum((F.char_length("review_comment_message") > 0).cast("int")).alias("comment_nonempty"),
        F.min(row_place()).alias("first_seen"),
        F.count("product_id").alias("product_n"),
    ]
    return enriched.groupBy(*grain).agg(*aggs)


def _strict_total(name: str) -> Column:
    """Sum of partial sums, or null if any input row was null."""
    return F.when(F.sum(f"{name}_n") == F.sum("rows"), F.sum(f"{name}_sum"))


def _strict_mean_hours(name: str) -> Column:
    return F.when(F.sum(f"{name}_n") == F.sum("rows"),
                  F.try_divide(F.sum(f"{name}_sum").cast("double"),
                               F.sum(f"{name}_n").cast("double")) / F.lit(3600.0))


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count.cast("double"))


def row_metrics(sums: DataFrame, key: str = "seller_id", *more: Column) -> DataFrame:
    """Per-seller metrics over wide rows, from partial sums of the grain; ``more`` are aggregates to add."""
    return sums.groupBy(key).agg(
        F.when(F.sum("freight_n") == F.sum("rows"),
               _mean(F.sum("freight_sum"), F.sum("freight_n"))).alias("avg_freight"),
        _strict_mean_hours("dispatch_s").alias("avg_dispatch_hours"),
        _strict_mean_hours("delivery_s").alias("avg_delivery_hours"),
        _strict_mean_hours("response_s").alias("avg_review_response_hours"),
        _strict_total("cross").cast("bigint").alias("cross_state_count"),
        _strict_total("late").cast("bigint").alias("late_count"),
        F.coalesce(F.sum("dissatisfied_sum"), F.lit(0)).cast("bigint").alias("dissatisfied_count"),
        F.try_divide(_strict_total("freight").cast("double"),
                     _strict_total("payment").cast("double")).alias("freight_to_payment"),
        _mean(F.sum("score_sum"), F.sum("score_n")).alias("avg_review_score"),
        _mean(F.sum("comment_len_sum"), F.sum("rows")).alias("avg_comment_length"),
        F.when(F.sum("comment_n") == F.sum("rows"),
               F.sum("comment_nonempty")).cast("bigint").alias("nonempty_comment_count"),
        F.sum("product_n").cast("bigint").alias("line_count"),
        *more,
    ).withColumn("dispatch_share", F.try_divide(F.col("avg_dispatch_hours"),
                                                F.col("avg_delivery_hours")))


def order_summary_from_grain(grain: DataFrame, key: str = "seller_id") -> DataFrame:
    """Per (seller, order): payment-sequence and instalment maxima, products, order value."""
    return grain.groupBy(key, "order_id").agg(
        F.max("payment_seq_max").alias("payment_seq"),
        F.max("installments_max").alias("installments"),
        F.count_distinct(F.struct("product_id")).alias("distinct_products"),
        F.coalesce(F.sum("price_sum"), F.lit(0)).cast("decimal(22,2)").alias("order_value"),
        F.lit(1).cast("bigint").alias("distinct_orders"),
    )


def seller_order_summary(enriched: DataFrame, key: str = "seller_id") -> DataFrame:
    """Per seller and order over enriched wide rows; a null in either key is a group."""
    return order_summary_from_grain(seller_grain(enriched, key), key)


def _added_up(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys``: the maxima of columns that end in ``_max``, the sums of all others."""
    return rows.groupBy(*keys).agg(*[(F.max(c) if c.endswith("_max") else F.sum(c)).alias(c)
                                     for c in rows.columns if c not in keys])


def seller_totals(grain: DataFrame, key: str = "seller_id") -> DataFrame:
    """Per seller, the grain's sums and maxima and those of its orders.

    Totals of different orders can be added up later (see :func:`merged_totals`).
    """
    orders = _added_up(grain.drop("product_id", "payment_type", "product_category_name", "first_seen"), key, "order_id")
    return _added_up(orders.select(
        *[c for c in orders.columns if c != "order_id"], F.lit(1).alias("orders"),
        F.col("order_id").isNotNull().cast("int").alias("order_ids"), F.col("payment_seq_max").alias("payment_seq_sum"),
        F.col("installments_max").alias("installments_sum")), key)


def merged_totals(totals: DataFrame, key: str = "seller_id") -> DataFrame:
    """One row per seller from several :func:`seller_totals` that have no order in common."""
    return _added_up(totals, key)


def sales_metrics() -> list[Column]:
    """A seller's figures over its orders, as aggregates of :func:`seller_totals`."""
    value, n = F.coalesce(F.sum("price_sum"), F.lit(0)), F.sum("orders")
    return [
        F.sum("order_ids").alias("order_count"),
        value.cast("decimal(22,2)").alias("sales_volume"),
        _mean(value, n).alias("avg_order_value"),
        _mean(F.sum("installments_sum"), n).alias("avg_installments"),
        F.max("installments_max").cast("int").alias("max_installments"),
        _mean(F.sum("payment_seq_sum"), n).alias("avg_payment_seq"),
        F.max("payment_seq_max").cast("int").alias("max_payment_seq"),
    ]


def value_totals(grain: DataFrame, key: str = "seller_id") -> DataFrame:
    """Per seller, the wide rows of each payment type and category, and where each is seen first."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                       for c in ("payment_type", "product_category_name")])
    return merged_values(grain.select(key, F.inline(values), F.col("rows").alias("n"),
                                      F.struct("order_id", "first_seen").alias("first_seen")), key)


def merged_values(counts: DataFrame, key: str = "seller_id") -> DataFrame:
    """One row per seller and value from several :func:`value_totals` that have no order in common."""
    return counts.groupBy(key, "column_name", "value").agg(F.sum("n").alias("n"), F.min("first_seen").alias("first_seen"))


def preferred_values(counts: DataFrame, key: str = "seller_id") -> DataFrame:
    """Each seller's most frequent payment type and category over wide rows, null eligible.

    Ties go to the value seen first by order, line and payment, then to the
    smaller value.
    """
    place = F.struct((-F.col("n")).alias("neg_n"), F.col("first_seen"), F.col("value"))

    def best(column: str) -> Column:
        return F.min(F.when(F.col("column_name") == column, place))["value"]

    return counts.groupBy(key).agg(best("payment_type").alias("top_payment_type"),
                                   best("product_category_name").alias("top_category"))


def group_mode(df: DataFrame, keys: list[str], value: str,
               order_by: list[str], alias: str | None = None) -> DataFrame:
    """Most frequent ``value`` per ``keys`` over rows of ``df``, null eligible.

    Ties go to the value whose first row comes first in ``order_by`` (nulls
    first), then to the smaller value.
    """
    per_value = df.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*order_by)).alias("first_seen"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("first_seen"), F.col(value)))
    return per_value.groupBy(*keys).agg(best[value].alias(alias or value))


def join_on_key(frames: list[DataFrame], key: str) -> DataFrame:
    """Left-join per-key tables on ``key``, a null key matching a null key."""
    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed(key, "_key")
        return left.join(right, left[key].eqNullSafe(right["_key"]), "left").drop("_key")
    return reduce(step, frames)


def scorecard_from_totals(totals: DataFrame, counts: DataFrame, key: str = "seller_id") -> DataFrame:
    """The scorecard from :func:`seller_totals` and :func:`value_totals`."""
    parts = [row_metrics(totals, key, *sales_metrics()), preferred_values(counts, key)]
    return join_on_key(parts, key).select(*[key if c == "seller_id" else c for c in SCORECARD_COLUMNS])


def scorecard_from_grain(grain: DataFrame, key: str = "seller_id") -> DataFrame:
    return scorecard_from_totals(seller_totals(grain, key), value_totals(grain, key), key)


def basic_scorecard_from_grain(grain: DataFrame, key: str = "seller_id") -> DataFrame:
    products = F.count_distinct(F.struct("product_id")).alias("distinct_products")
    parts = [row_metrics(grain, key, products), preferred_values(value_totals(grain, key), key)]
    return join_on_key(parts, key).select(*[key if c == "seller_id" else c for c in BASIC_SCORECARD_COLUMNS])


def seller_scorecard(enriched: DataFrame, key: str = "seller_id") -> DataFrame:
    """The 21-metric scorecard, one row per seller (the null seller included).

    ``enriched`` is used twice; callers with an expensive input should
    stage the grain (see :func:`seller_grain`) and call
    :func:`scorecard_from_grain`.
    """
    return scorecard_from_grain(seller_grain(enriched, key), key)


def seller_scorecard_basic(enriched: DataFrame, key: str = "seller_id") -> DataFrame:
    """The short scorecard: 8 metrics per seller."""
    return basic_scorecard_from_grain(seller_grain(enriched, key), key)
