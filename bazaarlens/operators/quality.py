"""Duplicates, first rows per key, input checks and parsing with quarantine.

Everything here is an aggregate or a join, never a window over a key: a key
that holds a third of all rows is combined map-side like any other, so no task
receives a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.columns import has_visible_text, parse_timestamp


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every repeat of a row after its first copy: n equal rows give n - 1 rows.

    Rows are equal when every column is equal, a null equal to a null. Equal
    rows are counted map-side, so only one row per distinct value crosses the
    shuffle before the repeats are expanded again.
    """
    return repeats_after_first(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")), "_n")


def repeats_after_first(counted: DataFrame, count: str) -> DataFrame:
    """Distinct rows with their ``count`` as the rows that repeat them: n - 1 rows for a count of n."""
    return (counted.filter(F.col(count) > 1)
                   .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col(count).cast("int"))))
                   .drop(count, "_copy"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row, nulls comparing equal."""
    return df.dropDuplicates()


def first_per_key(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """The first row of each ``key`` in ``order_by`` (ascending, nulls first).

    Computed as ``min(struct(order_by..., row))`` per key: a partial aggregate
    that keeps one candidate row per key and task, so a key with very many rows
    costs no more than any other.
    """
    others = [c for c in df.columns if c != key]
    keyed = [c.alias(f"_o{i}") for i, c in enumerate(order_by)]
    best = F.min(F.struct(*keyed, F.struct(*others).alias("_row"))).alias("_best")
    return df.groupBy(key).agg(best).select(key, "_best._row.*").select(*df.columns)


def value_counts(df: DataFrame, column: str, alias: str = "row_count") -> DataFrame:
    """Rows per non-null value of ``column``, exact text."""
    return (df.filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(alias)))


def parse_shipping_deadline(items: DataFrame, raw: str = "shipping_limit_date") -> DataFrame:
    """Order lines with the raw deadline text, its timestamp and a parse status.

    ``ok``: the text is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time;
    ``missing``: null or only white space; ``bad``: anything else.
    """
    parsed = parse_timestamp(raw)
    status = (F.when(parsed.isNotNull(), F.lit("ok"))
               .when(~has_visible_text(raw), F.lit("missing"))
               .otherwise(F.lit("bad")))
    return items.select(
        "order_id", "order_item_id",
        F.col(raw).alias("shipping_limit_raw"),
        parsed.alias("shipping_limit"),
        status.alias("parse_status"),
    )


def _count(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), "violations")


def _absent(df: DataFrame, key: str, ref: DataFrame, ref_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or missing from ``ref``."""
    ref_key = ref_key or key
    keys = ref.select(F.col(ref_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return df.join(keys, key, "left_anti")


def _repeats(df: DataFrame) -> DataFrame:
    return duplicate_rows(df)


def integrity_checks(orders: DataFrame, items: DataFrame, payments: DataFrame,
                     reviews: DataFrame, products: DataFrame, customers: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """One row per (table, check) with the number of offending rows.

    A null key counts as absent. Reference sides are reduced to their distinct
    non-null keys before the anti joins.
    """
    dup_orders = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
                        .filter(F.col("n") > 1)
                        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                        .select(F.lit("shop_orders").alias("table_name"),
                                F.lit("duplicate_key").alias("check"), "violations"))
    review_ids = reviews.filter(F.col("review_id").isNotNull())
    shared_ids = (review_ids.groupBy("review_id")
                            .agg(F.count_distinct("order_id").alias("n_orders"),
                                 F.count(F.when(F.col("order_id").isNull(), 1)).alias("n_null"))
                            .filter((F.col("n_orders") + F.when(F.col("n_null") > 0, 1)
                                     .otherwise(0)) > 1)
                            .select("review_id"))
    parts = [
        dup_orders,
        _count(_absent(orders, "customer_id", customers), "shop_orders", "unknown_customer"),
        _count(_repeats(items), "order_items", "repeated_row"),
        _count(_absent(items, "order_id", orders), "order_items", "orphan_order"),
        _count(_absent(items, "product_id", products), "order_items", "unknown_product"),
        _count(_absent(items, "seller_id", sellers), "order_items", "unknown_seller"),
        _count(_absent(payments, "order_id", orders), "order_payments", "orphan_order"),
        _count(_repeats(reviews), "order_reviews", "repeated_row"),
        _count(_absent(reviews, "order_id", orders), "order_reviews", "orphan_order"),
        _count(review_ids.join(shared_ids, "review_id", "left_semi"),
               "order_reviews", "shared_review_id"),
        _count(_absent(customers, "customer_id", orders), "customers", "no_order"),
    ]
    return reduce(DataFrame.unionAll, parts)


def low_value_share(items: DataFrame, threshold: str = "50.00") -> DataFrame:
    """Share of orders whose distinct lines' prices total at most ``threshold``."""
    limit = F.lit(threshold).cast("decimal(12,2)")
    totals = (items.select("order_id", "order_item_id", "product_id", "seller_id",
                           "shipping_limit_date", "price", "freight_value")
                   .dropDuplicates()
                   .groupBy("order_id").agg(F.sum("price").alias("total")))
    return totals.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("total") <= limit).alias("low_value_orders"),
    ).select(
        limit.alias("threshold"),
        F.col("order_count").cast("bigint"),
        F.col("low_value_orders").cast("bigint"),
        F.try_divide(F.col("low_value_orders").cast("double"),
                     F.col("order_count").cast("double")).alias("low_value_share"),
    )


def repurchase_after_negative(wide: DataFrame, max_score: int = 2) -> DataFrame:
    """Per (person, seller) with a negative answered review: orders placed after it.

    The pair's rows are first reduced to distinct (pair, order, purchase time),
    so the join back to the pair's first negative review moves one row per
    order, not one per wide row.
    """
    pair = ["customer_unique_id", "seller_id"]
    rows = wide.filter(F.col("customer_unique_id").isNotNull() & F.col("seller_id").isNotNull())
    negative = (rows.filter((F.col("review_score") <= max_score)
                            & F.col("review_answer_timestamp").isNotNull())
                    .groupBy(*pair)
                    .agg(F.min("review_answer_timestamp").alias("first_negative_at")))
    orders = rows.select(*pair, "order_id", "order_purchase_timestamp").distinct()
    later = (orders.join(negative, pair, "inner")
                   .filter(F.col("order_purchase_timestamp") > F.col("first_negative_at"))
                   .groupBy(*pair).agg(F.count_distinct("order_id").alias("later_orders")))
    return (negative.join(later, pair, "left")
                    .select(*pair, "first_negative_at",
                            F.coalesce("later_orders", F.lit(0)).cast("bigint")
                            .alias("later_orders")))
