"""The wide order table and its enrichment.

The wide table is defined as one left join and five full outer joins, in
this order::

    shop_orders LEFT order_items  (order_id)
      FULL order_payments         (order_id)
      FULL order_reviews          (order_id)
      FULL products               (product_id)
      FULL customers              (customer_id)
      FULL sellers                (seller_id)

Written literally, each full join reshuffles the fanned-out table on a new key.
Full joins cannot broadcast, and adaptive execution cannot split their skewed
partitions: itemless orders all carry a null product and seller, and one seller
holds a tenth of all lines. The same rows come from two parts:

* the core: every order, left-joined to its customer, its lines (each with
  product and seller), payments and reviews. The order-keyed joins share one
  hash partitioning on ``order_id``, so each input is shuffled once, and the
  product and seller tables join on the line side, where Spark broadcasts them
  when they are small.
* the unmatched rows of each right-hand table, as anti joins on narrow key
  columns: payments and reviews of absent orders (full-joined with each other,
  since a payment and a review of the same absent order meet on ``order_id``),
  and products, customers and sellers that no order reaches.

A null key matches nothing in either form. Each key column appears once and
holds whichever side's value is present.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.columns import differs, hours_between
from bazaarlens.schemas import WIDE, WIDE_COLUMNS
from bazaarlens.session import stage


COPIES = "_copies"


def _conform(df: DataFrame) -> DataFrame:
    """Add the wide columns ``df`` lacks as typed nulls and order them.

    Where inputs count their copies (see :func:`without_copies`), the rows end with the
    product of those counts, in column ``_copies``.
    """
    have = set(df.columns)
    copies = [F.coalesce(F.col(c), F.lit(1)) for c in df.columns if c.startswith(COPIES)]
    return df.select(*[
        F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in WIDE.fields
    ], *([reduce(mul, copies).alias(COPIES)] if copies else []))


def without_copies(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each input table with its repeated rows once, and how often they occur.

    Rows of the wide table repeat only because input rows do: joined from these
    tables, it has each distinct row once, occurring as often as the product of its
    input rows' counts says.
    """
    return {name: df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(f"{COPIES}_{name}"))
            for name, df in tables.items()}


def _having(df: DataFrame, key: str, *found: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key``, null included, occurs in one of ``found``."""
    keys = reduce(DataFrame.unionAll, [f.select(F.col(key).alias("_key")) for f in found]).distinct()
    return df.join(keys, df[key].eqNullSafe(keys["_key"]), "left_semi")


def around_copies(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The rows of each input table that repeated input rows meet in the wide table, stored below ``folder``.

    The wide table of these rows has all of its repeated rows, as often as they occur, and
    some others. Repeated rows are told by a hash; one that two rows share only adds rows.
    """
    hashed = {name: df.withColumn("_row", F.xxhash64(F.lit(name), *df.columns)) for name, df in tables.items()}
    again = stage(reduce(DataFrame.unionAll, [df.select("_row") for df in hashed.values()])
                  .groupBy("_row").count().filter("count > 1").select("_row"), f"{folder}/repeated")
    twice = {name: df.join(again, "_row", "left_semi") for name, df in hashed.items()}
    orders, items = tables["shop_orders"], tables["order_items"]
    by_order = ("shop_orders", "order_items", "order_payments", "order_reviews")
    affected = stage(reduce(DataFrame.unionAll, [df.select("order_id") for df in (
        *(twice[name] for name in by_order), _having(orders, "customer_id", twice["customers"]),
        _having(items, "product_id", twice["products"]), _having(items, "seller_id", twice["sellers"]))]).distinct(),
        f"{folder}/order_ids")
    found = {name: stage(_having(tables[name], "order_id", affected), f"{folder}/{name}") for name in by_order}
    for name, key, user in (("customers", "customer_id", "shop_orders"), ("products", "product_id", "order_items"),
                            ("sellers", "seller_id", "order_items")):
        found[name] = stage(_having(tables[name], key, found[user], twice[name]), f"{folder}/{name}")
    return found


def order_rows(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
               products: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """The wide rows of the given orders: each order with its buyer, lines (with
    product and seller), payments and reviews, in wide-table column order."""
    lines = (items.join(products, "product_id", "left")
                  .join(sellers, "seller_id", "left"))
    core = (orders.join(customers, "customer_id", "left")
                  .join(lines, "order_id", "left")
                  .join(payments, "order_id", "left")
                  .join(reviews, "order_id", "left"))
    return _conform(core)


def wide_order_fact(orders: DataFrame, items: DataFrame, payments: DataFrame,
                    reviews: DataFrame, products: DataFrame, customers: DataFrame,
                    sellers: DataFrame) -> DataFrame:
    """The wide table: one row per order x line x payment x review, plus unmatched rows.

    Matches multiply, repeated input rows multiply too, and no value is cleaned.
    """
    core = order_rows(orders, items, payments, reviews, products, customers, sellers)

    order_keys = orders.select("order_id")
    absent = (payments.join(order_keys, "order_id", "left_anti")
                      .join(reviews.join(order_keys, "order_id", "left_anti"),
                            "order_id", "full"))
    sold = (items.select("order_id", "product_id", "seller_id")
                 .join(order_keys, "order_id", "left_semi")
                 .select("product_id", "seller_id").distinct())
    unsold_products = products.join(sold.select("product_id"), "product_id", "left_anti")
    idle_sellers = sellers.join(sold.select("seller_id"), "seller_id", "left_anti")
    idle_customers = customers.join(orders.select("customer_id"), "customer_id", "left_anti")

    parts = [absent, unsold_products, idle_customers, idle_sellers]
    return reduce(DataFrame.unionAll, [core, *[_conform(p) for p in parts]])


def wide_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return wide_order_fact(tables["shop_orders"], tables["order_items"],
                           tables["order_payments"], tables["order_reviews"],
                           tables["products"], tables["customers"], tables["sellers"])


ENRICHED_EXTRA = ["delivery_hours", "dispatch_hours", "review_response_hours",
                  "is_late", "is_dissatisfied", "cross_state"]


def enrich(wide: DataFrame) -> DataFrame:
    """Durations and flags of the seller scorecards.

    Null payment sequence and instalment counts become 0. Durations are signed
    fractional hours on the wall clock, null when either end is null. ``is_late``
    compares delivery with the estimated date, ``is_dissatisfied`` is a score of
    at most 2, and ``cross_state`` compares seller and buyer state as exact text.
    """
    out = wide.fillna(0, ["payment_sequential", "payment_installments"])
    return out.withColumns({
        "delivery_hours": hours_between("order_purchase_timestamp",
                                        "order_delivered_customer_date"),
        "dispatch_hours": hours_between("order_purchase_timestamp",
                                        "order_delivered_carrier_date"),
        "review_response_hours": hours_between("review_creation_date",
                                               "review_answer_timestamp"),
        "is_late": (F.col("order_delivered_customer_date")
                    > F.col("order_estimated_delivery_date")).cast("int"),
        "is_dissatisfied": (F.col("review_score") <= 2).cast("int"),
        "cross_state": differs("seller_state", "customer_state"),
    }).select(*WIDE_COLUMNS, *ENRICHED_EXTRA)


def order_delivery_durations(orders: DataFrame) -> DataFrame:
    """Per order: hours to approval, carrier and customer, and whether delivery was late."""
    start = "order_purchase_timestamp"
    return orders.select(
        "order_id",
        "order_status",
        hours_between(start, "order_approved_at").alias("approval_hours"),
        hours_between(start, "order_delivered_carrier_date").alias("dispatch_hours"),
        hours_between(start, "order_delivered_customer_date").alias("delivery_hours"),
        (F.col("order_delivered_customer_date")
         > F.col("order_estimated_delivery_date")).cast("int").alias("is_late"),
    )
