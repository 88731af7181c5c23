"""Jobs over the wide order table: the table itself, scorecards and revenue bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import demand, fact, ordering, revenue, scorecard, trends
from bazaarlens.schemas import WIDE_COLUMNS, WIDE_INPUTS
from bazaarlens.session import run_dir, stage
from bazaarlens.sources.tables import load_tables, read_table

# Order of the exploration step's head and tail: (column, ascending, nulls last).
WIDE_ORDER = [(c, True, False) for c in ("order_id", "order_item_id", "payment_sequential",
                                          "review_id", "product_id", "customer_id", "seller_id")]


def wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table as a lazy plan over the seven input tables."""
    return fact.wide_from_tables(load_tables(spark, tables_dir, WIDE_INPUTS, register=False))


def enriched_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact.enrich(wide_table(spark, tables_dir))


def wide_order_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the wide table, store it as Parquet and return the stored table."""
    return stage(wide_table(spark, tables_dir), f"{run_dir(spark, 'wide_order_fact')}/wide")


def enriched_wide_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_table(spark, tables_dir)


def order_delivery_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact.order_delivery_durations(read_table(spark, tables_dir, "shop_orders"))


def _staged_grain(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    grain = scorecard.seller_grain(enriched_table(spark, tables_dir))
    return stage(grain, f"{run_dir(spark, job)}/grain")


def seller_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.seller_order_summary(enriched_table(spark, tables_dir))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.scorecard_from_grain(_staged_grain(spark, tables_dir, "seller_scorecard"))


def seller_scorecard_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.basic_scorecard_from_grain(
        _staged_grain(spark, tables_dir, "seller_scorecard_basic"))


def seller_annual_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.annual_revenue(wide_table(spark, tables_dir))


def revenue_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers and revenue per company-size band; stores the band table."""
    bands = revenue.band_summary(seller_annual_revenue(spark, tables_dir))
    return stage(bands, f"{run_dir(spark, 'revenue_band_summary')}/bands")


def seller_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_seller = stage(seller_annual_revenue(spark, tables_dir),
                       f"{run_dir(spark, 'seller_revenue_ranking')}/revenue")
    return revenue.revenue_ranking(per_seller)


def revenue_band_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.band_share(revenue_band_summary(spark, tables_dir))


def seller_band_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.seller_band_share(revenue_band_summary(spark, tables_dir))


def freight_ratio_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.freight_ratio_audit(wide_table(spark, tables_dir))


def seller_delivery_delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, late share and mean delivery hours per seller-state to buyer-state route."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items", "sellers", "customers"),
                    register=False)
    return trends.route_delays(t["shop_orders"], t["order_items"], t["sellers"], t["customers"])


def category_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly item revenue, freight, lines and orders per product category."""
    t = load_tables(spark, tables_dir,
                    ("shop_orders", "order_items", "products", "category_names"), register=False)
    return trends.category_revenue_trend(t["shop_orders"], t["order_items"], t["products"],
                                         t["category_names"])


def freight_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight and price of order lines per band of seller-to-buyer distance."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items", "sellers", "customers",
                                        "geolocation"), register=False)
    return trends.freight_by_distance(t["shop_orders"], t["order_items"], t["sellers"],
                                      t["customers"], t["geolocation"])


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, repeat buyers and orders per buyer per buyer state."""
    t = load_tables(spark, tables_dir, ("shop_orders", "customers"), register=False)
    return trends.repeat_buyers(t["shop_orders"], t["customers"])


def review_score_by_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count, mean score and dissatisfied share per band of delivery delay."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_reviews"), register=False)
    return trends.review_score_by_delay(t["shop_orders"], t["order_reviews"])


def seller_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue of each seller in every month since its first sale."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items"), register=False)
    return demand.seller_demand_by_month(t["shop_orders"], t["order_items"])


def seller_repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers return to each seller, how soon, and what their later orders bring."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_items", "customers"), register=False)
    return demand.seller_repeat_buyers(t["shop_orders"], t["order_items"], t["customers"])


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and value of each month by payment type and instalment band."""
    t = load_tables(spark, tables_dir, ("shop_orders", "order_payments"), register=False)
    return demand.payment_mix_by_month(t["shop_orders"], t["order_payments"])


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "annotations", "demand", "fact", "ordering", "revenue",
    "scorecard", "trends", "WIDE_COLUMNS", "WIDE_INPUTS", "run_dir", "stage", "load_tables",
    "read_table"}]
