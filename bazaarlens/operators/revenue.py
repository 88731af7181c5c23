"""Trailing-year revenue, company-size bands and the freight audit.

Revenue is summed over wide rows, so a line joined to two payments counts
twice: revenue is measured on the wide table. The trailing year keeps purchases strictly
after ``as_of`` minus one calendar year, time of day kept, with no upper bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.columns import (log_revenue, minus_years, percent_label, ratio,
                                          revenue_band_label, revenue_band_no, strict)
from bazaarlens.operators.ordering import positions

# The default "as of" moment of the trailing year; callers may pass their own.
AS_OF = dt.datetime(2018, 8, 29, 15, 0, 37)


def trailing_year(df: DataFrame, as_of: dt.datetime = AS_OF, years: int = 1,
                  ts: str = "order_purchase_timestamp") -> DataFrame:
    """Rows with ``ts`` strictly after ``as_of`` minus ``years`` calendar years."""
    cutoff = minus_years(F.lit(as_of).cast("timestamp_ntz"), years)
    return df.filter(F.col(ts) > cutoff)


def annual_revenue(wide: DataFrame, as_of: dt.datetime = AS_OF, years: int = 1,
                   key: str = "seller_id") -> DataFrame:
    """Per seller: sum of price over trailing-year rows; null if any price is null."""
    return (trailing_year(wide, as_of, years)
            .groupBy(key)
            .agg(strict(F.sum, "price").cast("decimal(22,2)").alias("annual_revenue")))


def with_band(df: DataFrame, revenue: str = "annual_revenue") -> DataFrame:
    return (df.withColumn("band_no", revenue_band_no(revenue))
              .withColumn("band", revenue_band_label("band_no")))


def band_summary(revenue: DataFrame) -> DataFrame:
    """Per band that occurs, the null band included: sellers and revenue."""
    return (with_band(revenue)
            .groupBy("band_no", "band")
            .agg(F.count(F.lit(1)).alias("seller_count"),
                 F.sum("annual_revenue").cast("decimal(22,2)").alias("band_revenue"))
            .select("band_no", "band", "seller_count", "band_revenue"))


def revenue_ranking(revenue: DataFrame, key: str = "seller_id") -> DataFrame:
    """Sellers by revenue, descending, ties by seller, null revenue and null seller last."""
    ranked = positions(revenue, [("annual_revenue", False, True), (key, True, True)],
                       alias="revenue_rank")
    return (with_band(ranked)
            .withColumn("log_revenue", log_revenue("annual_revenue"))
            .select(key, "annual_revenue", "revenue_rank", "band_no", "band", "log_revenue"))


def band_share(summary: DataFrame) -> DataFrame:
    """Each band's share of total revenue, with a one-decimal percentage label."""
    total = summary.select(F.sum("band_revenue")).scalar()
    return (summary.withColumn("revenue_share", ratio("band_revenue", total))
                   .withColumn("share_label", percent_label("revenue_share")))


def seller_band_share(summary: DataFrame) -> DataFrame:
    """Share of sellers in each non-null band; the null band is left out."""
    banded = summary.filter(F.col("band_no").isNotNull())
    total = banded.select(F.sum("seller_count")).scalar()
    return banded.select("band_no", "band", "seller_count",
                         ratio("seller_count", total).alias("seller_share"))


def freight_ratio_audit(wide: DataFrame, as_of: dt.datetime = AS_OF, years: int = 1,
                        key: str = "seller_id") -> DataFrame:
    """Trailing-year freight over payments per seller, and whether freight exceeds them."""
    per_seller = (trailing_year(wide, as_of, years).groupBy(key)
                  .agg(ratio(strict(F.sum, "freight_value"),
                             strict(F.sum, "payment_value")).alias("freight_to_payment")))
    return per_seller.select(
        key, "freight_to_payment",
        (F.col("freight_to_payment") > 1).alias("freight_exceeds"),
        (F.lit(1.0) - F.col("freight_to_payment")).alias("seller_share"))
