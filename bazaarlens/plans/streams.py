"""Streaming jobs run over a table folder until everything in it is processed.

Each call streams the tables found in ``tables_dir`` with a fresh checkpoint
and target folder; the functions of :mod:`bazaarlens.streaming.jobs` take
explicit folders for runs that must resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.streaming import jobs


def streaming_item_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.item_intake(spark, tables_dir)


def streaming_daily_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.daily_order_totals(spark, tables_dir, tables_dir)


def streaming_seller_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.seller_revenue(spark, tables_dir)


def streaming_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.review_scores(spark, tables_dir, tables_dir)


def streaming_late_delivery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.late_delivery_alerts(spark, tables_dir)
