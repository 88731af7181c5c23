"""Exploration and profiling jobs: input checks, duplicates, summaries, profile.

Statistics of single columns of the wide table come from the input tables, each
row weighted by how often it recurs there, so the wide table is not built. Jobs
that need its columns side by side build it as a lazy plan; those that read it
several times store it once below the shared checkpoint folder and read the stored
copy, so the joins run once and a lost executor does not replay them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import describe, fact, ordering, profile, quality
from bazaarlens.operators.weights import WeightedParts, wide_parts
from bazaarlens.plans.marketplace import WIDE_ORDER, wide_table
from bazaarlens.schemas import TABLES, WIDE_COLUMNS, WIDE_INPUTS
from bazaarlens.session import run_dir, stage
from bazaarlens.sources.tables import load_tables, read_table, table_shapes


def load_marketplace_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the nine tables with declared schemas, register them, report their shapes."""
    return table_shapes(load_tables(spark, tables_dir, list(TABLES)))


def shipping_deadline_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed shipping deadlines; lines whose text does not parse go to a quarantine table."""
    parsed = quality.parse_shipping_deadline(read_table(spark, tables_dir, "order_items"))
    folder = run_dir(spark, "shipping_deadline_parse")
    parsed.filter(F.col("parse_status") == "bad").write.mode("overwrite").parquet(
        f"{folder}/quarantine")
    return parsed


def input_integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and reference violations of the raw tables, written as a check table."""
    t = load_tables(spark, tables_dir, WIDE_INPUTS, register=False)
    checks = quality.integrity_checks(t["shop_orders"], t["order_items"], t["order_payments"],
                                      t["order_reviews"], t["products"], t["customers"],
                                      t["sellers"])
    return stage(checks, f"{run_dir(spark, 'input_integrity_checks')}/checks")


def geolocation_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rows per state, positioned by ascending count, then state."""
    counts = quality.value_counts(read_table(spark, tables_dir, "geolocation"),
                                  "geolocation_state")
    ranked = ordering.positions(counts, [("row_count", True, True),
                                         ("geolocation_state", True, True)])
    return ranked.select("geolocation_state", "row_count",
                         F.col("position").cast("int").alias("position"))


def low_value_order_share(spark: SparkSession, tables_dir: str,
                          threshold: str = "50.00") -> DataFrame:
    return quality.low_value_share(read_table(spark, tables_dir, "order_items"), threshold)


def first_review_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review row per review id: commented rows first, then order, dates and score."""
    reviews = read_table(spark, tables_dir, "order_reviews")
    order = [F.col("review_comment_message").isNull(), F.col("order_id"),
             F.col("review_creation_date"), F.col("review_answer_timestamp"),
             F.col("review_score")]
    return quality.first_per_key(reviews, "review_id", order)


def _repeated_wide_rows(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Each repeated row of the wide table once, and some others, with how often they occur there."""
    tables = load_tables(spark, tables_dir, WIDE_INPUTS, register=False)
    return fact.wide_from_tables(fact.without_copies(fact.around_copies(tables, f"{run_dir(spark, job)}/repeated_rows")))


def wide_fact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeat of a wide row after its first copy."""
    return quality.repeats_after_first(_repeated_wide_rows(spark, tables_dir, "wide_fact_duplicate_rows"), fact.COPIES)


def wide_fact_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact.wide_from_tables(fact.without_copies(
        load_tables(spark, tables_dir, WIDE_INPUTS, register=False))).drop(fact.COPIES)


def _wide_parts(spark: SparkSession, tables_dir: str, job: str, distinct: bool = False) -> WeightedParts:
    """The wide table as weighted rows of its inputs, for statistics of single columns."""
    tables = load_tables(spark, tables_dir, WIDE_INPUTS, register=False)
    if distinct:
        tables = {name: quality.drop_duplicates(df) for name, df in tables.items()}
    return wide_parts(tables, run_dir(spark, job))


def _stored_wide(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    return stage(wide_table(spark, tables_dir), f"{run_dir(spark, job)}/wide")


def wide_fact_head(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    order = [ordering.sort_column(*o) for o in WIDE_ORDER]
    return ordering.head(wide_table(spark, tables_dir), order, n).select(*WIDE_COLUMNS,
                                                                         "position")


def wide_fact_tail(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ordering.tail(wide_table(spark, tables_dir), WIDE_ORDER, n).select(*WIDE_COLUMNS,
                                                                              "position")


def wide_fact_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.table_shape(wide_table(spark, tables_dir))


def column_non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.non_null_counts(_wide_parts(spark, tables_dir, "column_non_null_counts"))


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.null_counts(_wide_parts(spark, tables_dir, "column_null_counts", distinct=True))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.describe_numeric(_wide_parts(spark, tables_dir, "describe_numeric", distinct=True))


def describe_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.describe_all(_wide_parts(spark, tables_dir, "describe_all", distinct=True))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.approx_describe_numeric(wide_fact_deduplicated(spark, tables_dir))


def repurchase_after_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repurchase_after_negative(wide_table(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(_wide_parts(spark, tables_dir, "profile_columns"))


def profile_histograms(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    return profile.profile_histograms(_wide_parts(spark, tables_dir, "profile_histograms"), bins)


def profile_top_values(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return profile.profile_top_values(_wide_parts(spark, tables_dir, "profile_top_values"), n)


def profile_missing_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_missing_patterns(wide_table(spark, tables_dir))


def profile_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_correlations(wide_table(spark, tables_dir))


def profile_rank_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_rank_correlations(
        _stored_wide(spark, tables_dir, "profile_rank_correlations"))


def profile_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_associations(wide_table(spark, tables_dir))


def profile_interactions(spark: SparkSession, tables_dir: str, x: str = "price",
                         y: str = "freight_value", bins: int = 20) -> DataFrame:
    return profile.profile_interactions(
        _stored_wide(spark, tables_dir, "profile_interactions"), x, y, bins)


def _alerts(spark: SparkSession, tables_dir: str, parts: WeightedParts, columns: DataFrame) -> DataFrame:
    repeats = _repeated_wide_rows(spark, tables_dir, "profile_alerts").agg(
        F.coalesce(F.sum(F.col(fact.COPIES) - 1), F.lit(0)).alias("duplicates"))
    return profile.profile_alerts(parts.rows, columns, repeats)


def profile_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = _wide_parts(spark, tables_dir, "profile_alerts")
    return _alerts(spark, tables_dir, parts, profile.profile_columns(parts))


def approx_profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_profile_columns(wide_table(spark, tables_dir))


def approx_profile_top_values(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return profile.approx_profile_top_values(wide_table(spark, tables_dir), n)


def write_profile_tables(spark: SparkSession, tables_dir: str,
                         folder: str | None = None) -> DataFrame:
    """Write every profile section as its own table below ``folder``.

    Without ``folder`` the tables go to ``marketplace_profile`` in the session's
    warehouse. A finished rerun takes the place of the run before; ``profile.read_profile``
    reads the tables of the last one.
    """
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/marketplace_profile"
    job = "write_profile_tables"
    wide = _stored_wide(spark, tables_dir, job)
    parts = _wide_parts(spark, tables_dir, job)
    # Three sections start from the same counts of each column's values.
    counts = describe.counted_values(parts, parts.columns)

    def columns_and_alerts() -> tuple[DataFrame, DataFrame]:
        columns = stage(profile.profile_columns(parts, counts), f"{run_dir(spark, job)}/columns")
        return columns, _alerts(spark, tables_dir, parts, columns)

    # Sections run side by side, so that the last tasks of one don't keep the others waiting.
    with ThreadPoolExecutor() as pool:
        both = pool.submit(columns_and_alerts)
        sections = {
            "profile_rank_correlations": pool.submit(profile.profile_rank_correlations, wide),
            "profile_correlations": pool.submit(profile.profile_correlations, wide),
            "profile_interactions": pool.submit(profile.profile_interactions, wide),
        }
        tables = {
            "profile_columns": both.result()[0],
            "profile_histograms": profile.profile_histograms(parts, counts=counts),
            "profile_top_values": profile.profile_top_values(parts, counts=counts),
            "profile_missing_patterns": profile.profile_missing_patterns(wide),
            "profile_associations": profile.profile_associations(wide),
            "profile_alerts": both.result()[1],
        } | {name: section.result() for name, section in sections.items()}
    return profile.write_profile(tables, folder)
