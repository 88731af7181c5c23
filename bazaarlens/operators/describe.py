"""Table summaries: shape, counts, descriptive statistics and exact quantiles.

Per-column statistics that need one number per column (counts, means,
extremes, moments) are one aggregate over the table, computed map-side and
unpivoted afterwards. Statistics that need the values' order or their distinct
set (quantiles, distinct and most frequent values) work on a long table of
``(column_name, value)`` counted per distinct value, so a hot value is one row
after the map-side combine.

Exact quantiles avoid Spark's ``percentile`` aggregate, whose buffer holds every
distinct value of a column in one task. Instead the counts of value ranges tell which
range holds a wanted rank, and only that range is looked at again, until few values
are left to sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.operators.weights import WEIGHT, WeightedParts, plain_table
from bazaarlens.schemas import is_numeric
from bazaarlens.session import run_dir, stage

QUARTILES = (0.25, 0.5, 0.75)
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def as_parts(table: DataFrame | WeightedParts) -> WeightedParts:
    return table if isinstance(table, WeightedParts) else plain_table(table)


def numeric_columns(table: DataFrame | WeightedParts) -> list[str]:
    if isinstance(table, WeightedParts):
        found = {c for part in table.parts for c in numeric_columns(part)}
        return [c for c in table.columns if c in found]
    return [f.name for f in table.schema.fields if is_numeric(f.dataType) and f.name != WEIGHT]


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = F.col(name)
    if _is_float(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_number(df: DataFrame, name: str) -> Column:
    """A numeric column as double, NaN turned into null."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def as_text(df: DataFrame, name: str) -> Column:
    """A column shown as text; timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIME_TEXT)
    if _is_float(dtype):
        return F.when(~F.isnan(c), c.cast("string"))
    return c.cast("string")


def unpivot_stats(row: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn one wide row of ``{column}__{stat}`` values into one row per column."""
    per_column = [
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"`{c}__{s}`").alias(s) for s in stats])
        for c in columns
    ]
    return row.select(F.inline(F.array(*per_column)))


def _long(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """``(column_name, value)`` for every value present, with the row's weight if it has one."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(df, c).alias("value"))
                      for c in columns])
    weight = [WEIGHT] if WEIGHT in df.columns else []
    return df.select(F.inline(pairs), *weight).filter(F.col("value").isNotNull())


def long_numbers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value)`` for every non-missing numeric value, as double."""
    return _long(df, numeric_columns(df) if columns is None else columns, present_number)


def long_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value)`` for every non-missing value, shown as text."""
    return _long(df, [c for c in df.columns if c != WEIGHT] if columns is None else columns, as_text)


def value_counts_long(long: DataFrame) -> DataFrame:
    """Rows, or their summed weights, per distinct ``(column_name, value)``, as ``n``."""
    n = F.sum(WEIGHT) if WEIGHT in long.columns else F.count(F.lit(1))
    return long.groupBy("column_name", "value").agg(n.cast("bigint").alias("n"))


def counted_values(table: WeightedParts, columns: Sequence[str], long=long_text) -> DataFrame:
    """:func:`value_counts_long` over the parts that hold ``columns``, stored for several readers."""
    found = [long(part, own) for part in table.parts if (own := [c for c in columns if c in part.columns])]
    counts = value_counts_long(reduce(DataFrame.unionAll, found))
    return stage(counts, f"{run_dir(counts.sparkSession, 'value_counts')}/counts")


def as_numbers(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of value counts by text, those of numeric columns, by number."""
    return counts.filter(F.col("column_name").isin(list(columns))).withColumn("value", F.col("value").cast("double"))


def number_moments(counts: DataFrame) -> DataFrame:
    """Per column of numeric value counts: count, zeros, negatives, sum, extremes and central moment sums.

    Two passes over the distinct values, so that large offsets do not cancel.
    """
    v, n = F.col("value"), F.col("n")
    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.sum(F.when(v == 0, n).otherwise(0)).alias("zero_count"),
        F.sum(F.when(v < 0, n).otherwise(0)).alias("negative_count"), F.sum(v * n).alias("sum"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    # A constant column lies exactly on its mean.
    mean = F.when(F.col("min") == F.col("max"), F.col("min")).otherwise(F.col("sum") / F.col("count"))
    totals = totals.withColumn("mean", mean)
    off = v - F.col("mean")
    central = counts.join(F.broadcast(totals.select("column_name", "mean")), "column_name").groupBy(
        "column_name").agg(*[F.sum(n * F.pow(off, F.lit(k))).alias(f"m{k}") for k in (2, 3, 4)])
    return totals.join(central, "column_name")


def cumulative_counts(counts: DataFrame, keys: Sequence[str] = ("column_name",),
                      value: str = "value", buckets: int = 128) -> DataFrame:
    """Add ``below``, the summed ``n`` of smaller values with the same keys.

    ``counts`` has one row per distinct ``(keys, value)`` with its count ``n``,
    and ``value`` is numeric. The small tables of bucket edges and offsets
    (at most ``buckets`` rows per key group) are broadcast.
    """
    keys = list(keys)
    probs = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), probs, 10000).alias("_edges"))
    # Edges ascend, so a look at the last of every dozen tells which dozen to search.
    edges = edges.withColumn("_dozens", F.filter("_edges", lambda e, i: i % 12 == 11))

    def smaller(found: str | Column) -> Column:
        return F.size(F.filter(found, lambda e: e < F.col(value).cast("double")))

    tagged = (counts.join(F.broadcast(edges), keys)
                    .withColumn("_d", smaller("_dozens") * 12)
                    .withColumn("_b", F.col("_d") + smaller(F.slice("_edges", F.col("_d") + 1, 12)))
                    .drop("_edges", "_dozens", "_d"))
    sizes = tagged.groupBy(*keys, "_b").agg(F.sum("n").alias("_bn"))
    offsets = sizes.select(
        *keys, "_b",
        (F.sum("_bn").over(Window.partitionBy(*keys).orderBy("_b")) - F.col("_bn"))
        .alias("_off"))
    within = (Window.partitionBy(*keys, "_b").orderBy(value)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.withColumn("_in", F.sum("n").over(within) - F.col("n"))
                  .join(F.broadcast(offsets), [*keys, "_b"])
                  .withColumn("below", (F.col("_off") + F.col("_in")).cast("bigint"))
                  .drop("_b", "_in", "_off"))


def values_at_ranks(counts: DataFrame, ranks: dict[str, set[int]],
                    last_range: int = 100_000, buckets: int = 128) -> dict[tuple[str, int], float]:
    """The value at each wanted 0-based rank of each column.

    ``counts`` has one row per ``column_name`` and distinct ``value`` with its count
    ``n``. Each round cuts a column's open ranges into ``buckets``, counts them, and
    keeps only those that hold a wanted rank. Values are sorted only in ranges of at
    most ``last_range`` distinct values. Between rounds, the driver holds the ranges:
    at most one for each rank, and ``buckets`` counts of each.
    """
    spark = counts.sparkSession
    found: dict[tuple[str, int], float] = {}
    # A range has the values above low (None: no bound) up to high, and the rows below them.
    ranges = [(name, None, None, 0, sorted(wanted)) for name, wanted in ranks.items() if wanted]
    while ranges:
        small = spark.createDataFrame(
            [(i, *r[:4]) for i, r in enumerate(ranges)],
            "range int, column_name string, low double, high double, below long")
        inside = counts.join(F.broadcast(small), "column_name").filter(
            (F.col("low").isNull() | (F.col("value") > F.col("low")))
            & (F.col("high").isNull() | (F.col("value") <= F.col("high"))))
        edges = inside.groupBy("range").agg(
            F.count(F.lit(1)).alias("size"),
            F.percentile_approx("value", [i / buckets for i in range(1, buckets)], 10000).alias("edges"))
        sizes = {r["range"]: r["size"] for r in edges.select("range", "size").collect()}
        done = [i for i in range(len(ranges)) if sizes.get(i, 0) <= last_range]
        if done:
            wanted = spark.createDataFrame([(i, rank) for i in done for rank in ranges[i][4]],
                                           "range int, rank long")
            before = Window.partitionBy("range").orderBy("value").rowsBetween(
                Window.unboundedPreceding, Window.currentRow)
            placed = inside.filter(F.col("range").isin(done)).withColumn(
                "upto", F.col("below") + F.sum("n").over(before))
            hits = placed.join(F.broadcast(wanted), "range").filter(
                (F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n")))
            found |= {(r["column_name"], r["rank"]): r["value"]
                      for r in hits.select("column_name", "rank", "value").collect()}
        cut = (inside.join(F.broadcast(edges.filter(F.col("size") > last_range)), "range")
                     .groupBy("range", F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("bucket"))
                     .agg(F.sum("n").alias("n"), F.max("value").alias("top")))
        narrower = []
        if len(done) < len(ranges):
            at: dict[int, tuple] = {}
            for r in sorted(cut.collect(), key=lambda r: (r["range"], r["bucket"])):
                name, low, _, below, wanted = ranges[r["range"]]
                low, below = at.get(r["range"], (low, below))
                held = [rank for rank in wanted if below <= rank < below + r["n"]]
                if held:
                    narrower.append((name, low, r["top"], below, held))
                at[r["range"]] = r["top"], below + r["n"]
        ranges = narrower
    return found


def exact_quantiles(counts: DataFrame, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Quantiles per column by linear interpolation at rank ``(count - 1) * p``.

    ``counts`` is as for :func:`values_at_ranks`. One row per column with a value;
    columns ``q{round(100 p)}``.
    """
    totals = {r["column_name"]: r["n"] for r in
              counts.groupBy("column_name").agg(F.sum("n").alias("n")).collect()}
    places = {(name, p): (n - 1) * p for name, n in totals.items() for p in probs}
    ranks: dict[str, set[int]] = {name: set() for name in totals}
    for (name, _), place in places.items():
        ranks[name] |= {math.floor(place), math.ceil(place)}
    values = values_at_ranks(counts, ranks)

    def at(name: str, p: float) -> float:
        place = places[name, p]
        low, high = values[name, math.floor(place)], values[name, math.ceil(place)]
        return low + (high - low) * (place - math.floor(place))

    return counts.sparkSession.createDataFrame(
        [(name, *(at(name, p) for p in probs)) for name in totals],
        ", ".join(["column_name string", *(f"q{round(p * 100)} double" for p in probs)]))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type, row and column count."""
    meta = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ])
    return (df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.inline(meta), "row_count",
                      F.lit(len(df.columns)).cast("int").alias("column_count")))


def _rows_where(table: WeightedParts, condition) -> DataFrame:
    """``(column_name, n)``: the rows where ``condition(part, column)`` holds."""
    found = []
    for part in table.parts:
        own = [c for c in table.columns if c in part.columns]
        row = part.agg(*[F.coalesce(F.sum(F.when(condition(part, c), F.col(WEIGHT))), F.lit(0)).alias(f"{c}__n")
                         for c in own])
        found.append(unpivot_stats(row, own, ["n"]))
    return reduce(DataFrame.unionAll, found)


def non_null_counts(table: DataFrame | WeightedParts) -> DataFrame:
    """Non-null values per column; empty strings count as present."""
    return _rows_where(as_parts(table), lambda part, c: F.col(c).isNotNull()).select(
        "column_name", F.col("n").cast("bigint").alias("non_null_count"))


def null_counts(table: DataFrame | WeightedParts) -> DataFrame:
    """Rows where each column is null, or NaN for floating-point columns."""
    table = as_parts(table)
    return _rows_where(table, lambda part, c: ~missing(part, c)).select(
        "column_name", (F.lit(table.rows) - F.col("n")).cast("bigint").alias("null_count"))


_MOMENTS = ["count", "mean", "std", "min", "max"]


def _named(spark, columns: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def describe_numeric(table: DataFrame | WeightedParts) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column."""
    table = as_parts(table)
    columns = numeric_columns(table)
    counts = counted_values(table, columns, long_numbers)
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("m2") / (F.col("count") - 1)))
    return (_named(counts.sparkSession, columns)
            .join(F.broadcast(number_moments(counts)), "column_name", "left")
            .join(F.broadcast(exact_quantiles(counts)), "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                    std.alias("std"), "min", "q25", "q50", "q75", "max"))


def approx_describe_numeric(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric`, with quartiles from ``percentile_approx``.

    The quartiles' rank error is at most ``count / accuracy``; every other
    statistic is exact. Everything is one pass with no shuffle of rows.
    """
    columns = numeric_columns(df)
    aggs = []
    for c in columns:
        x = present_number(df, c)
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"),
                 F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"{c}__qs")]
    stats = unpivot_stats(df.agg(*aggs), columns, [*_MOMENTS, "qs"])
    return stats.select(
        "column_name", F.col("count").cast("bigint"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75"),
        "max")


def describe_all(table: DataFrame | WeightedParts) -> DataFrame:
    """Every column: count; distinct, top value and its count for non-numeric
    columns; the :func:`describe_numeric` statistics for numeric ones.

    Top-value ties go to the smallest value text.
    """
    table = as_parts(table)
    numeric = numeric_columns(table)
    counts = counted_values(table, [c for c in table.columns if c not in numeric])
    text_stats = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique_count"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("_top"),
    ).select("column_name", "count", "unique_count",
             F.col("_top.value").alias("top_value"), (-F.col("_top.neg_n")).alias("top_freq"))
    numbers = describe_numeric(table)
    out = (_named(counts.sparkSession, table.columns).join(F.broadcast(text_stats), "column_name", "left")
                .join(F.broadcast(numbers.withColumnRenamed("count", "_ncount")),
                      "column_name", "left"))
    return out.select(
        "column_name",
        F.coalesce("count", "_ncount", F.lit(0)).cast("bigint").alias("count"),
        F.col("unique_count").cast("bigint").alias("unique_count"),
        "top_value", F.col("top_freq").cast("bigint").alias("top_freq"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )
