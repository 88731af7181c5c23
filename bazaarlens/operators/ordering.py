"""Order-dependent operators: global positions, first and last rows.

A global ``row_number()`` window without a partition runs in one task. Here a
position is computed in value-range buckets instead: approximate quantiles of
the leading sort key cut the rows into buckets that are ordered like the sort
key, rows are numbered within their bucket in parallel, and each bucket adds the
row count of the buckets before it. The result equals the global row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_column(name: str, ascending: bool = True, nulls_last: bool = False) -> Column:
    c = F.col(name)
    if ascending:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def positions(df: DataFrame, order: Sequence[tuple[str, bool, bool]], alias: str = "position",
              buckets: int = 64) -> DataFrame:
    """Add ``alias`` = 1-based position of each row in ``order``.

    ``order`` lists ``(column, ascending, nulls_last)``; the first column must be
    numeric. Rows that tie on every order column get distinct positions in an
    arbitrary order, so make the order total for a fixed result. ``df`` is read
    three times; stage it first if it is expensive.
    """
    lead, asc, nulls_last = order[0]
    x = F.col(lead).cast("double")
    key = x if asc else -x
    probs = [i / buckets for i in range(1, buckets)]
    # At most ``buckets - 1`` doubles reach the driver.
    splits = df.select(F.percentile_approx(key, probs, 1000).alias("s")).first()[0] or []
    split_array = F.array(*[F.lit(float(v)) for v in splits]) if splits else \
        F.array().cast("array<double>")
    null_bucket = F.lit(buckets if nulls_last else -1)
    bucket = F.when(key.isNull(), null_bucket).otherwise(
        F.coalesce(F.size(F.filter(split_array, lambda s: s < key)), F.lit(0)))
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*[sort_column(*o) for o in order])
    return (tagged.withColumn("_rn", F.row_number().over(within))
                  .join(F.broadcast(offsets), "_bucket")
                  .withColumn(alias, (F.col("_offset") + F.col("_rn")).cast("bigint"))
                  .drop("_bucket", "_rn", "_offset"))


def head(df: DataFrame, order: Sequence[Column], n: int = 5, alias: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, with their position 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(alias, F.row_number().over(Window.orderBy(*order)).cast("int"))


def tail(df: DataFrame, order: Sequence[tuple[str, bool, bool]], n: int = 5,
         alias: str = "position") -> DataFrame:
    """The last ``n`` rows in ``order``, numbered 1..n in forward order."""
    backwards = [sort_column(c, not asc, not nulls_last) for c, asc, nulls_last in order]
    forwards = [sort_column(c, asc, nulls_last) for c, asc, nulls_last in order]
    last = df.orderBy(*backwards).limit(n)
    return last.withColumn(alias, F.row_number().over(Window.orderBy(*forwards)).cast("int"))
