"""Parquet tables with declared schemas.

A table is read with the column names and types of its description. A missing
column or a column of another type fails the read instead of being silently
filled with nulls or coerced; the check compares the file's own schema, which
costs a footer read, not a scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table, checked against its declared schema."""
    declared = schema if schema is not None else TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    check_schema(df.schema, declared, name)
    return df.select(*[F.col(f.name) for f in declared.fields])


def load_tables(spark: SparkSession, tables_dir: str, names=None,
                register: bool = True) -> dict[str, DataFrame]:
    """Read the named tables (all nine by default) and register each as a temp view."""
    out = {}
    for name in names if names is not None else TABLES:
        df = read_table(spark, tables_dir, name)
        if register:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (all rows) and column_count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def sql_select(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run a Spark SQL query over DataFrames that it names in braces, such as ``{orders}``.

    The session's own views are left alone; the plan stays lazy, and Catalyst
    optimises it together with the frames' own plans.
    """
    return spark.sql(query, **frames)
