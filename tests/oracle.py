"""Compare a Spark result with DuckDB running a job's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("shop_orders", "customers", "order_items", "order_payments", "order_reviews",
          "products", "sellers", "geolocation", "category_names")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("s", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v[1]) if v[0] != "f" else round(v[1], 6))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" and b[0] == "f":
        if math.isnan(a[1]) or math.isnan(b[1]):
            return math.isnan(a[1]) and math.isnan(b[1])
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(None if r[c] is None else _norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(None if r[i] is None else _norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(spark_df, con, sql, columns=None, rel=1e-9):
    columns = columns or spark_df.columns
    got = sorted(rows_of_spark(spark_df, columns), key=_key)
    want = sorted(rows_of_duck(con, sql, columns), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} duckdb {bad[0][1]}"
