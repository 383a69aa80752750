"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["departments", "categories", "products", "customers", "shop_orders", "order_items",
          "order_details", "customer_lines", "events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(one) for one in v)
    if isinstance(v, dict):
        return tuple(norm(one) for one in v.values())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(v) for v in r) for r in res.fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    if ordered:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected), (
            f"{len(got)} rows vs {len(expected)}; only in spark: "
            f"{list((Counter(got) - Counter(expected)).items())[:5]}; only in sql: "
            f"{list((Counter(expected) - Counter(got)).items())[:5]}")
