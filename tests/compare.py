"""Order-insensitive comparison of a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

DEALER_TABLES = (
    "realm_type", "category", "manager_master", "dealer_master", "rep_master",
    "dealer_rep_manager_mapping", "ads_data", "dealer_activity", "billing_data",
    "omniture_data", "co_op_data", "rep_assignment_history",
)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each dealer table of ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os

    for name in DEALER_TABLES:
        if os.path.exists(f"{root}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    """Rows as tuples of comparable values, sorted."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None if the results match as multisets of rows, else a short description."""
    columns, expected = duck_rows(con, sql)
    if list(spark_df.columns) != list(columns):
        return f"columns differ: {spark_df.columns} vs {columns}"
    got = normalised(spark_rows(spark_df))
    want = normalised(expected)
    if got == want:
        return None
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"{len(got)} rows vs {len(want)}; extra {extra}; missing {missing}"
