"""Summaries of what the stored tables hold, per load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.ingest.store import read_stored


def reload_summary(
    spark: SparkSession,
    store: str,
    tables: Sequence[str],
    first_ts: dt.datetime,
    second_ts: dt.datetime,
) -> DataFrame:
    """Per table: rows stored, rows of each of two loads, and distinct rows ignoring stamps.

    After loading the same archive twice, ``rows_first`` and ``rows_second`` each equal the
    archive's complete rows, ``rows_stored`` is their sum, and ``distinct_rows`` equals the
    distinct complete source rows: the second load appended, it replaced nothing.
    """
    parts = []
    for table in tables:
        df = read_stored(spark, store, table)
        own = [c for c in df.columns if c not in config.AUDIT_COLUMNS]
        counts = df.agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows_stored"),
            F.count_if(F.col("created_at") == F.lit(first_ts)).alias("rows_first"),
            F.count_if(F.col("created_at") == F.lit(second_ts)).alias("rows_second"),
        )
        distinct = (
            df.select(*own)
            .distinct()
            .agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("distinct_rows"))
        )
        parts.append(counts.join(distinct, "table_name"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_counts(spark: SparkSession, store: str, tables: Sequence[str]) -> DataFrame:
    """Per table: rows stored and the number of loads (distinct load times) they came from."""
    parts = [
        read_stored(spark, store, t).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("rows_stored"),
            F.count_distinct("created_at").alias("loads"),
        )
        for t in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
