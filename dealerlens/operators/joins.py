"""Joins whose broadcast side is size-checked.

A side is broadcast only when a bound on its size is known and fits under the session's
``spark.sql.autoBroadcastJoinThreshold``.  Otherwise the join is left to Spark: a
sort-merge join, which adaptive execution may still turn into a broadcast once it has
measured the side, and whose skewed partitions it splits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.session import fresh_path

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}

#: Bytes assumed per row and column when estimating a side from its row count.
BYTES_PER_FIELD = 16


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; negative when broadcasting is off."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([a-z]*)", raw)
    if not match:
        return 10 << 20
    return int(match.group(1)) * _UNITS.get(match.group(2), 1)


def fits_broadcast(spark: SparkSession, max_rows: int, n_columns: int) -> bool:
    """Whether a side of at most ``max_rows`` rows of ``n_columns`` may be broadcast."""
    limit = broadcast_threshold(spark)
    return limit >= 0 and max_rows * max(n_columns, 1) * BYTES_PER_FIELD <= limit


def checked_lookup(df: DataFrame, max_rows: int = config.LOOKUP_MAX_ROWS) -> DataFrame:
    """A lookup table, marked for broadcast once its row count is proven small.

    Lookups join on a few low-cardinality names, so a shuffle join would put every dealer
    of one realm into one task; within ``max_rows`` the table is always broadcast.  A
    larger table is left to Spark's join planning (sort-merge with adaptive skew splits).
    """
    if df.count() > max_rows:
        return df
    return F.broadcast(df)


def bounded_join(
    spark: SparkSession,
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str,
    right_max_rows: int | None,
) -> DataFrame:
    """Join ``right`` to ``left``, broadcasting ``right`` when its row bound fits."""
    if right_max_rows is not None and fits_broadcast(spark, right_max_rows, len(right.columns)):
        right = F.broadcast(right)
    return left.join(right, on, how)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Left join of a table with one row a key, of which there are at most ``max_rows``.

    A table that is too large to broadcast is written to the shared folder first.  Spark splits
    a hot key's rows only where the join itself shuffles both sides, and it wouldn't shuffle the
    result of an aggregation by the same key again.
    """
    spark = rows.sparkSession
    if fits_broadcast(spark, max_rows, len(per_key.columns)):
        return rows.join(F.broadcast(per_key), key, "left")
    path = fresh_path(spark, "per-key")
    per_key.write.parquet(path)
    return rows.join(spark.read.schema(per_key.schema).parquet(path), key, "left")


def split_rows(df: DataFrame, test) -> tuple[DataFrame, DataFrame]:
    """Rows where ``test`` is true, and all other rows (false or NULL).

    A job whose per-row value is non-zero only on rows passing a selective test (a recent
    date) joins only those rows; the rest take their default without any join, so a join
    that cannot be broadcast shuffles only the selected rows.
    """
    return df.where(test), df.where(~F.coalesce(test, F.lit(False)))
