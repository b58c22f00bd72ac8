"""Records that decide which written folders count.

Jobs write their rows to new folders, which nobody reads until a record names them.  The rows of
one record go to a log as a single file, so they appear together or not at all, whatever stops a
job half-way.  A later record of the same key takes the place of an earlier one.  No folder is
changed or removed, so a DataFrame returned before still reads what it did.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AT = "recorded_at"


def _with_time(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(_AT, T.LongType(), False)])


def record(spark: SparkSession, log: str, schema: T.StructType, rows: Sequence[tuple]) -> None:
    """Add the rows of one record to the log, all at once."""
    now = time.time_ns()
    stamped = spark.createDataFrame([(*row, now) for row in rows], _with_time(schema))
    stamped.coalesce(1).write.mode("append").parquet(log)


def recorded(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame | None:
    """All rows of the log with the time of their record; None if there is no log."""
    try:
        return spark.read.schema(_with_time(schema)).parquet(log)
    except AnalysisException:
        return None


def latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of each key's last record."""
    last = F.max(_AT).over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where(F.col(_AT) == F.col("_last")).drop("_last", _AT)
