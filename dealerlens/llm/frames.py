"""Helpers that the corpus operators share: tables in the shared folder and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps don't recompute it."""
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_start(df: DataFrame, group: list[str], order: str, size: Column, name: str, chunks: int) -> DataFrame:
    """Add the total size of the rows before each row of its group, in `order`.

    Rows of a group are first dealt to `chunks` chunks by a hash of `order`, so one group that
    holds most rows is still spread: a row's start is the total of the chunks before its own
    plus the running total inside it.  `df` is read twice; pass a stored table.
    """
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(order), F.lit(chunks)).cast("int")).withColumn("_size", size)
    key = [*group, "_chunk"]
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_starts = (
        dealt.groupBy(*key)
        .agg(F.sum("_size").alias("_total"))
        .select(*[F.col(c).alias(f"_key_{c}") for c in key], F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = dealt.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key]
    joined = rows.join(chunk_starts, same)
    return joined.select(*df.columns, (F.col("_before") + F.col("_inside")).alias(name))
