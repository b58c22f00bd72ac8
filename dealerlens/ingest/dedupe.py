"""Removing repeated rows from the stored tables.

Archives that were loaded more than once leave copies of their rows, equal in everything but
the load stamps.  A table is written anew without them and then takes the place of its earlier
parts in one record: a stop before it changes nothing, and rows of loads that end meanwhile stay.
Several tables are written side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.ingest import store as store_mod
from dealerlens.ingest.load import CONCURRENT_TABLES


class Deduped(NamedTuple):
    """A table's rows before and after; if there were repeated ones, ``folder`` takes the place of the ``replaced`` ones."""

    table: str
    before: int
    after: int
    folder: str = ""
    replaced: Sequence[str] = ()


def dedupe_table(spark: SparkSession, store: str, table: str) -> tuple[int, int]:
    """Keep each distinct row of a stored table once; return its rows before and after.

    The row kept has the earliest ``created_at`` and the latest ``last_updated_at`` of its copies.
    Text counts as equal only if every character is.  Rows that differ in any column stay.
    A load that is re-run later with its old load time stores its rows again.
    """
    found = _write_distinct(spark, store, table)
    _record(spark, store, found)
    return found.before, found.after


def _record(spark: SparkSession, store: str, found: Deduped) -> None:
    if found.after < found.before:
        store_mod.record_rewrite(spark, store, found.table, found.folder, found.replaced)


def _write_distinct(spark: SparkSession, store: str, table: str) -> Deduped:
    """Write each distinct row of a table once to a new folder, which nothing reads yet."""
    folders = store_mod.visible_folders(spark, store, table)
    rows = store_mod.read_stored(spark, store, table)
    if not folders:
        return Deduped(table, 0, 0)
    created, updated = config.AUDIT_COLUMNS
    own = [c for c in rows.columns if c not in config.AUDIT_COLUMNS]
    distinct = rows.groupBy(*own).agg(
        F.min(created).alias(created), F.max(updated).alias(updated), F.count(F.lit(1)).alias("_copies")
    )
    seen = Observation()
    counted = distinct.observe(seen, F.sum("_copies").alias("before"), F.count(F.lit(1)).alias("after"))
    folder = store_mod.new_folder(store, table)
    counted.select(*rows.columns).write.parquet(folder)
    return Deduped(table, seen.get["before"] or 0, seen.get["after"], folder, folders)


def dedupe_store(spark: SparkSession, store: str, tables: Sequence[str]) -> DataFrame:
    """Remove repeated rows from several tables: ``table_name``, ``rows_before``, ``rows_after``, ``rows_removed``."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_TABLES) as pool:
        found = []
        for deduped in pool.map(lambda table: _write_distinct(spark, store, table), dict.fromkeys(tables)):
            _record(spark, store, deduped)  # here and not in the pool: records are written one at a time
            found.append(deduped)
    return spark.createDataFrame(
        [(d.table, d.before, d.after, d.before - d.after) for d in found],
        "table_name string, rows_before long, rows_after long, rows_removed long",
    )
