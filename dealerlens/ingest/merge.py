"""Merging archives into the stored tables: changed rows are updated in place, known rows aren't stored again.

An archive is loaded beside the store first, so its members are unpacked, typed and judged as in
any other load.  Then each table takes over what is new:

* tables whose first column is a key are written anew with the archive's rows in place of the
  stored ones, and only if anything differs;
* all other tables gain a folder with the rows they don't hold yet, and their stored rows are
  read once but never written again.

One record makes all tables' changes visible together.  A merge that was stopped can be run
again, and merging an archive twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens import config
from dealerlens.ingest import store as store_mod
from dealerlens.ingest.load import CONCURRENT_TABLES, load_archives
from dealerlens.session import scratch_path


class Merged(NamedTuple):
    """What a merge does to one table; ``folder`` takes the place of the ``replaced`` ones."""

    table: str
    added: int
    updated: int
    after: int
    folder: str
    replaced: list[str]


def merge_archives(spark: SparkSession, archive_paths: Sequence[str], store: str, run_ts: dt.datetime) -> DataFrame:
    """Merge the CSV members of some archives; per table: ``rows_added``, ``rows_updated``, ``rows_after``.

    Rows with a missing field are left out.  An updated row keeps its ``created_at``; its
    ``last_updated_at``, and both stamps of an added row, become ``run_ts``.  Text counts as equal
    only if every character is.  Of several different rows with one key, the greatest counts.
    Nothing is deleted.  Each member's outcome goes to the store's load audit.  Only declared
    tables can be merged; members of others are recorded as failed.
    """
    with scratch_path(spark, "merge") as beside:
        return _merge_loaded(spark, archive_paths, beside, store, run_ts)


def _merge_loaded(spark: SparkSession, archive_paths: Sequence[str], beside: str, store: str, run_ts: dt.datetime) -> DataFrame:
    load_archives(spark, archive_paths, beside, run_ts)
    audit = [r.asDict() for r in store_mod.read_audit(spark, beside).collect()]
    tables = sorted({r["table_name"] for r in audit if r["status"] == "loaded"} & set(config.TABLE_SCHEMAS))

    def merge(table: str) -> Merged:
        incoming = store_mod.read_stored(spark, beside, table).drop(*config.AUDIT_COLUMNS).distinct()
        return (_merge_keyed if table in config.KEYED_TABLES else _merge_new)(spark, store, table, incoming, run_ts)

    with ThreadPoolExecutor(max_workers=CONCURRENT_TABLES) as pool:
        merged = list(pool.map(merge, tables))
    store_mod.record_rewrites(spark, store, [(m.table, m.folder, m.replaced) for m in merged if m.added or m.updated])
    for r in audit:
        # Under a name of its own, so that it takes no earlier load's place in the audit.
        r |= {"folder": None, store_mod.ARCHIVE_COLUMN: f"merge-{r[store_mod.ARCHIVE_COLUMN]}"}
        if r["status"] == "loaded" and r["table_name"] not in tables:
            r |= {"status": "failed", "rows_kept": 0, "error": "only declared tables can be merged"}
    store_mod.record_load(spark, store, audit)
    return spark.createDataFrame(
        [(m.table, m.added, m.updated, m.after) for m in merged],
        "table_name string, rows_added long, rows_updated long, rows_after long",
    )


def _stored(spark: SparkSession, store: str, table: str) -> tuple[DataFrame, list[str]]:
    """A table's rows and the folders they lie in; a store may still be empty."""
    folders = store_mod.visible_folders(spark, store, table)
    schema = T.StructType(store_mod.audit_fields() + config.TABLE_SCHEMAS[table].fields)
    return (spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)), folders


def _merge_keyed(spark: SparkSession, store: str, table: str, incoming: DataFrame, run_ts: dt.datetime) -> Merged:
    stored, folders = _stored(spark, store, table)
    key, *others = incoming.columns
    created, updated = config.AUDIT_COLUMNS
    latest = incoming.groupBy(key).agg(F.max(F.struct(*others)).alias("_new"))
    known = stored.select(key, F.struct(*others).alias("_old"), created, updated, F.lit(True).alias("_known"))
    now = F.lit(run_ts).cast("timestamp")
    added = F.col("_known").isNull()
    changed = ~added & F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))
    row = F.coalesce("_new", "_old")
    seen, folder = Observation(), store_mod.new_folder(store, table)
    (
        known.join(latest, key, "full")
        .observe(seen, F.count_if(added).alias("added"), F.count_if(changed).alias("updated"), F.count(F.lit(1)).alias("after"))
        .select(
            F.when(added, now).otherwise(F.col(created)).alias(created),
            F.when(added | changed, now).otherwise(F.col(updated)).alias(updated),
            key, *[row[name].alias(name) for name in others],
        )
        .write.parquet(folder)
    )
    return Merged(table, seen.get["added"], seen.get["updated"], seen.get["after"], folder, folders)


def _merge_new(spark: SparkSession, store: str, table: str, incoming: DataFrame, run_ts: dt.datetime) -> Merged:
    stored, _ = _stored(spark, store, table)
    now = F.lit(run_ts).cast("timestamp")
    seen, folder = Observation(), store_mod.new_folder(store, table)
    (
        incoming.join(stored, incoming.columns, "left_anti")
        .observe(seen, F.count(F.lit(1)).alias("added"))
        .select(*[now.alias(name) for name in config.AUDIT_COLUMNS], *incoming.columns)
        .write.parquet(folder)
    )
    return Merged(table, seen.get["added"], 0, stored.count() + seen.get["added"], folder, [])
