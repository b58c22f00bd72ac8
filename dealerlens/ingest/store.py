"""The stored tables an archive load appends to.

A *store* is a folder with one folder per table.  Every row carries the audit columns
``created_at`` and ``last_updated_at`` in front of the table's own columns.  Each write goes to
a new folder below its table, with a part for every archive member, and the load audit says
which of those parts count:

* a load's audit is one record, so its members become visible together with their report;
* a member that failed, or a load that was stopped, leaves parts that nothing reads;
* a load that is re-run with the same load time takes the place of its earlier record, and a
  load with a new load time adds to what is there.

Rewrites of a table (see :mod:`dealerlens.ingest.dedupe` and :mod:`dealerlens.ingest.merge`) are recorded in the same way.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens import config
from dealerlens.commits import latest, record, recorded

AUDIT_TABLE = "_load_audit"
REWRITES_TABLE = "_rewrites"

#: Column naming the archive of an audit row, however its path is written.
ARCHIVE_COLUMN = "loaded_archive"
#: Partition column that keeps the members of one write apart; no part of what a table returns.
MEMBER_COLUMN = "loaded_member"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType(), False),
        T.StructField("archive", T.StringType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_kept", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("ended_at", T.TimestampType(), True),
        T.StructField("run_date", T.DateType(), False),
        T.StructField(ARCHIVE_COLUMN, T.StringType(), True),
        T.StructField("folder", T.StringType(), True),
    ]
)

REWRITES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("replaced", T.ArrayType(T.StringType()), False),
    ]
)


def table_location(store: str, table: str) -> str:
    """The folder holding ``table`` in ``store``."""
    return f"{store.rstrip('/')}/{table}"


def audit_fields() -> list[T.StructField]:
    """The two load-time stamp columns every stored row carries."""
    return [T.StructField(name, T.TimestampType(), True) for name in config.AUDIT_COLUMNS]


def visible_folders(spark: SparkSession, store: str, table: str) -> list[str]:
    """Where the rows that ``table`` holds now lie: a path for each member or rewrite."""
    own = F.col("table_name") == table
    loaded = read_audit(spark, store).where(own & F.col("folder").isNotNull()).select("folder")
    folders = {r["folder"] for r in loaded.collect()}
    rewrites = recorded(spark, table_location(store, REWRITES_TABLE), REWRITES_SCHEMA)
    for r in [] if rewrites is None else rewrites.where(own).orderBy("recorded_at").collect():
        folders = folders - set(r["replaced"]) | {r["folder"]}
    return sorted(folders)


def stored_schema(spark: SparkSession, store: str, table: str) -> T.StructType | None:
    """The table's own columns (audit columns excluded), from its declaration or its files."""
    declared = config.TABLE_SCHEMAS.get(table)
    folders = [] if declared else visible_folders(spark, store, table)
    if not folders:
        return declared
    found = spark.read.parquet(folders[0]).schema
    return T.StructType([f for f in found.fields if f.name not in config.AUDIT_COLUMNS])


def read_stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A stored table with its audit columns first, typed as declared.

    A declared table that no load has stored rows of is empty; a store that doesn't exist is an error.
    """
    own = stored_schema(spark, store, table)
    if own is None:
        raise ValueError(f"table {table} is neither stored nor declared")
    full = T.StructType(audit_fields() + own.fields)
    folders = visible_folders(spark, store, table)
    if folders:
        return spark.read.schema(full).parquet(*folders)
    spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(store)  # fails without a store
    return spark.createDataFrame([], full)


def new_folder(store: str, table: str) -> str:
    """A folder below the table that no other write uses."""
    return f"{table_location(store, table)}/write={uuid.uuid4().hex}"


def write_members(rows: DataFrame, folder: str) -> None:
    """Write rows with ``MEMBER_COLUMN`` to a new folder, a part for each member.  Nothing reads them yet."""
    rows.write.partitionBy(MEMBER_COLUMN).parquet(folder)


def member_folder(folder: str, member: int) -> str:
    """Where ``write_members`` puts one member's rows."""
    return f"{folder}/{MEMBER_COLUMN}={member}"


def archive_key(path: str) -> str:
    """A short name for an archive's path, the same however a local path is written."""
    return "a" + hashlib.sha1(re.sub(r"^file:/+", "/", path).encode()).hexdigest()[:16]


def record_load(spark: SparkSession, store: str, records: Sequence[dict]) -> None:
    """Record a load: its report, and with it the parts of the tables that count from now on.

    Each archive's rows take the place of an earlier record with the same load time.
    """
    if records:
        rows = [tuple(r.get(f) for f in AUDIT_SCHEMA.names) for r in records]
        record(spark, table_location(store, AUDIT_TABLE), AUDIT_SCHEMA, rows)


def record_rewrite(spark: SparkSession, store: str, table: str, folder: str, replaced: Sequence[str]) -> None:
    """Let ``folder`` take the place of other folders of the table; loads recorded meanwhile stay."""
    record_rewrites(spark, store, [(table, folder, list(replaced))])


def record_rewrites(spark: SparkSession, store: str, rewrites: Sequence[tuple[str, str, list[str]]]) -> None:
    """Record (table, new folder, replaced folders) of several tables, which change together."""
    if rewrites:
        record(spark, table_location(store, REWRITES_TABLE), REWRITES_SCHEMA, rewrites)


def read_audit(spark: SparkSession, store: str) -> DataFrame:
    """The store's load report, all runs."""
    rows = recorded(spark, table_location(store, AUDIT_TABLE), AUDIT_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return latest(rows, ["run_ts", ARCHIVE_COLUMN])


def read_audit_of(spark: SparkSession, store: str, run_ts: dt.datetime) -> DataFrame:
    """The load report of one run."""
    return read_audit(spark, store).where(F.col("run_ts") == F.lit(run_ts))
