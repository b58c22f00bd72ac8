"""Loading archives of CSV extracts into the stored tables.

For each CSV member of each archive: unpack it on an executor, read it with the table's
declared column types, drop rows with any missing field, stamp ``created_at`` and
``last_updated_at`` with the load time, and append it to the table named by the member.
Each member's outcome - rows read, rows kept, loaded or failed - goes to the load audit
with the run's start and end times.  A member that fails (its columns differ from the
target's, it cannot be read, or it holds a value that its column can't) is recorded and the
load goes on with the rest.  All good rows and the audit become visible together, at the end
of the load.

Each table's members are unpacked and then written by one Spark job, side by side.  The tables' jobs are
submitted from a small thread pool, largest table first, so that Spark runs them at the same time:
while one task unpacks a large member, the other tables are loaded.  Row counts come from
Spark observations on those jobs, so counting costs no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerlens import config
from dealerlens.ingest import store as store_mod
from dealerlens.session import scratch_path
from dealerlens.sources import archives as archives_mod
from dealerlens.sources.csv_members import problem, read_csv_inferred, read_csv_text, typed_columns

REPORT_COLUMNS = ["table_name", "rows_read", "rows_kept", "status", "run_ts"]

#: Tables whose write jobs may run at the same time.
CONCURRENT_TABLES = 8


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def load_archives(
    spark: SparkSession,
    archive_paths: DataFrame | Sequence[str],
    store: str,
    run_ts: dt.datetime,
    staging: str | None = None,
) -> DataFrame:
    """Load every CSV member of the given archives; return this run's load report.

    ``archive_paths`` is a list of paths or a DataFrame with a ``path`` column.  The report
    has one row per CSV member: ``table_name``, ``rows_read``, ``rows_kept``, ``status``
    (``loaded`` or ``failed``) and ``run_ts``.  Members are unpacked into ``staging``; without it,
    into a folder that is removed at the end of the load.
    """
    if staging is None:
        with scratch_path(spark, "staging") as folder:
            return load_archives(spark, archive_paths, store, run_ts, folder)
    started = _now()
    if not isinstance(archive_paths, DataFrame):
        archive_paths = spark.createDataFrame([(p,) for p in archive_paths], "path string")

    # One row per member: metadata only, bounded by the number of members.
    manifest = archives_mod.members(archive_paths)
    listed = manifest.orderBy("archive_path", "member_index").collect()
    if not listed:
        return _report(spark, store, run_ts, set())
    records: list[dict] = []
    tables: dict[str, list[tuple[dict, Row]]] = {}
    for m in listed:
        if m["table_name"] is None and m["error"] is None:
            continue
        rec = {
            "run_ts": run_ts, "archive": m["archive"], "member": m["member"],
            "table_name": m["table_name"], "rows_read": None, "rows_kept": 0,
            "status": "failed", "error": m["error"], "started_at": started, "run_date": run_ts.date(),
            store_mod.ARCHIVE_COLUMN: store_mod.archive_key(m["archive_path"]),
        }
        records.append(rec)
        if m["error"] is None:  # else the archive itself can't be read
            tables.setdefault(m["table_name"], []).append((rec, m))

    def load(table: str) -> None:
        recs = _unpack(spark, tables[table], manifest.schema, staging)
        if recs:
            _load_table(spark, store, table, recs, run_ts)

    with ThreadPoolExecutor(max_workers=max(1, min(CONCURRENT_TABLES, len(tables)))) as pool:
        largest_first = sorted(tables, key=lambda table: -sum(m["size"] for _, m in tables[table]))
        for future in [pool.submit(load, table) for table in largest_first]:
            future.result()

    ended = _now()
    for rec in records:
        rec["ended_at"] = ended
    store_mod.record_load(spark, store, records)
    return _report(spark, store, run_ts, {r[store_mod.ARCHIVE_COLUMN] for r in records})


def _unpack(spark: SparkSession, found: list[tuple[dict, Row]], schema: StructType, staging: str) -> list[dict]:
    """Unpack a table's members; the records of those that could be, with their folders."""
    members = spark.createDataFrame([m for _, m in found], schema)
    staged = {(r["archive_path"], r["member_index"]): r for r in archives_mod.stage_members(members, staging).collect()}
    unpacked = []
    for rec, m in found:
        stage = staged.get((m["archive_path"], m["member_index"]))
        if stage is None or stage["error"]:
            rec["error"] = stage["error"] if stage else "not staged"
        else:
            rec["_dir"] = stage["staged_dir"]
            unpacked.append(rec)
    return unpacked


def _load_table(spark, store: str, table: str, recs: list[dict], run_ts: dt.datetime) -> None:
    """Write a table's members side by side in one job; what each record says then decides what counts."""
    folders = {id(rec): rec.pop("_dir") for rec in recs}
    texts = []
    for rec in recs:
        try:
            texts.append((rec, read_csv_text(spark, [folders[id(rec)]])))
        except Exception as err:  # an unreadable member fails alone
            rec["error"] = f"{type(err).__name__}: {err}"
    target = store_mod.stored_schema(spark, store, table)
    if target is None and texts:  # a new table has the columns of its first member, typed to hold all members
        alike = [folders[id(rec)] for rec, text in texts if sorted(text.columns) == sorted(texts[0][1].columns)]
        target = read_csv_inferred(spark, alike).schema
    fitting = []
    for rec, text in texts:
        if sorted(text.columns) == sorted(target.names):
            fitting.append((rec, text))
        else:
            rec["error"] = f"columns {text.columns} differ from the target's {target.names}"
            rec["rows_read"] = text.count()
    if fitting and not _write(store, table, target, fitting, run_ts) and len(fitting) > 1:
        for member in fitting:  # the job itself failed: find out whose fault it was
            _write(store, table, target, [member], run_ts)


def _write(store: str, table: str, target: StructType, members: list[tuple[dict, DataFrame]], run_ts: dt.datetime) -> bool:
    """Write some members to a new folder; False if the job failed.

    Values that a column can't hold fail their member only: its part of the folder stays unread.
    """
    stamp = F.lit(run_ts).cast("timestamp")
    out: DataFrame | None = None
    observed = []
    for number, (_, text) in enumerate(members):
        read, kept = Observation(), Observation()
        typed = text.select(*typed_columns(target), problem(target).alias("_problem"))
        rows = (
            typed.observe(read, F.count(F.lit(1)).alias("n"), F.min("_problem").alias("problem"))
            .dropna(how="any", subset=target.names)
            .observe(kept, F.count(F.lit(1)).alias("n"))
            .select(
                *[stamp.alias(c) for c in config.AUDIT_COLUMNS], *[F.col(f"`{c}`") for c in target.names],
                F.lit(number).alias(store_mod.MEMBER_COLUMN),
            )
        )
        out = rows if out is None else out.unionByName(rows)
        observed.append((read, kept))
    folder = store_mod.new_folder(store, table)
    try:
        store_mod.write_members(out, folder)
    except Exception as err:  # the target rejected the write: record it, go on
        for rec, _ in members:
            rec["error"] = f"{type(err).__name__}: {err}"
        return False
    for number, ((rec, _), (read, kept)) in enumerate(zip(members, observed, strict=True)):
        rec["rows_read"], rec["error"] = read.get["n"], read.get["problem"]
        if rec["error"] is None:
            rec["status"], rec["rows_kept"] = "loaded", kept.get["n"]
            rec["folder"] = store_mod.member_folder(folder, number) if rec["rows_kept"] else None
    return True


def _report(spark: SparkSession, store: str, run_ts: dt.datetime, archives: set[str]) -> DataFrame:
    own = F.col(store_mod.ARCHIVE_COLUMN).isin(sorted(archives))
    return store_mod.read_audit_of(spark, store, run_ts).where(own).select(*REPORT_COLUMNS)


def load_archive(
    spark: SparkSession, archive_path: str, store: str, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Load one archive; ``run_ts`` defaults to the current time."""
    return load_archives(spark, [archive_path], store, run_ts or _now())
