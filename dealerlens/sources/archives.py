"""ZIP archives of CSV extracts: member manifests and staging on executors.

Spark's CSV reader cannot look inside a ZIP, so archives are opened by executor tasks.  The
tasks read each archive by its path (random access through Arrow's file systems, so an
archive never travels through the JVM as one value), and:

* list the members from the central directory, for the manifest;
* unpack each CSV member into a shared staging folder, one task per member, cutting it
  into parts at record boundaries (a line break in a quoted field never splits a record,
  nor does a stray quote) and repeating the header in every part.  Spark's own CSV reader then
  reads the parts in parallel.  Parts of larger members are compressed, since one task writes them
  all and would mostly wait for the storage; it compresses several at a time.

Staged files are named by archive and member position, never by the member's own name,
so no member can write outside the staging folder; members whose names try to leave it
(absolute paths, ``..`` segments, drive letters) are also marked unsafe and never loaded.
Re-running a staging task rewrites the same files, so task retries are harmless.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import sys
import zipfile
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens.sources.landing import file_system, list_files

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Target size of one staged CSV part, before compression.
PART_BYTES = 32 << 20
#: Text copied at a time.
BLOCK_BYTES = 1 << 20
#: Parts of one member that are compressed and written at the same time.
PARTS_AT_ONCE = 3
#: Members from this size on are staged compressed.
COMPRESSED_FROM = 1 << 20
#: The longest record that is looked for.
RECORD_BYTES = 64 << 20

#: A quoted field from its opening quote on, with its closing quote if it has one.
_QUOTED = re.compile(rb'(?:(?<=[,\n\r])|\A)"[^"]*+(?:""[^"]*+)*+("?)')

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType(), False),
        T.StructField("archive", T.StringType(), False),
        T.StructField("member_index", T.IntegerType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("safe", T.BooleanType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType(), False),
        T.StructField("member_index", T.IntegerType(), False),
        T.StructField("staged_dir", T.StringType(), True),
        T.StructField("parts", T.IntegerType(), True),
        T.StructField("staged_bytes", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def member_is_safe(name: str) -> bool:
    """Whether a member name stays inside the folder it is unpacked into."""
    if not name or name.startswith(("/", "\\")) or "\\" in name:
        return False
    if len(name) > 1 and name[1] == ":":
        return False
    return ".." not in name.split("/")


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {k: [] for k in MEMBER_SCHEMA.names}
        for path in batch.column("path").to_pylist():
            name = posixpath.basename(path)
            try:
                filesystem, inner = file_system(path)
                with filesystem.open_input_file(inner) as handle, zipfile.ZipFile(handle) as archive:
                    found = [
                        (path, name, index, info.filename, info.file_size, member_is_safe(info.filename), None)
                        for index, info in enumerate(archive.infolist()) if not info.is_dir()
                    ]
            except Exception as err:  # a damaged archive is reported; the others are still listed
                found = [(path, name, None, None, None, None, f"{type(err).__name__}: {err}")]
            for row in found:
                for column, value in zip(MEMBER_SCHEMA.names, row, strict=True):
                    rows[column].append(value)
        yield pa.RecordBatch.from_pydict(rows, schema=_arrow(MEMBER_SCHEMA))


def _arrow(schema: T.StructType) -> pa.Schema:
    kinds = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
             T.BooleanType: pa.bool_()}
    return pa.schema([pa.field(f.name, kinds[type(f.dataType)], f.nullable) for f in schema.fields])


def table_name_of(member: F.Column, safe: F.Column) -> F.Column:
    """The table a member loads into: for a safe ``.csv`` member, its last path segment
    with every ``.csv`` removed; NULL for anything else."""
    base = F.element_at(F.split(member, "/"), -1)
    return F.when(member.endswith(".csv") & safe, F.replace(base, F.lit(".csv"), F.lit("")))


def archive_files(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Paths of the archives under ``folder`` whose file names match ``pattern``."""
    return list_files(spark, folder, pattern).select("path")


def members(archives: DataFrame) -> DataFrame:
    """One row per file member of each archive in ``archives`` (a ``path`` column).

    Columns: ``archive_path``, ``archive`` (file name), ``member_index``, ``member`` (stored
    name with folders), ``size`` (uncompressed bytes), ``safe``, ``error`` and ``table_name``.
    An archive that can't be read has one row, with only its names and the ``error``.
    """
    paths = archives.select("path")
    # The path rows are tiny, so adaptive execution would merge them into one task and
    # open every archive serially; a fixed partition count keeps the opens parallel.
    spark = archives.sparkSession
    n = max(1, min(paths.count(), spark.sparkContext.defaultParallelism))
    listed = paths.repartition(n, "path").mapInArrow(_list_members, MEMBER_SCHEMA)
    return listed.withColumn("table_name", table_name_of(F.col("member"), F.col("safe")))


def archive_member_manifest(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """``archive``, ``member``, ``size`` and ``table_name`` of every matching archive."""
    return members(archive_files(spark, folder, pattern)).where("error IS NULL").select(
        "archive", "member", "size", "table_name"
    )


def _archive_key(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:16]


def _quoted(text: bytes) -> list[tuple[int, int]]:
    """Where the quoted fields of whole records lie; a field that isn't closed yet reaches beyond the text."""
    if b'"' not in text:
        return []
    found = []
    for field in _QUOTED.finditer(text):
        closed = field.end() < len(text) and field[1]
        found.append((field.start(), field.end() if closed else len(text) + 1))
    return found


def _first_record(text: bytes) -> int:
    """Length of the text's first record with its line end; 0 if it has no end yet."""
    at = 0
    for start, end in _quoted(text):
        if (cut := text.find(b"\n", at, start)) >= 0:
            return cut + 1
        at = end
    return text.find(b"\n", at) + 1


def _whole_records(text: bytes) -> int:
    """Length of all records of the text that have their line end."""
    limit = len(text)
    for start, end in reversed(_quoted(text)):
        if (cut := text.rfind(b"\n", end, limit)) >= 0:
            return cut + 1
        limit = start
    return text.rfind(b"\n", 0, limit) + 1


def _write_part(out, blocks: list[bytes]) -> None:
    for block in blocks:
        out.write(block)


def _copy_member(source, open_part, part_bytes: int = PART_BYTES) -> tuple[int, int]:
    """Copy CSV text from ``source``, block by block, into parts of about ``part_bytes``.

    A part ends only where a record does.  As in the CSV reader, a quote opens a field only at the
    field's beginning; elsewhere it is an ordinary character.  Every part starts with the header
    record.  Threads of their own write ``PARTS_AT_ONCE`` parts at a time, so compressing them doesn't
    hold up unpacking the next one; no more parts than that wait in memory.  Returns (parts, bytes).
    """
    block = max(1, min(part_bytes // 4, BLOCK_BYTES))
    held = b""
    while not (head := _first_record(held)) and (more := source.read(block)):
        held += more
    header, held = (held[:head], held[head:]) if head else (held, b"")
    parts, written, size, blocks = 0, 0, 0, [header]
    writing = deque()

    def finish_first() -> None:
        out, done = writing.popleft()
        done.result()
        out.close()

    with ThreadPoolExecutor(max_workers=PARTS_AT_ONCE) as writers:
        while True:
            more = source.read(block)
            held += more
            whole = _whole_records(held) if more else len(held)
            if len(held) - whole > RECORD_BYTES:
                raise ValueError(f"a record is longer than {RECORD_BYTES} bytes; a quote may not be closed")
            blocks.append(held[:whole])
            size, written, held = size + whole, written + whole, held[whole:]
            if size >= part_bytes or not more:
                if len(writing) == PARTS_AT_ONCE:
                    finish_first()
                if size or not parts:
                    out = open_part(parts)
                    writing.append((out, writers.submit(_write_part, out, blocks)))
                    parts, size, blocks = parts + 1, 0, [header]
            if not more:
                while writing:
                    finish_first()
                return parts, written


def _stager(staging: str, part_bytes: int):
    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import io

        for batch in batches:
            out = {k: [] for k in STAGED_SCHEMA.names}
            for row in batch.to_pylist():
                path, index = row["archive_path"], row["member_index"]
                folder = f"{staging}/{_archive_key(path)}/{index:06d}"
                out["archive_path"].append(path)
                out["member_index"].append(index)
                try:
                    out_fs, out_dir = file_system(folder)
                    out_fs.create_dir(out_dir, recursive=True)
                    in_fs, inner = file_system(path)
                    with in_fs.open_input_file(inner) as handle, zipfile.ZipFile(handle) as zf:
                        info = zf.infolist()[index]
                        kind = "csv.zst" if info.file_size >= COMPRESSED_FROM else "csv"  # the name decides on compression
                        with zf.open(info) as raw:
                            source = io.BufferedReader(raw, 1 << 20)
                            parts, size = _copy_member(
                                source,
                                lambda k: out_fs.open_output_stream(f"{out_dir}/part-{k:05d}.{kind}"),
                                part_bytes,
                            )
                    out["staged_dir"].append(folder)
                    out["parts"].append(parts)
                    out["staged_bytes"].append(size)
                    out["error"].append(None)
                except Exception as err:  # recorded per member, so one bad member stops nothing
                    out["staged_dir"].append(None)
                    out["parts"].append(None)
                    out["staged_bytes"].append(None)
                    out["error"].append(f"{type(err).__name__}: {err}")
            yield pa.RecordBatch.from_pydict(out, schema=_arrow(STAGED_SCHEMA))

    return stage


def stage_members(members_df: DataFrame, staging: str, part_bytes: int | None = None) -> DataFrame:
    """Unpack the loadable members (safe ``.csv`` ones) into ``staging``, one task each.

    Returns ``archive_path``, ``member_index``, ``staged_dir``, ``parts``, ``staged_bytes``
    and ``error`` per member.
    """
    spark = members_df.sparkSession
    # Member metadata only, one row per member: number the members on the driver, largest
    # first, so that each task stages exactly one member and the longest unpacking starts
    # first.  Hash partitioning would leave some tasks empty and give others several.
    size = F.col("size") if "size" in members_df.columns else F.lit(None).cast("long")
    loadable = (
        members_df.where(F.col("table_name").isNotNull())
        .select("archive_path", "member_index", size.alias("size"))
        .orderBy(F.desc_nulls_last("size"), "archive_path", "member_index")
        .collect()
    )
    slotted = spark.createDataFrame(
        [(slot, r["archive_path"], r["member_index"]) for slot, r in enumerate(loadable)],
        "stage_slot int, archive_path string, member_index int",
    )
    return slotted.repartitionById(max(1, len(loadable)), "stage_slot").mapInArrow(
        _stager(staging.rstrip("/"), part_bytes or PART_BYTES), STAGED_SCHEMA
    )
