"""Listing a landing folder: every file below it, at any depth, with its size.

Spark's own file source leaves out names that start with ``_`` or ``.``, so folders are listed
through their file system.  One task lists the root, then each of its folders is listed by a
task of its own; names and sizes stay on the executors.
"""

from __future__ import annotations

import fnmatch
import posixpath
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTED = "path string, name string, is_file boolean, length long, modificationTime timestamp"
#: Files per batch that a task hands on.
_BATCH = 10_000


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path within it, in which any character may stand."""
    scheme, found, rest = uri.partition(":")
    if not found or "/" in scheme or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if scheme == "file" else uri
    authority, _, inner = rest.removeprefix("//").partition("/")
    system, base = fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{authority}/")
    return system, posixpath.join(base, inner)


def _children(system: fs.FileSystem, folder: str, below: str, deep: bool) -> Iterator[tuple]:
    """What a folder holds, named relative to the root: `below` is the folder's own such name."""
    base = folder.rstrip("/") + "/"
    for info in system.get_file_info(fs.FileSelector(folder or "/", recursive=deep)):
        name = below + info.path.removeprefix(base).lstrip("/")
        yield name, info.type != fs.FileType.Directory, info.size, info.mtime


def _lister(root: str, deep: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                system, base = file_system(root)
                folder = posixpath.join(base, name) if name else base
                found = list(_children(system, folder, f"{name}/" if name else "", deep))
                for at in range(0, len(found), _BATCH):
                    names, files, sizes, times = zip(*found[at : at + _BATCH], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f"{root.rstrip('/')}/{x}" for x in names]), pa.array(names), pa.array(files),
                         pa.array(sizes, pa.int64()), pa.array(times, pa.timestamp("us", tz="UTC"))],
                        names=["path", "name", "is_file", "length", "modificationTime"],
                    )

    return rows


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root``: ``path``, ``name`` relative to the root, ``length`` and ``modificationTime``.

    ``glob`` is a shell pattern for the last part of the name.  Hidden files count, contents are
    never read, and an empty folder gives no rows.
    """
    top = spark.createDataFrame([("",)], "name string").coalesce(1).mapInArrow(_lister(root, False), LISTED)
    folders = top.where("NOT is_file").select("name")
    spread = folders.repartition(spark.sparkContext.defaultParallelism, "name")
    files = top.union(spread.mapInArrow(_lister(root, True), LISTED)).where("is_file").drop("is_file")
    if glob:
        files = files.where(F.element_at(F.split("name", "/"), -1).rlike(fnmatch.translate(glob).replace(r"\Z", r"\z")))
    return files


def landing_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: ``path`` relative to it with ``/``, and ``length``."""
    return list_files(spark, root).select(F.col("name").alias("path"), "length")
