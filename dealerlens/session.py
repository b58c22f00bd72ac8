"""Where jobs keep intermediate and output data.

Jobs that materialise data (the ordered billing scan, staged archive members, feature
tables written by the convenience runners) keep it under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting gets a fresh folder of
its own, so that tests and laptops work without configuration.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from dealerlens.sources.landing import file_system

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set one only in local mode."""
    base = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="dealerlens-")
        spark.conf.set(_CHECKPOINT_CONF, base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_root(spark), "dealerlens", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing path below the shared folder, unique to this call."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


@contextlib.contextmanager
def scratch_path(spark: SparkSession, *parts: str) -> Iterator[str]:
    """A new path below the shared folder for files that only one job needs; they are removed when it ends."""
    path = fresh_path(spark, *parts)
    try:
        yield path
    finally:
        system, folder = file_system(path)
        with contextlib.suppress(OSError):  # nothing was written, or it stays until old folders expire
            system.delete_dir(folder)
