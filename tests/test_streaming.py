"""The landing-folder stream: each archive loaded once across a stop and restart.

All rows below are made up for the test.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import zipfile

from pyspark.sql import functions as F

from dealerlens.ingest.store import read_audit, read_stored
from dealerlens.streaming.landing import _batch_load_time, landing_stream


def archive(folder: str, name: str, first_id: int) -> str:
    path = os.path.join(folder, name)
    rows = "".join(f"{i},Rep {i}\n" for i in range(first_id, first_id + 3))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("rep_master.csv", "rep_id,rep_name\n" + rows + f"{first_id + 3},\n")
        zf.writestr("category.csv", f"id,name\n{first_id},Cat {first_id}\n")
    return path


def test_each_archive_once_across_restart(spark):
    work = tempfile.mkdtemp(prefix="dealerlens-stream-")
    made = os.path.join(work, "made")
    os.makedirs(made)
    landing, store, checkpoint = (os.path.join(work, d) for d in ("landing", "store", "chk"))
    os.makedirs(landing)
    with open(os.path.join(landing, "readme.txt"), "w") as fh:
        fh.write("not an archive")
    for k in (1, 2):
        shutil.copy(archive(made, f"a{k}.zip", 10 * k), landing)
    landing_stream(spark, landing, store, checkpoint).awaitTermination()
    shutil.copy(archive(made, "a3.zip", 30), landing)
    landing_stream(spark, landing, store, checkpoint).awaitTermination()
    # Run again with nothing new: nothing is loaded twice.
    landing_stream(spark, landing, store, checkpoint).awaitTermination()

    audit = read_audit(spark, store)
    keys = [(r["archive"], r["table_name"]) for r in audit.collect()]
    assert sorted(keys) == sorted((f"a{k}.zip", t) for k in (1, 2, 3) for t in ("rep_master", "category"))
    reps = read_stored(spark, store, "rep_master")
    assert sorted(r["rep_id"] for r in reps.collect()) == [10, 11, 12, 20, 21, 22, 30, 31, 32]
    assert reps.select("created_at").distinct().count() == 3
    assert audit.where(F.col("table_name") == "rep_master").agg(F.sum("rows_read")).first()[0] == 12


def test_replayed_batch_reuses_its_load_time(spark):
    store = tempfile.mkdtemp(prefix="dealerlens-ledger-")
    first = _batch_load_time(spark, store, "stream-a", 4)
    assert _batch_load_time(spark, store, "stream-a", 4) == first
    assert _batch_load_time(spark, store, "stream-b", 4) is not None
