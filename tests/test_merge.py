"""Merging archives into stored tables.  All rows below are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlsplit

from dealerlens.ingest.load import load_archives
from dealerlens.ingest.merge import merge_archives
from dealerlens.ingest.store import read_audit, read_stored
from dealerlens.session import shared_path
from tests.test_ingest import build

RUNS = [dt.datetime(2025, 11, day, 2) for day in (3, 4, 5)]
ADS, REPS = "ad_id,dealer_id,photo_count,create_date\n", "rep_id,rep_name\n"


def stored(spark, store, table):
    return sorted((r[0].day, r[1].day, *r[2:4]) for r in read_stored(spark, store, table).collect())


def archive(tmp_path, name, ads, reps):
    folder = tmp_path / name
    folder.mkdir()
    return build(str(folder), members=[("ads_data.csv", ADS + ads), ("rep_master.csv", REPS + reps), ("other.csv", "a,b\n1,2\n")])


def test_changed_rows_are_updated_and_known_rows_stay_single(spark, tmp_path):
    store = str(tmp_path / "store")
    first = archive(tmp_path, "first", "1,1,5,2025-05-01\n1,1,5,2025-05-01\n2,1,6,2025-05-01\n", "1,Ann\n2,Bo\n3,Cy\n")
    later = archive(tmp_path, "later", "1,1,5,2025-05-01\n2,1,7,2025-05-01\n3,1,,2025-05-01\n", "1,Ann\n2,bo\n3,\n4,Di\n4,Du\n")
    counts = [sorted(map(tuple, merge_archives(spark, [path], store, run).collect())) for path, run in zip((first, later, later), RUNS, strict=True)]
    assert counts == [
        [("ads_data", 2, 0, 2), ("rep_master", 3, 0, 3)],
        [("ads_data", 1, 0, 3), ("rep_master", 1, 1, 4)],
        [("ads_data", 0, 0, 3), ("rep_master", 0, 0, 4)],
    ]
    assert stored(spark, store, "rep_master") == [(3, 3, 1, "Ann"), (3, 3, 3, "Cy"), (3, 4, 2, "bo"), (4, 4, 4, "Du")]
    assert stored(spark, store, "ads_data") == [(3, 3, 1, 1), (3, 3, 2, 1), (4, 4, 2, 1)]
    audit = read_audit(spark, store)
    assert audit.count() == 9 and {r["table_name"] for r in audit.where("status = 'failed'").collect()} == {"other"}


def test_a_merge_takes_no_loads_place(spark, tmp_path):
    store = str(tmp_path / "store")
    path = archive(tmp_path, "one", "1,1,5,2025-05-01\n", "1,Ann\n")
    load_archives(spark, [path], store, RUNS[0])
    counts = merge_archives(spark, [path], store, RUNS[0]).collect()
    assert sorted(map(tuple, counts)) == [("ads_data", 0, 0, 1), ("rep_master", 0, 0, 1)]
    assert len(stored(spark, store, "ads_data")) == len(stored(spark, store, "rep_master")) == 1


def test_nothing_but_the_store_stays_on_disk(spark, tmp_path):
    path = archive(tmp_path, "first", "1,1,5,2025-05-01\n", "1,Ann\n")
    shared = urlsplit(shared_path(spark)).path

    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(shared) for name in names}

    before = files()
    load_archives(spark, [path], str(tmp_path / "loaded"), RUNS[0])
    merge_archives(spark, [path], str(tmp_path / "merged"), RUNS[0])
    assert files() == before
    for store in ("loaded", "merged"):
        assert stored(spark, str(tmp_path / store), "rep_master") == [(3, 3, 1, "Ann")]
