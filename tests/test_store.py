"""What counts in a store: members side by side, records that replace, and rewrites.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from unittest import mock

import pytest
from pyspark.sql import functions as F

from dealerlens.ingest import store as store_mod
from dealerlens.ingest.dedupe import dedupe_store
from dealerlens.ingest.load import load_archives
from dealerlens.ingest.store import read_audit, read_stored
from dealerlens.sources import archives
from tests.test_ingest import build, report_of

RUNS = [dt.datetime(2025, 11, day, 2) for day in (3, 4, 5)]
HEAD = "ad_id,dealer_id,photo_count,create_date\n"


def ads_of(spark, store):
    return sorted(r["ad_id"] for r in read_stored(spark, store, "ads_data").collect())


def test_good_members_of_a_table_all_stay_beside_a_bad_one(spark, tmp_path):
    store = str(tmp_path / "store")
    members = [
        ("a/ads_data.csv", HEAD + "1,1,5,2025-05-01\n2,1,6,2025-05-01\n"),
        ("b/ads_data.csv", HEAD + "3,1,7,2025-05-02\n4,,7,2025-05-02\n"),
        ("c/ads_data.csv", HEAD + "5,1,8,2025-05-03\n6,1,many,2025-05-03\n"),
        ("d/ads_data.csv", "ad_id,note\n7,x\n"),
    ]
    load_archives(spark, [build(str(tmp_path), members=members)], store, RUNS[0])
    assert ads_of(spark, store) == [1, 2, 3]
    audit = {r["member"]: (r["rows_read"], r["rows_kept"], r["status"]) for r in read_audit(spark, store).collect()}
    assert audit == {
        "a/ads_data.csv": (2, 2, "loaded"), "b/ads_data.csv": (2, 1, "loaded"),
        "c/ads_data.csv": (2, 0, "failed"), "d/ads_data.csv": (1, 0, "failed"),
    }


def test_a_failed_job_is_repeated_member_by_member(spark, tmp_path):
    store, write = str(tmp_path / "store"), store_mod.write_members

    def rejecting(rows, folder):
        if rows.where("ad_id = 3").count():
            raise OSError("made up: the target rejects row 3")
        write(rows, folder)

    members = [(f"{k}/ads_data.csv", HEAD + f"{k},1,5,2025-05-01\n") for k in range(1, 5)]
    with mock.patch.object(store_mod, "write_members", rejecting):
        load_archives(spark, [build(str(tmp_path), members=members)], store, RUNS[0])
    assert ads_of(spark, store) == [1, 2, 4]
    assert read_audit(spark, store).where("error LIKE '%rejects row 3%' AND status = 'failed'").count() == 1


def test_a_stopped_load_shows_nothing_and_a_rerun_everything(spark, tmp_path):
    store, archive = str(tmp_path / "store"), build(str(tmp_path))
    load_archives(spark, [archive], store, RUNS[0])
    before = read_stored(spark, store, "category")
    with mock.patch.object(store_mod, "record_load", side_effect=KeyboardInterrupt), pytest.raises(KeyboardInterrupt):
        load_archives(spark, [archive], store, RUNS[1])
    assert read_stored(spark, store, "category").count() == 2
    for _ in range(2):
        load_archives(spark, [archive], store, RUNS[1])
    assert read_stored(spark, store, "category").count() == 4
    assert before.count() == 2


def test_new_tables_take_types_that_hold_all_members(spark, tmp_path):
    store = str(tmp_path / "store")
    members = [("x/codes.csv", "code,value\na,1\n"), ("y/codes.csv", "code,value\nb,2.5\n")]
    assert load_archives(spark, [build(str(tmp_path), members=members)], store, RUNS[0]).where("status = 'loaded'").count() == 2
    assert sorted(r["value"] for r in read_stored(spark, store, "codes").collect()) == [1.0, 2.5]


def test_dedupe_keeps_each_distinct_row_once(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = HEAD + "1,1,5,2025-05-01\n1,1,5,2025-05-01\n1,1,6,2025-05-01\n"
    names = "rep_id,rep_name\n1,Jo\n1,jo\n1,Jo \n1,Jo\n"
    archive = build(str(tmp_path), members=[("ads_data.csv", rows), ("rep_master.csv", names)])
    for run in RUNS[:2]:
        load_archives(spark, [archive], store, run)
    old = read_stored(spark, store, "ads_data")
    tables = ["ads_data", "rep_master", "co_op_data"]
    assert sorted(map(tuple, dedupe_store(spark, store, tables).collect())) == [("ads_data", 6, 2, 4), ("co_op_data", 0, 0, 0), ("rep_master", 8, 3, 5)]
    found = read_stored(spark, store, "ads_data")
    assert {tuple(r)[:2] for r in found.collect()} == {(RUNS[0], RUNS[1])} and old.count() == 6
    assert dedupe_store(spark, store, tables).agg(F.sum("rows_removed")).first()[0] == 0
    load_archives(spark, [archive], store, RUNS[2])
    assert read_stored(spark, store, "ads_data").count() == 5


def test_a_rewrite_that_stops_changes_nothing(spark, tmp_path):
    store, archive = str(tmp_path / "store"), build(str(tmp_path))
    for run in RUNS[:2]:
        load_archives(spark, [archive], store, run)
    with mock.patch.object(store_mod, "record_rewrite", side_effect=KeyboardInterrupt), pytest.raises(KeyboardInterrupt):
        dedupe_store(spark, store, ["category"])
    assert read_stored(spark, store, "category").count() == 4
    assert report_of(read_audit(spark, store))["category"] == (2, 2, "loaded")
    assert os.path.isdir(store)


def test_several_tables_are_deduped_side_by_side(spark, tmp_path):
    store, archive = str(tmp_path / "store"), build(str(tmp_path), members=[
        ("category.csv", "id,name\n1,Franchise\n"), ("realm_type.csv", "id,name\n1,Cycle\n2,RV\n"),
    ])
    for run in RUNS[:2]:
        load_archives(spark, [archive], store, run)
    both, new_folder = threading.Barrier(2, timeout=60), store_mod.new_folder

    def met(*args):
        both.wait()
        return new_folder(*args)

    with mock.patch.object(store_mod, "new_folder", met):
        found = dedupe_store(spark, store, ["category", "realm_type"]).collect()
    assert sorted(map(tuple, found)) == [("category", 2, 1, 1), ("realm_type", 4, 2, 2)]
    assert read_stored(spark, store, "realm_type").count() == 2


def test_tables_load_while_others_are_unpacked(spark, tmp_path):
    store, archive = str(tmp_path / "store"), build(str(tmp_path), members=[
        ("category.csv", "id,name\n1,Franchise\n"), ("realm_type.csv", "id,name\n1,Cycle\n2,RV\n"),
    ])
    written, stage, write = threading.Event(), archives.stage_members, store_mod.write_members

    def stage_late(members, *args):
        if members.where("table_name = 'realm_type'").count():
            assert written.wait(60), "no table was written meanwhile"
        return stage(members, *args)

    def write_some(*args):
        write(*args)
        written.set()

    with mock.patch.object(archives, "stage_members", stage_late), mock.patch.object(store_mod, "write_members", write_some):
        report = report_of(load_archives(spark, [archive], store, RUNS[0]))
    assert report == {"category": (1, 1, "loaded"), "realm_type": (2, 2, "loaded")}
