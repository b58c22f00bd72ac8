"""Archive ingest round trips on small archives built here, in a fresh temporary folder.

All names and rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from dealerlens.ingest.load import load_archives
from dealerlens.ingest.store import read_audit, read_stored
from dealerlens.sources.archives import _copy_member, archive_member_manifest, member_is_safe
from dealerlens.sources.landing import landing_file_listing

RUN_1 = dt.datetime(2025, 11, 3, 2, 0, 0)
RUN_2 = dt.datetime(2025, 11, 4, 2, 0, 0)

MEMBERS = [
    ("category.csv", "id,name\n1,Franchise\n2,Independent\n"),
    ("dealer_master.csv",
     "dealer_id,dealer_name,realm_name,category_name\n"
     "1,Alpha,Cycle,Franchise\n2,Beta,RV,Franchise\n3,Gamma,Truck,Rental\n"
     "4,Delta,Equipment,Rental\n0,House Account,Cycle,Franchise\n"),
    ("ads_data.csv",
     "ad_id,dealer_id,photo_count,create_date\n"
     "1,1,4,2025-05-01\n2,1,,2025-05-02\n3,NA,7,2025-05-03\n4,2,9,2025-05-04\n"),
    ("rep_master.csv",
     'rep_id,rep_name\n1,"Smith, Jo"\n2,"Ann ""the rep""\nsecond line"\n'),
    ("co_op_data.csv",
     "co_op_id,dealer_id,co_op_date,co_op_amount,note\n1,1,2025-01-01,10.50,x\n"),
    ("extra/realm_type.csv", "id,name\n1,Cycle\n2,RV\n3,Truck\n4,Equipment\n"),
    ("manager_master.csv", "manager_id,manager_name\n"),
    ("notes.txt", "not a table\n"),
]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="dealerlens-ingest-")


def build(folder: str, name: str = "archive.zip", members=MEMBERS) -> str:
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for member, text in members:
            zf.writestr(member, text.encode())
    return path


def report_of(df):
    return {r["table_name"]: (r["rows_read"], r["rows_kept"], r["status"]) for r in df.collect()}


def test_load_report_and_rows(spark, folder):
    store = os.path.join(folder, "store")
    report = report_of(load_archives(spark, [build(folder)], store, RUN_1))
    assert report == {
        "category": (2, 2, "loaded"),
        "dealer_master": (5, 5, "loaded"),
        "ads_data": (4, 2, "loaded"),
        "rep_master": (2, 2, "loaded"),
        "co_op_data": (1, 0, "failed"),
        "realm_type": (4, 4, "loaded"),
        "manager_master": (0, 0, "loaded"),
    }
    reps = read_stored(spark, store, "rep_master")
    assert reps.columns == ["created_at", "last_updated_at", "rep_id", "rep_name"]
    names = {r["rep_id"]: r["rep_name"] for r in reps.collect()}
    assert names == {1: "Smith, Jo", 2: 'Ann "the rep"\nsecond line'}
    ads = read_stored(spark, store, "ads_data")
    assert dict(ads.dtypes)["create_date"] == "date"
    assert sorted(r["ad_id"] for r in ads.collect()) == [1, 4]
    stamps = ads.select("created_at", "last_updated_at").distinct().collect()
    assert [tuple(s) for s in stamps] == [(RUN_1, RUN_1)]
    assert read_stored(spark, store, "co_op_data").count() == 0


def test_reload_appends_and_rerun_replaces(spark, folder):
    store = os.path.join(folder, "store")
    archive = build(folder)
    load_archives(spark, [archive], store, RUN_1)
    load_archives(spark, [archive], store, RUN_2)
    dealers = read_stored(spark, store, "dealer_master")
    assert dealers.count() == 10
    assert dealers.where(F.col("created_at") == F.lit(RUN_1)).count() == 5
    # Re-running the second load (as after a stop) replaces it instead of adding to it.
    load_archives(spark, [archive], store, RUN_2)
    assert read_stored(spark, store, "dealer_master").count() == 10
    audit = read_audit(spark, store)
    assert audit.select("run_ts").distinct().count() == 2
    assert audit.where(F.col("table_name") == "dealer_master").count() == 2


def test_manifest_and_listing(spark, folder):
    build(folder, "a.zip")
    build(folder, "b.zip", [("x/ümlaut.csv", "a\n1\n"), ("../escape.csv", "a\n1\n")])
    with open(os.path.join(folder, "c.txt"), "w") as fh:
        fh.write("text")
    manifest = {(r["archive"], r["member"]): r for r in archive_member_manifest(spark, folder).collect()}
    assert manifest[("a.zip", "extra/realm_type.csv")]["table_name"] == "realm_type"
    assert manifest[("a.zip", "notes.txt")]["table_name"] is None
    assert manifest[("b.zip", "x/ümlaut.csv")]["table_name"] == "ümlaut"
    assert manifest[("b.zip", "../escape.csv")]["table_name"] is None
    assert manifest[("a.zip", "category.csv")]["size"] == len(MEMBERS[0][1].encode())
    listing = {r["path"]: r["length"] for r in landing_file_listing(spark, folder).collect()}
    assert set(listing) == {"a.zip", "b.zip", "c.txt"}
    assert listing["c.txt"] == 4


def test_unsafe_member_names():
    assert member_is_safe("extra/realm_type.csv")
    for name in ("../x.csv", "/etc/x.csv", "a/../../x.csv", "C:/x.csv", "a\\x.csv"):
        assert not member_is_safe(name), name


def test_parts_split_only_between_records():
    import io

    text = b'id,name\n' + b''.join(b'%d,"line\none, ""q"""\n' % i for i in range(200))
    parts = []

    class Sink(io.BytesIO):
        def close(self):
            if not self.closed:
                parts.append(self.getvalue())
            super().close()

    count, size = _copy_member(io.BufferedReader(io.BytesIO(text)), lambda k: Sink(), 100)
    assert count == len(parts) > 5
    assert all(p.startswith(b"id,name\n") for p in parts)
    assert b"".join(p[len(b"id,name\n"):] for p in parts) == text[len(b"id,name\n"):]
    assert all(p.count(b'"') % 2 == 0 for p in parts)


def test_split_member_loads_every_row(spark, folder, monkeypatch):
    from dealerlens.sources import archives

    monkeypatch.setattr(archives, "PART_BYTES", 64)
    rows = "".join(f'{i},"Rep {i}\nline two"\n' for i in range(50))
    archive = build(folder, members=[("rep_master.csv", "rep_id,rep_name\n" + rows)])
    staging = os.path.join(folder, "staging")
    report = report_of(
        load_archives(spark, [archive], os.path.join(folder, "store"), RUN_1, staging=staging)
    )
    assert report == {"rep_master": (50, 50, "loaded")}
    staged = [f for _, _, files in os.walk(staging) for f in files if f.endswith(".csv")]
    assert len(staged) > 10


def test_large_member_is_staged_compressed(spark, folder):
    names = ['"Ünal, ""Rep""\nline two"', "Plain", "NA"]
    text = "rep_id,rep_name\n" + "".join(f"{i},{names[i % 3]}\n" for i in range(90_000))
    archive = build(folder, members=[("rep_master.csv", text)])
    staging, store = os.path.join(folder, "staging"), os.path.join(folder, "store")
    report = report_of(load_archives(spark, [archive], store, RUN_1, staging=staging))
    assert report == {"rep_master": (90_000, 60_000, "loaded")}
    staged = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(staging) for f in files)
    assert 0 < staged < len(text.encode()) / 2
    stored = read_stored(spark, store, "rep_master")
    assert {r["rep_name"] for r in stored.select("rep_name").distinct().collect()} == {'Ünal, "Rep"\nline two', "Plain"}
    assert stored.select("rep_id").distinct().count() == 60_000


def test_unknown_table_is_created_with_inferred_types(spark, folder):
    # A made-up extract that no declared schema covers.
    archive = build(folder, members=[("promo_codes.csv", "code,discount,valid_from\nA1,5,2025-01-01\nB2,,2025-02-01\n")])
    store = os.path.join(folder, "store")
    assert report_of(load_archives(spark, [archive], store, RUN_1)) == {"promo_codes": (2, 1, "loaded")}
    stored = read_stored(spark, store, "promo_codes")
    assert stored.columns == ["created_at", "last_updated_at", "code", "discount", "valid_from"]
    assert dict(stored.dtypes)["discount"] == "int"
    assert [tuple(r)[2:] for r in stored.collect()] == [("A1", 5, dt.date(2025, 1, 1))]


def test_each_member_is_staged_in_its_own_task(spark, folder):
    from dealerlens.sources import archives

    first, second = build(folder, "a.zip"), build(folder, "b.zip", MEMBERS[:3])
    paths = spark.createDataFrame([(first,), (second,)], "path string")
    manifest = archives.members(paths)
    assert manifest.rdd.getNumPartitions() == 2  # archives are opened in parallel
    loadable = manifest.where(F.col("table_name").isNotNull()).count()
    staged = archives.stage_members(manifest, os.path.join(folder, "staging"))
    assert staged.rdd.getNumPartitions() == loadable == 10
    rows = staged.collect()
    assert len(rows) == loadable and all(r["error"] is None for r in rows)
    assert len({r["staged_dir"] for r in rows}) == loadable
    assert [len(list(p)) for p in staged.rdd.glom().collect()] == [1] * loadable


def test_archive_without_csv_members_loads_nothing(spark, folder):
    archive = build(folder, members=[("notes.txt", "not a table\n"), ("sub/readme.md", "# x\n")])
    report = load_archives(spark, [archive], os.path.join(folder, "store"), RUN_1)
    assert report.count() == 0


def test_archives_with_one_load_time_keep_their_own_rows(spark, folder):
    store = os.path.join(folder, "store")

    def names():
        return {r["name"] for r in read_stored(spark, store, "category").collect()}

    north = build(folder, "north.zip", [("category.csv", "id,name\n1,North\n")])
    south = build(folder, "south.zip", [("category.csv", "id,name\n2,South\n3,Far South\n")])
    for path in (north, south, south):
        load_archives(spark, [path], store, RUN_1)
    assert names() == {"North", "South", "Far South"} and read_audit(spark, store).count() == 2
    build(folder, "south.zip", [("category.csv", "id,name\n2,\n")])
    assert report_of(load_archives(spark, [south], store, RUN_1)) == {"category": (1, 0, "loaded")}
    assert names() == {"North"}


def test_no_complete_row_is_dropped(spark, folder):
    store = os.path.join(folder, "store")
    head = "ad_id,dealer_id,photo_count,create_date\n"
    good = build(folder, "good.zip", [("ads_data.csv", head + "1,1,5.0,2025-05-01\n2,1,6,2025-05-01\n"), ("new.csv", "a,b\n1,x\n2,NA\n")])
    bad = build(folder, "bad.zip", [("ads_data.csv", head + "3,1,7,01/05/2025\n")])
    report = {(r["table_name"], r["rows_kept"], r["status"]) for r in load_archives(spark, [good, bad], store, RUN_1).collect()}
    assert report == {("ads_data", 2, "loaded"), ("ads_data", 0, "failed"), ("new", 1, "loaded")}
    assert sorted(r["photo_count"] for r in read_stored(spark, store, "ads_data").collect()) == [5, 6]
    error = read_audit(spark, store).where("status = 'failed'").first()["error"]
    assert "create_date can't hold 01/05/2025" in error


def test_a_damaged_archive_is_reported_and_others_load(spark, folder):
    store, damaged = os.path.join(folder, "store"), os.path.join(folder, "damaged.zip")
    with open(damaged, "wb") as out:
        out.write(b"not a zip")
    report = load_archives(spark, [damaged, build(folder)], store, RUN_1).collect()
    assert [r["status"] for r in report if r["table_name"] is None] == ["failed"]
    assert sum(r["status"] == "loaded" for r in report) == 6
    assert {r["archive"] for r in archive_member_manifest(spark, folder).collect()} == {"archive.zip"}
