"""Hand-worked cases: cutoff boundaries, ties, NULLs and unknown dealers.

Dealers 1-4 are in realms 1-4; dealer 5 has no realm.  The reporting date is 2001-08-01,
so T3 = 2001-05-01, T2 = 2001-06-01 and the reporting month ends 2001-07-31.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dealerlens import config
from dealerlens.features import activity, ads, billing, dimension, staff, web

AS_OF = dt.date(2001, 8, 1)
D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def realms(spark):
    realm_type = spark.createDataFrame(
        [(1, "Cycle"), (2, "RV"), (3, "Truck"), (4, "Equipment")], config.TABLE_SCHEMAS["realm_type"]
    )
    dealers = spark.createDataFrame(
        [(1, "a", "Cycle", None), (2, "b", "RV", None), (3, "c", "Truck", None),
         (4, "d", "Equipment", None), (5, "e", "Snowmobile", None)],
        config.TABLE_SCHEMAS["dealer_master"],
    )
    return dimension.dealer_realms(dealers, realm_type)


def test_ad_photo_means(spark, realms):
    rows = [  # ad_id, dealer_id, photo_count, create_date, cycle, truck, rv
        (1, 1, 4, "2001-05-01", 0.0, 0.0, 0.0),   # T3 itself is excluded
        (2, 1, 8, "2001-05-02", 4.0, 0.0, 0.0),   # (8 + 4) / 3
        (3, 1, None, "2001-06-15", 4.0, 0.0, 0.0),  # a NULL photo count counts in the divisor
        (4, 1, 4, "2001-09-01", 4.0, 0.0, 0.0),   # no upper date bound
        (5, 2, 5, "2001-07-01", 0.0, 0.0, 0.0),   # five photos is not enough
        (6, 2, 6, "2001-07-01", 0.0, 0.0, 7.5),   # (6 + 9) / 2
        (7, 2, 9, "2001-07-02", 0.0, 0.0, 7.5),
        (8, 3, 10, "2001-07-01", 0.0, 10.0, 0.0),  # realm 3 is truck
        (9, 4, 10, "2001-07-01", 0.0, 0.0, 0.0),   # realm 4 has no ad feature
        (10, None, 10, "2001-07-01", 0.0, 0.0, 0.0),  # the row survives
        (11, 1, 3, None, 0.0, 0.0, 0.0),           # a NULL date never qualifies
    ]
    df = spark.createDataFrame(
        [(r[0], r[1], r[2], D(r[3]) if r[3] else None) for r in rows], config.TABLE_SCHEMAS["ads_data"]
    )
    out = {r["ad_id"]: r for r in ads.ads_features(df, realms, AS_OF).collect()}
    assert len(out) == len(rows)
    for ad_id, _, photos, _, cycle, truck, rv in rows:
        got = out[ad_id]
        assert (got["cycle_tot_posted_ad_pic_last"], got["truck_tot_posted_ad_pic_last"],
                got["rv_tot_posted_ad_pic_last"]) == (cycle, truck, rv), ad_id
        assert got["photo_count"] == (photos if photos is not None else 0)
    assert out[1]["parameter_name"] == "tot_posted_ad_pic_last3mon_per"
    assert out[6]["parameter_name"] == out[8]["parameter_name"] == "tot_posted_ad_5pic_last3mon_per"
    assert out[9]["parameter_name"] == out[10]["parameter_name"] == "NaN"


def test_activity_sums(spark, realms):
    rows = [  # id, dealer, time, visits, date, visits_3m, time_60_90
        (1, 1, 100, 1, "2001-05-01", 0, 0),   # T3 is excluded
        (2, 1, 10, 2, "2001-05-02", 14, 30),  # both are sums
        (3, 1, 20, 3, "2001-05-31", 14, 30),  # last day of the band
        (4, 1, 40, 4, "2001-06-01", 14, 0),   # T2 is excluded
        (5, 1, 80, 5, "2001-07-15", 14, 0),   # after the band
        (6, 2, 50, 9, "2001-05-15", 0, 0),    # realm 1 only
        (7, None, 50, 9, "2001-05-15", 0, 0),  # no dealer
    ]
    df = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], D(r[4])) for r in rows], config.TABLE_SCHEMAS["dealer_activity"]
    )
    out = {r["id"]: r for r in activity.activity_features(df, realms, AS_OF).collect()}
    for rid, *_, visits, spent in rows:
        assert (out[rid]["total_days_visit_last3mon"], out[rid]["avg_TimeSpent_60_90"]) == (visits, spent)


BILLING = [  # invoice, dealer, amount, date, change, status, last_amount, flags 500/350/270/325
    (1, 1, "400", "2001-04-01", "0", "A", "600", (0, 0, 0, 0)),
    (2, 1, "600", "2001-05-01", "200", "U", "600", (0, 0, 0, 0)),
    (3, 1, "300", "2001-06-01", "-300", "D", "600", (0, 0, 0, 0)),  # the decrease is skipped
    (4, 2, "350", "2001-05-01", "0", "A", "350", (0, 0, 0, 0)),  # the threshold is strict
    (5, 3, "200", "2001-05-01", "0", "A", "260", (0, 0, 1, 0)),  # same-day tie
    (6, 3, "260", "2001-05-01", "60", "U", "260", (0, 0, 1, 0)),  # higher number is later
    (7, 4, "100", "2001-05-01", "0", "A", None, (0, 0, 0, 0)),  # NULL is not below 325
    (8, 4, None, "2001-06-01", "0", "A", None, (0, 0, 0, 0)),  # a NULL amount is chosen
    (9, 5, "100", None, "50", "U", "100", (0, 0, 0, 0)),  # a NULL date is latest
    (10, 5, "50", "2001-05-01", "0", "A", "100", (0, 0, 0, 0)),  # no realm, no flag
    (11, None, "100", "2001-05-01", "0", "A", None, None),  # no dealer: flags stay NULL
    (12, None, "900", "2001-06-01", "0", "A", None, None),  # NULL dealers are not a group
    (13, 6, "120", "2001-05-01", "0", "A", "120", (0, 0, 0, 0)),  # unknown dealer, grouped
]


@pytest.fixture(scope="module")
def billing_rows(spark):
    data = [
        (r[0], r[1], Decimal(r[2]) if r[2] else None, D(r[3]) if r[3] else None,
         D("2001-05-15"), dt.datetime(2001, 5, 20))
        for r in BILLING
    ]
    return spark.createDataFrame(data, config.TABLE_SCHEMAS["billing_data"])


def test_billing_movements_and_flags(billing_rows, realms):
    out = {r["invoice_no"]: r for r in billing.billing_features(billing_rows, realms, AS_OF).collect()}
    assert len(out) == len(BILLING)
    for inv, _, _, _, change, status, last, flags in BILLING:
        got = out[inv]
        assert got["billing_change_previous_month"] == Decimal(change), inv
        assert got["dealer_change_status"] == status, inv
        assert got["last_month_billing_amount"] == (Decimal(last) if last else None), inv
        got_flags = tuple(got[f"last30_billing_{n}"] for n in (500, 350, 270, 325))
        assert got_flags == (flags if flags else (None,) * 4), inv
        assert got["event_date"] == dt.date(2001, 7, 31)


def test_billing_features_order(billing_rows, realms):
    ordered = [r["invoice_no"] for r in billing.billing_features(billing_rows, realms, AS_OF).collect()]
    assert ordered == [1, 2, 4, 5, 6, 7, 10, 11, 13, 3, 8, 12, 9]


def test_dealer_last_billing(billing_rows):
    out = {r["dealer_id"]: r["invoice_no"] for r in billing.dealer_last_billing(billing_rows).collect()}
    assert out == {1: 2, 2: 4, 3: 6, 4: 8, 5: 9, 6: 13}


def test_rep_low_billing(spark, billing_rows, realms):
    # Standing bills from BILLING: dealer 1 600 (realm 1), 2 350 (realm 2, not strictly
    # below), 3 260 (realm 3, below 270), 4 NULL, 5 100 (no realm), 6 120 (unknown dealer).
    assignments = spark.createDataFrame(
        [
            (1, 10, 1), (3, 10, 1), (3, 10, 1),  # a repeated assignment counts once
            (3, 11, 1),                          # a reassigned dealer counts for both reps
            (2, None, 2), (4, None, 2), (7, None, 2),  # NULL rep; NULL bill; never billed
            (5, 99, None),                       # a rep with no staff row, no manager
            (None, 10, 1),                       # no dealer: left out
        ],
        config.TABLE_SCHEMAS["dealer_rep_manager_mapping"],
    )
    # Made-up staff names for the test.
    reps = spark.createDataFrame([(10, "Rep Ten"), (11, " Rep Eleven ")], config.TABLE_SCHEMAS["rep_master"])
    managers = spark.createDataFrame([(1, "Manager One"), (2, "Manager Two")], config.TABLE_SCHEMAS["manager_master"])
    out = staff.rep_low_billing(assignments, billing_rows, realms, reps, managers)
    assert out.columns == [
        "rep_id", "rep_name", "manager_id", "manager_name",
        "dealers", "billed_dealers", "low_billed_dealers", "low_billed_amount",
    ]
    got = sorted((tuple(r) for r in out.collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [
        (10, "Rep Ten", 1, "Manager One", 2, 2, 1, Decimal("260.00")),
        (11, " Rep Eleven ", 1, "Manager One", 1, 1, 1, Decimal("260.00")),
        (99, None, None, None, 1, 1, 0, Decimal("0.00")),
        (None, None, 2, "Manager Two", 3, 1, 0, Decimal("0.00")),
    ]


def test_web_band(spark, realms):
    rows = [(1, 2, "2001-05-01", False), (2, 2, "2001-05-02", True), (3, 2, "2001-06-01", False),
            (4, 1, "2001-05-15", False), (5, None, "2001-05-15", False), (6, 2, None, False)]
    df = spark.createDataFrame(
        [(h, d, D(x) if x else None, None, None, None) for h, d, x, _ in rows],
        config.TABLE_SCHEMAS["omniture_data"],
    )
    kept = {r["hit_id"] for r in web.web_hits_60_90(df, realms, AS_OF).collect()}
    assert kept == {h for h, *_, keep in rows if keep}
