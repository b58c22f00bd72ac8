"""Hand-worked cases of assignments, overdue balances and retention cohorts.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dealerlens import config
from dealerlens.features import assignments, dimension, retention, revenue, silence

D = dt.date.fromisoformat
AS_OF = D("2001-04-10")
HISTORY = "assignment_id long, dealer_id long, rep_id long, manager_id int, assigned_on date"


def test_the_latest_assignment_in_effect_counts(spark):
    history = spark.createDataFrame(
        [
            (1, 1, 10, 1, D("2001-01-01")), (2, 1, 11, 2, D("2001-04-10")), (9, 1, 12, 1, D("2001-04-11")),  # planned ahead
            (5, 2, 10, 1, D("2001-02-01")), (7, 2, None, 1, D("2001-02-01")), (8, 2, 11, 1, D("2000-02-01")),  # corrected; vacant; back-dated
            (3, 3, 10, 1, None), (4, 4, 99, 77, D("2001-01-01")), (6, 50, 10, 1, D("2001-01-01")),
        ],
        HISTORY,
    ).repartition(4)
    dealers = spark.createDataFrame([(k, None, None, None) for k in (1, 2, 3, 4, 5)], config.TABLE_SCHEMAS["dealer_master"])
    reps = spark.createDataFrame([(10, " Jo\nX "), (11, None), (12, "Al")], config.TABLE_SCHEMAS["rep_master"])
    managers = spark.createDataFrame([(1, "M"), (2, "N ")], config.TABLE_SCHEMAS["manager_master"])
    found = assignments.dealer_rep_assignment(dealers, history, reps, managers, AS_OF)
    assert sorted(map(tuple, found.collect())) == [
        (1, AS_OF, 11, None, 2, "N "), (2, D("2001-02-01"), None, None, 1, "M"), (3, None, None, None, None, None),
        (4, D("2001-01-01"), 99, None, 77, None), (5, None, None, None, None, None),
    ]
    event = D("2001-03-31")
    features = spark.createDataFrame(
        [(1, 1, event, "p", 4.0), (2, 1, event, "p", 1.0), (3, 1, event, "p", 0.0), (5, 1, event, "p", 3.0)],
        "dealer_id long, realm_id int, event_date date, parameter_name string, value double",
    )
    report = {tuple(r)[:2]: tuple(r)[5:] for r in assignments.rep_feature_report(features, history, AS_OF).collect()}
    assert report == {(2, 11): (1, 4.0, 4.0), (1, None): (1, 1.0, 1.0), (None, None): (2, 3.0, 1.5)}


def invoices(spark, rows):
    data = [(n, d, None if a is None else Decimal(a), D(i), D(due) if due else None, dt.datetime.fromisoformat(p) if p else None) for n, d, a, i, due, p in rows]
    return spark.createDataFrame(data, config.TABLE_SCHEMAS["billing_data"]).repartition(3)


def test_overdue_balances(spark):
    rows = [
        (1, 1, "100", "2001-01-01", "2001-03-10", None), (1, 1, "100", "2001-01-01", "2001-03-10", None),  # loaded twice; 31 days
        (2, 1, "50", "2001-01-01", "2001-03-11", "2001-04-10T00:00:00"),  # paid at midnight: still open; 30 days
        (3, 1, "70", "2001-01-01", "2001-03-01", None), (3, 1, "70", "2001-01-01", "2001-03-01", "2001-04-09T23:59:59"),  # sent again once paid
        (4, 1, "80", "2001-01-01", "2001-04-10", None), (5, 1, "90", "2001-01-01", None, None),  # due today; no due date
        (6, -1, None, "2001-01-01", "2001-04-09", None), (7, None, "5", "2001-01-01", "2001-01-09", None),
        (8, 2, "-20", "2001-01-01", "2001-01-01", None),
    ]
    found = {r["dealer_id"]: tuple(r)[1:] for r in retention.overdue_balances(invoices(spark, rows), AS_OF).collect()}
    assert found == {
        1: (2, Decimal("150.00"), Decimal("100.00"), D("2001-03-10"), 31), -1: (1, Decimal("0.00"), Decimal("0.00"), D("2001-04-09"), 1),
        2: (1, Decimal("-20.00"), Decimal("-20.00"), D("2001-01-01"), 99),
    }


def test_cohorts_have_every_month(spark):
    realms = dimension.dealer_realms(
        spark.createDataFrame([(1, "a", "Cycle", None), (2, "b", "Cycle", None), (3, "c", "cycle", None)], config.TABLE_SCHEMAS["dealer_master"]),
        spark.createDataFrame([(1, "Cycle")], config.TABLE_SCHEMAS["realm_type"]),
    )
    days = [(1, "2001-01-31"), (1, "2001-01-31"), (1, "2001-03-01"), (2, "2001-01-02"), (2, "2001-04-01"), (3, "2001-02-10"), (99, "2001-02-11"), (None, "2001-01-01")]
    rows = [(k, dealer, "1", day, None, None) for k, (dealer, day) in enumerate(days)]
    found = retention.retention_cohorts(invoices(spark, rows), realms, AS_OF)
    m = [D(f"2001-0{k}-01") for k in range(1, 5)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, m[0], m[0], 0, 2, 2, 1.0), (1, m[0], m[1], 1, 2, 0, 0.0), (1, m[0], m[2], 2, 2, 1, 0.5), (None, m[1], m[1], 0, 2, 2, 1.0), (None, m[1], m[2], 1, 2, 0, 0.0)],
        key=str,
    )
    assert retention.retention_cohorts(invoices(spark, rows).where("false"), realms, AS_OF).count() == 0


def test_revenue_bridge_adds_up(spark):
    realms = dimension.dealer_realms(
        spark.createDataFrame([(1, "a", "Cycle", None), (2, "b", "Cycle", None)], config.TABLE_SCHEMAS["dealer_master"]),
        spark.createDataFrame([(1, "Cycle")], config.TABLE_SCHEMAS["realm_type"]),
    )
    rows = [
        (1, 1, "100", "2000-11-30", None, None), (1, 1, "100", "2000-11-30", None, "2001-01-01T00:00:00"),  # sent again once paid
        (2, 1, "60", "2000-12-01", None, None), (3, 1, "70", "2000-12-31", None, None),  # raised by 30
        (4, 2, None, "2000-12-05", None, None), (5, 2, "-5", "2001-01-05", None, None),  # new with 0, lowered by 5; 1 is lost
        (6, 1, "40", "2001-03-01", None, None), (7, 1, "9", "2001-04-01", None, None),  # back after a quiet month; too late
        (8, 99, "7", "2001-03-31", None, None), (9, None, "8", "2001-03-31", None, None),
    ]
    found = revenue.revenue_bridge(invoices(spark, rows), realms, AS_OF)
    assert {(r[0], r[1].isoformat()[:7]): tuple(map(int, r[2:])) for r in found.collect()} == {
        (1, "2000-11"): (0, 100, 0, 0, 0, 0, 100), (1, "2000-12"): (100, 0, 0, 30, 0, 0, 130), (1, "2001-01"): (130, 0, 0, 0, -5, -130, -5),
        (1, "2001-02"): (-5, 0, 0, 0, 0, 5, 0), (1, "2001-03"): (0, 0, 40, 0, 0, 0, 40), (None, "2001-03"): (0, 7, 0, 0, 0, 0, 7),
    }
    assert revenue.revenue_bridge(invoices(spark, rows).where("false"), realms, AS_OF).count() == 0


def test_silence_is_held_against_earlier_gaps(spark):
    dealers = spark.createDataFrame([(k, None, None, None) for k in (1, 2, 3)], config.TABLE_SCHEMAS["dealer_master"])
    ads = spark.createDataFrame([(1, D("2001-03-01")), (1, D("2001-03-01")), (1, D("2001-04-10")), (2, None), (2, D("2001-04-09")), (9, D("2001-01-01"))], "dealer_id long, day date")
    paid = spark.createDataFrame([(1, dt.datetime(2001, 3, 11, 23, 59)), (1, dt.datetime(2001, 3, 31)), (1, dt.datetime(2001, 4, 10))], "dealer_id long, at timestamp_ntz")
    found = silence.dealer_silence(dealers, [(ads, "day"), (paid, "at")], AS_OF)
    assert sorted(map(tuple, found.collect())) == [
        (1, 3, D("2001-03-31"), 10, 1.0), (2, 1, D("2001-04-09"), 1, None), (3, 0, None, None, None),
    ]
    sooner = silence.dealer_silence(dealers, [(ads, "day"), (paid, "at")], D("2001-04-15")).where("dealer_id = 1").first()
    assert tuple(sooner) == (1, 4, D("2001-04-10"), 5, 1.0)
    later = silence.dealer_silence(dealers, [(ads, "day"), (paid, "at")], D("2001-04-25")).where("dealer_id = 1").first()
    assert later["silent_days"] == 15 and later["as_long_before"] == 1 / 3
