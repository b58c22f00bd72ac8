"""One dealer holding a third of every fact table, spread over many partitions.

Every feature job must still equal its reference SQL.  The tables are made up for the
test: random rows with NULLs, repeated rows, unknown dealers, a hot dealer 7 and a hot
sales rep 70.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dealerlens.plans import dealer_features as jobs
from tests.compare import diff

HOT = 7
HOT_REP = 70
N_FACT = 3000


def _maybe(rng, value, p=0.05):
    return None if rng.random() < p else value


def _dealer(rng, n):
    if n % 3 == 0:
        return HOT
    return _maybe(rng, rng.choice([1, 2, 3, 4, 5, 6, 8, 9, -1, 999]), 0.03)


def _day(rng):
    return dt.date(2025, 3, 1) + dt.timedelta(days=rng.randrange(0, 300))


def _write(folder, name, schema, rows):
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("hot"))
    s = pa.schema
    _write(folder, "realm_type", s([("id", pa.int32()), ("name", pa.string())]),
           [(1, "Cycle"), (2, "RV"), (3, "Truck"), (4, "Equipment")])
    _write(folder, "category", s([("id", pa.int32()), ("name", pa.string())]), [(1, "Franchise")])
    realms = ["Cycle", "RV", "Truck", "Equipment", "cycle", None]
    _write(folder, "dealer_master",
           s([("dealer_id", pa.int64()), ("dealer_name", pa.string()), ("realm_name", pa.string()),
              ("category_name", pa.string())]),
           [(d, f"D{d}", "Cycle" if d == HOT else realms[d % len(realms)], "Franchise")
            for d in range(1, 10)])
    ads = [(n, _dealer(rng, n), _maybe(rng, rng.randrange(0, 15)), _maybe(rng, _day(rng)))
           for n in range(N_FACT)]
    ads += ads[:50]  # repeated rows
    _write(folder, "ads_data", s([("ad_id", pa.int64()), ("dealer_id", pa.int64()),
                                  ("photo_count", pa.int32()), ("create_date", pa.date32())]), ads)
    act = [(n, _dealer(rng, n), _maybe(rng, rng.randrange(-1, 500)), _maybe(rng, rng.randrange(0, 9)),
            _maybe(rng, _day(rng))) for n in range(N_FACT)]
    _write(folder, "dealer_activity",
           s([("id", pa.int64()), ("dealer_id", pa.int64()), ("total_time_spend", pa.int32()),
              ("total_visits", pa.int32()), ("date", pa.date32())]), act)
    bills = []
    for n in range(N_FACT):
        day = _maybe(rng, _day(rng), 0.02)
        amount = _maybe(rng, Decimal(rng.choice([199, 249, 299, 349, 399, 499, 599])) + Decimal("0.99"))
        due = day + dt.timedelta(days=15) if day else _day(rng)
        paid = _maybe(rng, dt.datetime.combine(due, dt.time(rng.randrange(24))) +
                      dt.timedelta(days=rng.randrange(-10, 60)), 0.1)
        bills.append((n // 2 if n % 10 == 0 else n + 10_000, _dealer(rng, n), amount, day, due, paid))
    bills += [bills[3]] * 1000  # one invoice of the hot dealer, loaded a thousand times over
    _write(folder, "billing_data",
           s([("invoice_no", pa.int64()), ("dealer_id", pa.int64()),
              ("invoice_amount", pa.decimal128(12, 2)), ("invoice_date", pa.date32()),
              ("payment_due_date", pa.date32()), ("payment_date", pa.timestamp("us"))]), bills)
    hits = [(n, _dealer(rng, n), _maybe(rng, _day(rng)), _day(rng), _day(rng), f"https://x.example/{n}")
            for n in range(N_FACT)]
    _write(folder, "omniture_data",
           s([("hit_id", pa.int64()), ("dealer_id", pa.int64()), ("hit_date", pa.date32()),
              ("create_date", pa.date32()), ("date", pa.date32()), ("page_url", pa.string())]), hits)
    _write(folder, "co_op_data",
           s([("co_op_id", pa.int64()), ("dealer_id", pa.int64()), ("co_op_date", pa.date32()),
              ("co_op_amount", pa.decimal128(12, 2))]),
           [(n, _dealer(rng, n), _maybe(rng, _day(rng)), Decimal(rng.randrange(-50, 200))) for n in range(300)])
    # Rep 70 holds a third of the assignments; some reps are NULL or have no staff row.
    staff_rng = random.Random(12)
    assigned = [
        (d, HOT_REP if d % 3 == 0 else _maybe(staff_rng, staff_rng.choice([71, 72, 73, 999])),
         _maybe(staff_rng, staff_rng.choice([1, 2, 3])))
        for d in [-1, 999, *range(1, N_FACT)]
    ]
    assigned += assigned[:40]  # repeated rows
    _write(folder, "dealer_rep_manager_mapping",
           s([("dealer_id", pa.int64()), ("rep_id", pa.int64()), ("manager_id", pa.int32())]), assigned)
    _write(folder, "rep_master", s([("rep_id", pa.int64()), ("rep_name", pa.string())]),
           [(r, f"R{r}") for r in (HOT_REP, 71, 72, 73)])
    _write(folder, "manager_master", s([("manager_id", pa.int32()), ("manager_name", pa.string())]),
           [(1, "M1"), (2, "M2")])
    return folder


@pytest.fixture(scope="module")
def spread_root(spark, root, tmp_path_factory):
    """The same tables in many files, as a hot dealer's rows can only be split between files."""
    folder = str(tmp_path_factory.mktemp("spread"))
    for name in ("realm_type", "dealer_master", "ads_data", "dealer_activity"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(12).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "name",
    ["ads_photos_cycle", "ads_photos_truck", "ads_photos_rv", "ads_features",
     "activity_visits_3m", "activity_time_60_90", "activity_features"],
)
def test_one_join_takes_the_facts_and_splits_the_hot_dealer(spark, spread_root, name):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        found = getattr(jobs, name)(spark, spread_root)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    final = plan.split("Initial Plan")[0]
    assert final.count("SortMergeJoin") == 1 and "SortMergeJoin(skew=true)" in final
