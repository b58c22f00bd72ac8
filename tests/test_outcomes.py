"""Outcomes of past months: signals as known then, their strength, and leaving risks."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.plans import dealer_features as jobs
from dealerlens.sources.tables import read_table

MONTHS = [dt.date(2024, 3, 1), dt.date(2025, 2, 1), dt.date(2025, 7, 1)]
DAYS = {"ads_data": "create_date", "dealer_activity": "date", "billing_data": "invoice_date", "omniture_data": "hit_date"}


def made_up_tables(spark, path, low):
    """Dealers billed monthly from 2024 on; those with a low bill stop after a while.  All rows are made up for the test."""
    realms = [(r, f"Realm {r}") for r in range(1, 6)]
    dealers = [(d, f"D{d}", f"Realm {d % 5 + 1}", None) for d in range(400)]
    invoices = []
    for d in range(400):
        for k in range(20):
            # a low bill comes with the dealer's last month; others are high throughout
            last = low(d)
            if k <= last:
                amount = 600 if k < last or last > 19 else 100
                day = dt.date(2024 + k // 12, k % 12 + 1, 5)
                # the bill that is judged doesn't fall, so the low one comes with a raise from a lower one
                rows = [50, amount] if amount == 100 else [amount]
                invoices += [(len(invoices) + j, d, a, day, day, None) for j, a in enumerate(rows)]
    tables = {"realm_type": realms, "dealer_master": dealers, "billing_data": invoices, "ads_data": [], "dealer_activity": [], "omniture_data": []}
    for name, rows in tables.items():
        schema = config.TABLE_SCHEMAS[name]
        plain = ", ".join(f"{f.name} {'int' if f.name == 'invoice_amount' else f.dataType.simpleString()}" for f in schema)
        spark.createDataFrame(rows, plain).select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{path}/{name}.parquet")


def test_dealers_with_low_bills_leave(spark, tmp_path):
    made_up_tables(spark, tmp_path, lambda d: 2 + d % 17 if d % 2 else 99)
    as_of = dt.date(2025, 3, 1)
    risks = {r["dealer_id"]: r["leaving_risk"] for r in jobs.dealer_leaving_risk(spark, str(tmp_path), as_of).collect()}
    assert set(risks) == {d for d in range(400) if not d % 2 or 2 + d % 17 >= 13}
    leaving = [r for d, r in risks.items() if d % 2 and 2 + d % 17 == 13 and d % 5 < 4]
    staying = [r for d, r in risks.items() if not (d % 2 and 2 + d % 17 == 13)]
    assert leaving and min(leaving) > max(staying) and all(0 <= r <= 1 for r in risks.values())
    early = jobs.dealer_leaving_risk(spark, str(tmp_path), dt.date(2024, 3, 1)).collect()
    assert len(early) == 400 and {r["leaving_risk"] for r in early} == {0.5}  # nothing to learn from yet


def test_later_facts_move_no_score(spark, data_dir, tmp_path):
    root, as_of = f"{data_dir}/sf0.001", dt.date(2025, 5, 1)
    for name in ("dealer_master", "realm_type", *DAYS):
        rows = read_table(spark, root, name)
        if name in DAYS:
            rows = rows.where(F.col(DAYS[name]) < F.lit(as_of))
        if name == "billing_data":
            rows = rows.withColumn("payment_date", F.when(F.col("payment_date") < F.lit(as_of), F.col("payment_date")))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    full, cut = ({r["dealer_id"]: r["leaving_risk"] for r in jobs.dealer_leaving_risk(spark, r, as_of).collect()} for r in (root, str(tmp_path)))
    assert full and full == pytest.approx(cut, abs=1e-6)


def test_risks_are_found_in_a_session_that_observed_rows(spark, data_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    risks = jobs.dealer_leaving_risk(spark, f"{data_dir}/sf0.001", dt.date(2025, 5, 1)).collect()
    assert risks and all(0 < r["leaving_risk"] < 1 for r in risks)
