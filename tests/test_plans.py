"""Plan shape: no row-at-a-time Python, filters reach the scan, no key gathered by a window."""

from __future__ import annotations

import pytest

from dealerlens.plans import dealer_features as jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["ads_features", "activity_features", "billing_features", "payment_timeliness",
     "web_hits_60_90", "dealer_lookup_misses", "orphan_key_report", "rep_low_billing",
     "coop_monthly_spend", "dealer_feature_wide"],
)
def test_no_row_at_a_time_python(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_band_reaches_the_scan(spark, root):
    plan = plan_of(jobs.web_hits_60_90(spark, root))
    assert "GreaterThan(hit_date" in plan and "LessThan(hit_date" in plan


def test_per_dealer_features_use_no_dealer_window(spark, root):
    for name in ("ads_features", "activity_features", "billing_features", "rep_low_billing"):
        plan = plan_of(getattr(jobs, name)(spark, root))
        assert "windowspecdefinition(dealer_id" not in plan, name


def test_recent_ad_cutoff_reaches_the_scan(spark, root):
    plan = plan_of(jobs.ads_photos_cycle(spark, root))
    assert "GreaterThan(create_date" in plan
