"""The long feature table: reruns replace, backfill months equal single runs, properties hold."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from dealerlens.features.dimension import dealer_realms
from dealerlens.plans import dealer_features as jobs
from dealerlens.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_month_equals_single_run(spark, root):
    months = [dt.date(2025, month, 1) for month in range(1, 13)]
    path = tempfile.mkdtemp(prefix="dealerlens-backfill-")
    stacked = jobs.build_feature_table(spark, root, months, path=path)
    for month in (months[0], months[2], months[-1]):
        single = jobs.build_feature_table(
            spark, root, [month], path=tempfile.mkdtemp(prefix="dealerlens-single-")
        )
        end = month - dt.timedelta(days=1)
        assert rows_of(stacked.where(F.col("event_date") == F.lit(end))) == rows_of(single)


def test_one_row_per_dealer_and_parameter(spark, root):
    table = jobs.dealer_feature_table(spark, root)
    assert table.count() == table.select("dealer_id", "parameter_name").distinct().count()
    assert table.where(F.col("dealer_id").isNull() | (F.col("parameter_name") == "NaN")).count() == 0


def test_row_counts_are_preserved(spark, root):
    for job, table in (
        (jobs.ads_features, "ads_data"),
        (jobs.activity_features, "dealer_activity"),
        (jobs.billing_features, "billing_data"),
        (jobs.payment_timeliness, "billing_data"),
    ):
        assert job(spark, root).count() == read_table(spark, root, table).count(), job.__name__


def test_billing_properties(spark, root):
    out = jobs.billing_features(spark, root)
    flags = sum(F.coalesce(F.col(f"last30_billing_{n}"), F.lit(0)) for n in (500, 350, 270, 325))
    assert out.where(flags > 1).count() == 0
    # Each dealer's first invoice, found here with a window, has status A.
    from pyspark.sql import Window

    billing = read_table(spark, root, "billing_data").where(F.col("dealer_id").isNotNull())
    order = Window.partitionBy("dealer_id").orderBy(
        F.col("invoice_date").asc_nulls_last(), "invoice_no", F.col("payment_date").asc_nulls_first()
    )
    first = billing.withColumn("n", F.row_number().over(order)).where("n = 1").select("invoice_no")
    statuses = jobs.billing_change_status(spark, root).join(first, "invoice_no", "left_semi")
    assert statuses.where(F.col("dealer_change_status") != "A").count() == 0
    assert statuses.select("dealer_id").distinct().count() == first.count()


def test_empty_tables_give_empty_results(spark, tmp_path, root):
    for name in ("realm_type", "dealer_master", "ads_data", "dealer_activity", "billing_data",
                 "omniture_data", "co_op_data", "category"):
        read_table(spark, root, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    empty = str(tmp_path)
    for job in (jobs.ads_features, jobs.activity_features, jobs.billing_features,
                jobs.web_hits_60_90, jobs.payment_timeliness, jobs.dealer_last_billing):
        assert job(spark, empty).count() == 0, job.__name__
