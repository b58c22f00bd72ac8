"""What becomes of billed dealers: open balances past their due date, and cohorts month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.features.dimension import DealerRealms


def invoices(billing: DataFrame) -> DataFrame:
    """One row per invoice number: the row with the earliest payment, an unpaid one only if no row is paid."""
    seen = F.min(F.struct(
        F.col("payment_date").isNull().alias("unpaid"), "payment_date", "dealer_id", "payment_due_date", "invoice_amount", "invoice_date"
    )).alias("invoice")
    return billing.groupBy("invoice_no").agg(seen).select("invoice.*")


def overdue_balances(billing: DataFrame, as_of: dt.date) -> DataFrame:
    """Per dealer with an invoice unpaid past its due date at the start of ``as_of``: number, amounts and age.

    An invoice that was loaded again counts once, as paid if any of its rows is.  ``late_amount``
    leaves out what is still within the grace period of the payment feature.
    """
    today = F.lit(as_of)
    open_ = F.col("payment_date").isNull() | (F.col("payment_date") >= today.cast("timestamp_ntz"))
    overdue = invoices(billing).where(
        F.col("dealer_id").isNotNull() & (F.col("payment_due_date") < today) & open_
    )
    late = F.date_diff(today, F.col("payment_due_date")) > config.PAYMENT_GRACE_DAYS

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")

    return overdue.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("overdue_invoices"),
        total(F.col("invoice_amount")).alias("overdue_amount"),
        total(F.when(late, F.col("invoice_amount"))).alias("late_amount"),
        F.min("payment_due_date").alias("oldest_due_date"),
    ).withColumn("days_overdue", F.date_diff(today, "oldest_due_date"))


def retention_cohorts(billing: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """Per realm and month of first invoice: how many dealers are billed in each month up to the one before ``as_of``.

    Each dealer is reduced to the set of its months first, so neither repeated rows nor a dealer
    with very many invoices weigh anything.  Months in which nobody is billed have a row too.
    """
    until = as_of.replace(day=1)
    counted = billing.where(F.col("dealer_id").isNotNull() & (F.col("invoice_date") < F.lit(until)))
    months = counted.groupBy("dealer_id").agg(F.collect_set(F.trunc("invoice_date", "month")).alias("billed"))
    dealers = months.join(realms.df, "dealer_id", "left").withColumn("cohort_month", F.array_min("billed"))
    later = F.sequence("cohort_month", F.add_months(F.lit(until), -1), F.expr("INTERVAL 1 MONTH"))
    grid = dealers.select("realm_id", "cohort_month", "billed", F.explode(later).alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (
        grid.groupBy("realm_id", "cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("dealers"), F.count_if(F.array_contains("billed", F.col("month"))).alias("active_dealers"))
        .select(
            "realm_id", "cohort_month", "month", since.alias("months_since"), "dealers", "active_dealers",
            (F.col("active_dealers") / F.col("dealers")).alias("retention"),
        )
    )
