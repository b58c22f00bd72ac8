"""Why billed revenue changed from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.features.dimension import DealerRealms
from dealerlens.features.retention import invoices

#: What a dealer's bill does against the month before; the amounts of a month add up to its change.
MOVES = ("new_amount", "returned_amount", "raised_amount", "lowered_amount", "lost_amount")


def monthly_bills(billing: DataFrame, until: dt.date) -> DataFrame:
    """What each dealer is billed in each month before ``until``: ``dealer_id``, ``month``, ``bill``.

    An invoice that was loaded again counts once; a missing amount counts as 0.
    """
    return (
        invoices(billing).where(F.col("dealer_id").isNotNull() & (F.col("invoice_date") < F.lit(until)))
        .groupBy("dealer_id", F.trunc("invoice_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("invoice_amount"), F.lit(0)).cast("decimal(22,2)").alias("bill"))
    )


def revenue_bridge(billing: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """Per realm and month before that of ``as_of``: last month's bills, what changed them, and this month's.

    ``opening`` plus the five amounts is ``closing``.  Invoices are summed per dealer and month
    before anything is compared, so a dealer's window holds one row a month however many
    invoices it has.  Months in which a realm bills nobody have a row too, from its first billed
    month on.  Dealers without a realm form a group of their own.
    """
    until = as_of.replace(day=1)
    own = Window.partitionBy("dealer_id").orderBy("month")
    bills = monthly_bills(billing, until).select(
        "dealer_id", "month", "bill",
        F.lag("month").over(own).alias("last_month"), F.lag("bill").over(own).alias("last_bill"),
        F.lead("month").over(own).alias("next_month"),
    ).join(realms.df, "dealer_id", "left")

    following = F.add_months("month", 1)
    steady = F.col("last_month") == F.add_months("month", -1)
    change = F.col("bill") - F.col("last_bill")
    zero = F.lit(0).cast("decimal(22,2)")
    kinds = {
        "opening": F.when(steady, F.col("last_bill")),
        "new_amount": F.when(F.col("last_month").isNull(), F.col("bill")),
        "returned_amount": F.when(~steady, F.col("bill")),
        "raised_amount": F.when(steady & (change > 0), change),
        "lowered_amount": F.when(steady & (change < 0), change),
        "closing": F.col("bill"),
    }
    lost = {"opening": F.col("bill"), "lost_amount": -F.col("bill")}
    names = ["opening", *MOVES, "closing"]

    def entry(month, amounts):
        values = [F.coalesce(amounts.get(name, zero), zero).cast("decimal(22,2)").alias(name) for name in names]
        return F.struct(month.alias("month"), *values)

    leaves = (following < F.lit(until)) & (F.col("next_month").isNull() | (F.col("next_month") > following))
    entries = F.array_compact(F.array(entry(F.col("month"), kinds), F.when(leaves, entry(following, lost))))
    sums = (
        bills.select("realm_id", F.explode(entries).alias("entry")).select("realm_id", "entry.*")
        .groupBy("realm_id", "month").agg(*[F.sum(name).cast("decimal(22,2)").alias(name) for name in names])
    )
    # A realm has one row a month by now, so its months fit one row.
    billed = F.map_from_entries(F.collect_list(F.struct("month", F.struct(*names)))).alias("billed")
    months = F.sequence("first", F.add_months(F.lit(until), -1), F.expr("INTERVAL 1 MONTH"))
    grid = sums.groupBy("realm_id").agg(F.min("month").alias("first"), billed)
    return grid.select("realm_id", "billed", F.explode(months).alias("month")).select(
        "realm_id", "month", *[F.coalesce(F.col("billed")[F.col("month")][name], zero).alias(name) for name in names]
    )
