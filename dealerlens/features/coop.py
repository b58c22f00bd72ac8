"""Co-op marketing claims with their date replaced by calendar year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.functions import dates


def coop_calendar(co_op: DataFrame) -> DataFrame:
    """``co_op_id``, ``dealer_id``, ``co_op_amount``, ``co_op_year``, ``co_op_month``."""
    return co_op.select(
        "co_op_id", "dealer_id", "co_op_amount", *dates.year_month(F.col("co_op_date"), "co_op")
    )


def coop_monthly_spend(co_op: DataFrame) -> DataFrame:
    """Per dealer and calendar month of the claim: claims, net amount and reversals.

    Reversals (negative amounts) are netted into the amount; claims without a dealer
    are left out, undated claims count under a NULL month, NULL amounts are skipped.  A grouped aggregate, so a dealer with many
    claims is combined on each partition before the shuffle.
    """
    return (
        co_op.where(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id", *dates.year_month(F.col("co_op_date"), "co_op"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("co_op_amount").cast("decimal(18,2)").alias("net_amount"),
            F.count_if(F.col("co_op_amount") < 0).alias("reversals"),
        )
    )
