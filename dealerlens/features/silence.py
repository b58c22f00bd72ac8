"""How long dealers have been silent on every channel, held against their own habits."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def active_days(channels: list[tuple[DataFrame, str]], as_of: dt.date) -> DataFrame:
    """The different days before ``as_of`` on which each dealer did anything: ``dealer_id``, ``day``.

    Each channel is a table and its column with the time of the deed.
    """
    days = [
        rows.where(F.col("dealer_id").isNotNull() & (F.col(when) < F.lit(as_of))).select("dealer_id", F.to_date(when).alias("day"))
        for rows, when in channels
    ]
    return reduce(DataFrame.unionAll, days).distinct()


def dealer_silence(dealers: DataFrame, channels: list[tuple[DataFrame, str]], as_of: dt.date) -> DataFrame:
    """Per dealer: days since it last did anything, and how often it was silent for so long before.

    ``as_long_before`` is the share of the gaps between its active days that are at least as long
    as the present silence; 0 means that it was never silent for so long.  It is NULL with fewer
    than two active days.  Rows are made distinct by dealer and day before they are gathered, so
    a dealer's list is as long as the calendar at most.
    """
    today, days, last = F.lit(as_of), F.col("days"), F.element_at("days", -1)

    def gap(day: Column, following: Column) -> Column:
        return F.date_diff(following, day)

    count = F.size("days")
    gaps = F.zip_with(F.slice("days", F.lit(1), count - 1), F.slice("days", F.lit(2), count - 1), gap)
    known = (
        active_days(channels, as_of).groupBy("dealer_id").agg(F.array_sort(F.collect_list("day")).alias("days"))
        .select("dealer_id", days, gaps.alias("gaps"), last.alias("last_active_day"), F.date_diff(today, last).alias("silent_days"))
    )
    as_long = F.size(F.filter("gaps", lambda days_between: days_between >= F.col("silent_days")))
    habits = known.select(
        "dealer_id", F.size("days").cast("long").alias("active_days"), "last_active_day", "silent_days",
        F.try_divide(as_long.cast("double"), F.size("gaps")).alias("as_long_before"),
    )
    return dealers.select("dealer_id").join(habits, "dealer_id", "left").withColumn(
        "active_days", F.coalesce("active_days", F.lit(0).cast("long"))
    )
