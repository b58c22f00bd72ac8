"""Portal activity of realm 1 dealers: recent visits and time spent two to three months back.

``total_days_visit_last3mon`` sums ``total_visits`` over a dealer's records dated after T3;
``avg_TimeSpent_60_90`` sums ``total_time_spend`` over records strictly between T3 and T2.
Both are sums despite their names, and ``-1`` (time not tracked) is added as it is.  The
totals sit on the qualifying records only; other records get 0.  Realm and totals of each
dealer stand in one table, to which the records are joined once.  Only records dated after T3
can qualify, so where the realm isn't asked for only they are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.features.dimension import DealerRealms
from dealerlens.functions import dates
from dealerlens.operators.joins import join_per_key, split_rows

ACTIVITY_COLUMNS = ["id", "dealer_id", "total_time_spend", "total_visits", "date", "realm_id"]


def _tests(as_of: dt.date | Column) -> dict[str, tuple[Column, str]]:
    """Which records each total adds up, whatever the dealer's realm, and the column it adds."""
    known = F.col("dealer_id").isNotNull()
    band = dates.strictly_between(F.col("date"), dates.long_cutoff(as_of), dates.short_cutoff(as_of))
    return {
        config.VISITS_PARAMETER: (known & dates.after(F.col("date"), dates.long_cutoff(as_of)), "total_visits"),
        config.TIME_PARAMETER: (known & band, "total_time_spend"),
    }


def conditional_total(test: Column, value: str) -> Column:
    """Aggregate: sum of ``value`` over rows passing ``test``, NULLs skipped, 0 if none."""
    return F.coalesce(F.sum(F.when(test, F.col(value))), F.lit(0)).cast("bigint")


def _scored(activity: DataFrame, realms: DealerRealms, as_of: dt.date, with_realm: bool) -> DataFrame:
    source = activity.select(*ACTIVITY_COLUMNS[:-1])
    tests = _tests(as_of)
    recent, older = split_rows(source, tests[config.VISITS_PARAMETER][0])
    totals = recent.groupBy("dealer_id").agg(*[conditional_total(t, v).alias(f"_{n}") for n, (t, v) in tests.items()])
    dealers = realms.df.join(totals, "dealer_id", "left")
    joined = join_per_key(source if with_realm else recent, dealers, "dealer_id", realms.max_rows)
    tracked = F.col("realm_id") == config.ACTIVITY_REALM
    scored = joined.select(
        *ACTIVITY_COLUMNS,
        *[
            F.when(tracked & test, F.coalesce(F.col(f"_{name}"), F.lit(0))).otherwise(F.lit(0))
            .cast("bigint").alias(name)
            for name, (test, _) in tests.items()
        ],
    )
    if with_realm:
        return scored
    rest = older.withColumn("realm_id", F.lit(None).cast("int")).select(
        *ACTIVITY_COLUMNS, *[F.lit(0).cast("bigint").alias(name) for name in tests]
    )
    return scored.unionByName(rest)


def activity_totals(activity: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """Per activity record: ``id``, ``dealer_id`` and the two totals (0 where not qualifying)."""
    return _scored(activity, realms, as_of, with_realm=False).select(
        "id", "dealer_id", config.VISITS_PARAMETER, config.TIME_PARAMETER
    )


def activity_features(activity: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """Per activity record: source columns, ``realm_id`` and the two totals."""
    return _scored(activity, realms, as_of, with_realm=True)
