"""Sales rep and manager rollup of dealers billed below their realm's threshold.

The assignment table links a dealer to a sales rep and a sales manager.  It has no key: a
reassigned dealer appears twice, and a rep or manager may be NULL or point to no staff row.
For each (rep, manager) pair in it, the rollup counts the distinct dealers assigned, those
with a known (non-NULL) standing bill, and those whose standing bill is strictly below
their realm's threshold, with the sum of those bills.  A dealer assigned to two pairs
counts in both; an assignment without a dealer is left out.

Both join sides are per dealer, not per invoice.  Assignments are made distinct on
(rep, manager, dealer) before grouping, so the counts are plain counts and a rep holding a
large share of the dealers is combined on each partition before the shuffle.  Staff names
are joined to the grouped result, which has at most one row per assignment pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.features.billing import dealer_last_billing
from dealerlens.features.dimension import DealerRealms
from dealerlens.functions.labels import first_match


def realm_threshold(realm_id: Column) -> Column:
    """The billing threshold of the realm, NULL for realms without one and unknown realms."""
    return first_match(
        [
            (realm_id == rule.realm_id, F.lit(rule.billing_threshold))
            for rule in config.REALM_RULES
            if rule.billing_threshold is not None
        ],
        F.lit(None).cast("int"),
    )


def dealer_billing_status(billing: DataFrame, realms: DealerRealms) -> DataFrame:
    """Per billed dealer: ``dealer_id``, ``standing_amount`` and ``low_billed``."""
    spark = billing.sparkSession
    standing = dealer_last_billing(billing).select(
        "dealer_id", F.col("invoice_amount").alias("standing_amount")
    )
    with_realm = realms.attach(spark, standing)
    low = F.coalesce(F.col("standing_amount") < realm_threshold(F.col("realm_id")), F.lit(False))
    return with_realm.select("dealer_id", "standing_amount", low.alias("low_billed"))


def rep_low_billing(
    assignments: DataFrame,
    billing: DataFrame,
    realms: DealerRealms,
    reps: DataFrame,
    managers: DataFrame,
) -> DataFrame:
    """One row per (rep, manager) pair of the assignment table.

    Columns: ``rep_id``, ``rep_name``, ``manager_id``, ``manager_name`` (names NULL where the
    id has no staff row), ``dealers``, ``billed_dealers`` (standing bill not NULL),
    ``low_billed_dealers`` and ``low_billed_amount`` (the sum of those dealers' standing
    bills; 0 when there are none).
    """
    assigned = (
        assignments.where(F.col("dealer_id").isNotNull())
        .select("rep_id", "manager_id", "dealer_id")
        .distinct()
    )
    status = dealer_billing_status(billing, realms)
    per_pair = (
        assigned.join(status, "dealer_id", "left")
        .groupBy("rep_id", "manager_id")
        .agg(
            F.count(F.lit(1)).alias("dealers"),
            F.count("standing_amount").alias("billed_dealers"),
            F.count_if(F.col("low_billed")).alias("low_billed_dealers"),
            F.coalesce(
                F.sum(F.when(F.col("low_billed"), F.col("standing_amount"))),
                F.lit(0),
            ).cast("decimal(18,2)").alias("low_billed_amount"),
        )
    )
    # Staff ids are unique in their tables, so the name joins keep the row count.
    return (
        per_pair.join(reps.select("rep_id", "rep_name"), "rep_id", "left")
        .join(managers.select("manager_id", "manager_name"), "manager_id", "left")
        .select(
            "rep_id", "rep_name", "manager_id", "manager_name",
            "dealers", "billed_dealers", "low_billed_dealers", "low_billed_amount",
        )
    )
