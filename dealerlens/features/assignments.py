"""Who looks after a dealer: sales rep and manager on a reporting date, and signals reported by them.

The assignment history holds every assignment with the day it takes effect.  The one that counts
is the latest on or before the reporting date; of several on one day, the one entered last.  A
vacant post counts too: its NULL rep or manager is not filled from an older assignment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.operators.joins import checked_lookup


def current_assignments(history: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per dealer with an assignment in effect: ``dealer_id``, ``assigned_on``, ``rep_id``, ``manager_id``."""
    latest = F.max(F.struct("assigned_on", "assignment_id", "rep_id", "manager_id")).alias("latest")
    in_effect = history.where(F.col("assigned_on") <= F.lit(as_of))
    return in_effect.groupBy("dealer_id").agg(latest).select(
        "dealer_id", "latest.assigned_on", "latest.rep_id", "latest.manager_id"
    )


def dealer_rep_assignment(
    dealers: DataFrame, history: DataFrame, reps: DataFrame, managers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Every dealer with its current assignment and the names of its rep and manager; NULL where there is none."""
    assigned = dealers.select("dealer_id").join(current_assignments(history, as_of), "dealer_id", "left")
    return (
        assigned.join(checked_lookup(reps.select("rep_id", "rep_name")), "rep_id", "left")
        .join(checked_lookup(managers.select("manager_id", "manager_name")), "manager_id", "left")
        .select("dealer_id", "assigned_on", "rep_id", "rep_name", "manager_id", "manager_name")
    )


def rep_feature_report(features: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """The long feature table of one reporting date, summed up per manager, rep, realm and parameter.

    Each feature row counts once, for whoever looks after its dealer on the reporting date; NULL
    ids, also of dealers without an assignment, form groups of their own.
    """
    assigned = current_assignments(history, as_of).select("dealer_id", "manager_id", "rep_id")
    return (
        features.join(assigned, "dealer_id", "left")
        .groupBy("manager_id", "rep_id", "realm_id", "parameter_name", "event_date")
        .agg(F.count(F.lit(1)).alias("dealers"), F.sum("value").alias("total_value"))
        .select("*", (F.col("total_value") / F.col("dealers")).alias("mean_value"))
    )
