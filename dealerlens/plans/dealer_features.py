"""Runnable feature jobs over a table root.

Each job takes the session, the folder holding the stored tables, and its parameters, and
returns a DataFrame.  The building blocks live in :mod:`dealerlens.features`; these
functions only read the tables a job needs and wire them together.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.features import activity as activity_f
from dealerlens.features import ads as ads_f
from dealerlens.features import billing as billing_f
from dealerlens.features import assignments, coop, dimension, feature_table, outcomes, payments, retention, revenue, silence, staff, web
from dealerlens.functions import dates
from dealerlens.ingest import quality
from dealerlens.session import shared_path
from dealerlens.sources.tables import read_table



def _realms(spark: SparkSession, root: str) -> dimension.DealerRealms:
    return dimension.dealer_realms(
        read_table(spark, root, "dealer_master"), read_table(spark, root, "realm_type")
    )


def dealer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Dealers with realm and category names replaced by their lookup ids."""
    return dimension.dealer_dimension(
        read_table(spark, root, "dealer_master"),
        read_table(spark, root, "realm_type"),
        read_table(spark, root, "category"),
    )


def dealer_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Dealers whose realm or category name matches no lookup row."""
    return dimension.dealer_lookup_misses(
        read_table(spark, root, "dealer_master"),
        read_table(spark, root, "realm_type"),
        read_table(spark, root, "category"),
    )


def _ads(spark: SparkSession, root: str, as_of) -> DataFrame:
    return ads_f.ads_photo_means(
        read_table(spark, root, "ads_data"), _realms(spark, root), config.as_date(as_of)
    )


def ads_photos_cycle(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per ad: a realm 1 dealer's mean photos per ad posted after T3."""
    return _ads(spark, root, as_of).select("ad_id", "dealer_id", "cycle_tot_posted_ad_pic_last")


def ads_photos_truck(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per ad: a realm 3 dealer's mean photos over recent ads with more than five photos."""
    return _ads(spark, root, as_of).select("ad_id", "dealer_id", "truck_tot_posted_ad_pic_last")


def ads_photos_rv(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per ad: a realm 2 dealer's mean photos over recent ads with more than five photos."""
    return _ads(spark, root, as_of).select("ad_id", "dealer_id", "rv_tot_posted_ad_pic_last")


def ads_parameter_name(spark: SparkSession, root: str) -> DataFrame:
    """Per ad: the feature parameter name of its dealer's realm."""
    return ads_f.ads_parameter_name(read_table(spark, root, "ads_data"), _realms(spark, root))


def ads_features(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per ad: the three photo means and the realm's ad label."""
    return ads_f.ads_features(
        read_table(spark, root, "ads_data"), _realms(spark, root), config.as_date(as_of)
    )


def activity_features(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per activity record: recent visits and time spent two to three months back."""
    return activity_f.activity_features(
        read_table(spark, root, "dealer_activity"), _realms(spark, root), config.as_date(as_of)
    )


def activity_visits_3m(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per activity record: a realm 1 dealer's visits since T3."""
    return _activity(spark, root, as_of).select("id", "dealer_id", config.VISITS_PARAMETER)


def activity_time_60_90(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per activity record: a realm 1 dealer's time spent between T3 and T2."""
    return _activity(spark, root, as_of).select("id", "dealer_id", config.TIME_PARAMETER)


def _activity(spark: SparkSession, root: str, as_of) -> DataFrame:
    return activity_f.activity_totals(
        read_table(spark, root, "dealer_activity"), _realms(spark, root), config.as_date(as_of)
    )


def _billing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "billing_data")


def billing_change(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: the amount's move from the dealer's previous invoice."""
    return billing_f.billing_movements(_billing(spark, root)).select(
        "invoice_no", "dealer_id", "invoice_date", "invoice_amount", "billing_change_previous_month"
    )


def billing_change_status(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: U, D or A for a bill that went up, down or stayed the same."""
    return billing_f.billing_movements(_billing(spark, root)).select(
        "invoice_no", "dealer_id", "dealer_change_status"
    )


def billing_last_amount(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: the dealer's standing bill."""
    moves = billing_f.billing_movements(_billing(spark, root))
    return moves.join(billing_f.standing_amounts(moves), "dealer_id", "left").select(
        "invoice_no", "dealer_id", "last_month_billing_amount"
    )


def billing_low_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: the four low-billing flags."""
    rows = billing_f.billing_with_standing(_billing(spark, root), _realms(spark, root))
    return rows.select(
        "invoice_no", "dealer_id", "realm_id",
        "last30_billing_500", "last30_billing_350", "last30_billing_270", "last30_billing_325",
    )


def billing_calendar(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per invoice: the reporting date and the invoice's year and month."""
    return billing_f.billing_calendar(_billing(spark, root), config.as_date(as_of))


def billing_parameter_name(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: the billing parameter name of its dealer's realm."""
    return billing_f.billing_parameter_name(_billing(spark, root), _realms(spark, root))


def billing_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: standing bill and flags with the realm's billing label, by invoice date."""
    return billing_f.billing_parameters(_billing(spark, root), _realms(spark, root))


def billing_features(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per invoice: movement, standing bill, flags and calendar, by invoice date."""
    return billing_f.billing_features(
        _billing(spark, root), _realms(spark, root), config.as_date(as_of)
    )


def dealer_last_billing(spark: SparkSession, root: str) -> DataFrame:
    """Per billed dealer: the invoice its billing flags are judged on."""
    return billing_f.dealer_last_billing(_billing(spark, root))


def payment_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: days late beyond the grace period, the on-time label and payment label."""
    return payments.payment_timeliness(_billing(spark, root), _realms(spark, root))


def web_hits_60_90(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Web hits on realm 2 dealers' pages between T3 and T2, ordered by report date."""
    return web.web_hits_60_90(
        read_table(spark, root, "omniture_data"), _realms(spark, root), config.as_date(as_of)
    )


def coop_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Co-op claims with calendar year and month instead of the date."""
    return coop.coop_calendar(read_table(spark, root, "co_op_data"))


def feature_table_path(spark: SparkSession, root: str) -> str:
    """Where the convenience runners keep the feature table built from ``root``."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return shared_path(spark, "dealer_feature_table", digest)


def build_feature_table(
    spark: SparkSession, root: str, months: list[dt.date], path: str | None = None
) -> DataFrame:
    """Compute the feature table for ``months``, write it, and return the written rows."""
    rows = _feature_rows(spark, root, months)
    path = path or feature_table_path(spark, root)
    ends = [_previous_month_end(config.as_date(m)) for m in months]
    feature_table.write_feature_table(rows, path, ends)
    return feature_table.read_feature_table(spark, path, ends)


def _previous_month_end(as_of: dt.date) -> dt.date:
    """The reporting date of a run on ``as_of``, as a Python date."""
    return as_of.replace(day=1) - dt.timedelta(days=1)


def dealer_feature_table(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The long feature table for one reporting date, written and read back."""
    return build_feature_table(spark, root, [config.as_date(as_of)])


def dealer_feature_backfill(
    spark: SparkSession,
    root: str,
    first=config.DEFAULT_BACKFILL[0],
    last=config.DEFAULT_BACKFILL[1],
) -> DataFrame:
    """The feature table for every month from ``first`` to ``last``, in one pass."""
    return build_feature_table(spark, root, dates.month_starts(first, last))



def _feature_rows(spark: SparkSession, root: str, months: list[dt.date], known_then: bool = False) -> DataFrame:
    return feature_table.dealer_feature_rows(
        _realms(spark, root),
        read_table(spark, root, "ads_data"),
        read_table(spark, root, "dealer_activity"),
        read_table(spark, root, "billing_data"),
        read_table(spark, root, "omniture_data"),
        months,
        known_then,
    )


def dealer_feature_wide(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The feature table for one reporting date, one row per dealer, a column per parameter."""
    return feature_table.wide_features(_feature_rows(spark, root, [config.as_date(as_of)]))


def dealer_rep_assignment(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Every dealer with the sales rep and manager who look after it on the reporting date."""
    return assignments.dealer_rep_assignment(
        read_table(spark, root, "dealer_master"),
        read_table(spark, root, "rep_assignment_history"),
        read_table(spark, root, "rep_master"),
        read_table(spark, root, "manager_master"),
        config.as_date(as_of),
    )


def rep_feature_report(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """All retention signals per sales manager, rep and realm, over the dealers each looks after."""
    return assignments.rep_feature_report(
        _feature_rows(spark, root, [config.as_date(as_of)]),
        read_table(spark, root, "rep_assignment_history"),
        config.as_date(as_of),
    )


def dealer_overdue_balance(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per dealer: what it owes on invoices past their due date."""
    return retention.overdue_balances(_billing(spark, root), config.as_date(as_of))


def dealer_retention_cohorts(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per realm and month of first invoice: the share of dealers still billed in each later month."""
    return retention.retention_cohorts(_billing(spark, root), _realms(spark, root), config.as_date(as_of))


def billed_revenue_bridge(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per realm and month: billed revenue, and the new, returning, raised, lowered and lost bills that changed it."""
    return revenue.revenue_bridge(_billing(spark, root), _realms(spark, root), config.as_date(as_of))


def dealer_silence(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Every dealer with the days since it last did anything, and how often it was silent for so long before."""
    channels = {"ads_data": "create_date", "dealer_activity": "date", "billing_data": "payment_date", "co_op_data": "co_op_date"}
    return silence.dealer_silence(
        read_table(spark, root, "dealer_master"),
        [(read_table(spark, root, table), when) for table, when in channels.items()],
        config.as_date(as_of),
    )


def retention_signal_strength(
    spark: SparkSession, root: str, first=config.DEFAULT_OUTCOMES[0], last=config.DEFAULT_OUTCOMES[1]
) -> DataFrame:
    """Per realm and feature parameter: how well it told leaving dealers from staying ones in past months."""
    months = dates.month_starts(first, last)
    return outcomes.signal_strength(
        _feature_rows(spark, root, months, known_then=True), outcomes.active_dealers(_billing(spark, root), months)
    )


def dealer_leaving_risk(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Every billed dealer's chance of leaving within three months, learned from earlier months."""
    as_of = config.as_date(as_of)
    billing = _billing(spark, root).where(F.col("invoice_date") < F.lit(as_of))
    months = [*outcomes.learning_months(billing, as_of), as_of]
    return outcomes.leaving_risk(
        feature_table.wide_features(_feature_rows(spark, root, months, known_then=True)),
        outcomes.active_dealers(billing, months),
        _realms(spark, root),
        as_of,
    )


def coop_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Co-op claims, net amount and reversals per dealer and calendar month."""
    return coop.coop_monthly_spend(read_table(spark, root, "co_op_data"))


def rep_low_billing(spark: SparkSession, root: str) -> DataFrame:
    """Per sales rep and manager pair: dealers assigned, billed, and billed below threshold."""
    return staff.rep_low_billing(
        read_table(spark, root, "dealer_rep_manager_mapping"),
        _billing(spark, root),
        _realms(spark, root),
        read_table(spark, root, "rep_master"),
        read_table(spark, root, "manager_master"),
    )


def table_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, rows, non-NULL values and complete rows of every column of every table."""
    return quality.table_column_profile(
        {name: read_table(spark, root, name) for name in config.TABLE_SCHEMAS}
    )


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Dealer, rep and manager references that have no parent row."""
    names = {t for fk in quality.FOREIGN_KEYS for t in (fk[0], fk[2])}
    return quality.orphan_key_report({name: read_table(spark, root, name) for name in names})
