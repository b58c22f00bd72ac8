"""Run parameters, realm rules and the declared schemas of the dealer extracts.

Every date the features use is derived from one reporting date, ``as_of``.  The realm
rules are data: adding a market vertical means adding a row here, not new code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

#: Reporting date used when a job is run without one.
DEFAULT_AS_OF = dt.date(2025, 10, 1)

#: First and last reporting months of a backfill run without a range.
DEFAULT_BACKFILL = (dt.date(2025, 1, 1), dt.date(2025, 12, 1))

#: First and last month starts whose leavers are looked at without a range: all outcomes known by the reporting date.
DEFAULT_OUTCOMES = (dt.date(2024, 7, 1), dt.date(2025, 7, 1))

#: Months back from ``as_of`` for the long (T3) and short (T2) cutoffs.
LONG_CUTOFF_MONTHS = 3
SHORT_CUTOFF_MONTHS = 2

#: Days of grace after the due date before a payment counts as late.
PAYMENT_GRACE_DAYS = 30

#: Label used where a realm has no parameter; the three-letter text, not a NULL.
NO_PARAMETER = "NaN"

#: Text of the payment label for invoices that are not late.
ON_TIME = "on time"


@dataclass(frozen=True)
class RealmRule:
    """What the features need to know about one market vertical."""

    realm_id: int
    ad_label: str | None
    billing_threshold: int | None
    billing_label: str | None
    payment_label: str | None


#: Realm rules: ad label, low-billing threshold and its label, payment label.
#: Realm 2 is RV and realm 3 is Truck; realm 2 has no payment label, realm 4 no ad label.
REALM_RULES: tuple[RealmRule, ...] = (
    RealmRule(1, "tot_posted_ad_pic_last3mon_per", 500, "last30_billing_500", "on_time_payments_1"),
    RealmRule(2, "tot_posted_ad_5pic_last3mon_per", 350, "last30_billing_350", None),
    RealmRule(3, "tot_posted_ad_5pic_last3mon_per", 270, "last30_billing_270", "on_time_payments_2"),
    RealmRule(4, None, 325, "last30_billing_325", "on_time_payments_3"),
)

#: Realm whose portal activity is tracked, and realm whose web clicks are counted.
ACTIVITY_REALM = 1
WEB_REALM = 2

#: Ad features: output column, realm, and whether only ads with more than five photos count.
AD_FEATURES: tuple[tuple[str, int, bool], ...] = (
    ("cycle_tot_posted_ad_pic_last", 1, False),
    ("truck_tot_posted_ad_pic_last", 3, True),
    ("rv_tot_posted_ad_pic_last", 2, True),
)
#: Photo count an ad must exceed for the five-photo features.
MIN_PHOTOS_EXCLUSIVE = 5

#: Parameter names of the activity and web signals in the long feature table.
VISITS_PARAMETER = "total_days_visit_last3mon"
TIME_PARAMETER = "avg_TimeSpent_60_90"
CLICKS_PARAMETER = "clicks_dealer_website_60_90"

#: Text a CSV field may hold to mean "missing" (the tokens pandas treats as NA by default).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

#: Tables whose first column names a row, so that a later archive's row is a new state of it.
KEYED_TABLES = ("realm_type", "category", "manager_master", "dealer_master", "rep_master")

#: Audit columns stamped in front of every loaded row.
AUDIT_COLUMNS = ("created_at", "last_updated_at")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_MONEY = T.DecimalType(12, 2)

#: Declared schema of every extract the nightly archive delivers, first column first.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "realm_type": _schema(("id", T.IntegerType()), ("name", T.StringType())),
    "category": _schema(("id", T.IntegerType()), ("name", T.StringType())),
    "manager_master": _schema(("manager_id", T.IntegerType()), ("manager_name", T.StringType())),
    "dealer_master": _schema(
        ("dealer_id", T.LongType()), ("dealer_name", T.StringType()),
        ("realm_name", T.StringType()), ("category_name", T.StringType()),
    ),
    "rep_master": _schema(("rep_id", T.LongType()), ("rep_name", T.StringType())),
    "dealer_rep_manager_mapping": _schema(
        ("dealer_id", T.LongType()), ("rep_id", T.LongType()), ("manager_id", T.IntegerType()),
    ),
    "ads_data": _schema(
        ("ad_id", T.LongType()), ("dealer_id", T.LongType()),
        ("photo_count", T.IntegerType()), ("create_date", T.DateType()),
    ),
    "dealer_activity": _schema(
        ("id", T.LongType()), ("dealer_id", T.LongType()), ("total_time_spend", T.IntegerType()),
        ("total_visits", T.IntegerType()), ("date", T.DateType()),
    ),
    "billing_data": _schema(
        ("invoice_no", T.LongType()), ("dealer_id", T.LongType()), ("invoice_amount", _MONEY),
        ("invoice_date", T.DateType()), ("payment_due_date", T.DateType()),
        ("payment_date", T.TimestampNTZType()),
    ),
    "omniture_data": _schema(
        ("hit_id", T.LongType()), ("dealer_id", T.LongType()), ("hit_date", T.DateType()),
        ("create_date", T.DateType()), ("date", T.DateType()), ("page_url", T.StringType()),
    ),
    "co_op_data": _schema(
        ("co_op_id", T.LongType()), ("dealer_id", T.LongType()),
        ("co_op_date", T.DateType()), ("co_op_amount", _MONEY),
    ),
}


#: Largest row count accepted for a lookup table before it is broadcast.
LOOKUP_MAX_ROWS = 100_000


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
