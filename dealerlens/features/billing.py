"""Billing movement, the standing bill and low-billing flags.

A dealer's invoices are ordered by ``invoice_date`` (NULL last), ``invoice_no`` and
``payment_date`` (NULL first).  The change is the amount minus the previous invoice's in
that order, exact to the cent, and 0 on the first invoice or when either amount is NULL;
its status is ``U`` (up), ``D`` (down) or ``A`` (same).  The *standing bill* is the amount,
even NULL, of the dealer's last invoice whose change is not negative: a dealer whose bill
just fell is judged on the earlier amount.  Each realm has a threshold; a flag marks
dealers whose standing bill is strictly below their realm's.

Rows with a NULL ``dealer_id`` form no group: change 0, status ``A``, and NULL standing bill
and flags.  Dealer ids missing from the dealer master are grouped like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.features.dimension import DealerRealms
from dealerlens.functions import dates
from dealerlens.functions.labels import binary_flag, first_match, realm_label
from dealerlens.operators.ordered import ORDER_KEY, with_previous

#: The invoice order within a dealer: (column, NULLs last).
INVOICE_ORDER = (("invoice_date", True), ("invoice_no", False), ("payment_date", False))

BILLING_COLUMNS = [
    "invoice_no", "dealer_id", "invoice_amount", "invoice_date", "payment_due_date", "payment_date",
]


def billing_movements(billing: DataFrame) -> DataFrame:
    """Billing rows with ``billing_change_previous_month`` and ``dealer_change_status``."""
    moved = with_previous(
        billing.select(*BILLING_COLUMNS), "dealer_id", INVOICE_ORDER, ["invoice_amount"]
    )
    change = (
        F.when(
            F.col("has_previous"),
            F.coalesce(F.col("invoice_amount") - F.col("previous_invoice_amount"), F.lit(0)),
        )
        .otherwise(F.lit(0))
        .cast("decimal(13,2)")
    )
    return moved.select(
        *BILLING_COLUMNS, ORDER_KEY, change.alias("billing_change_previous_month")
    ).withColumn(
        "dealer_change_status",
        first_match(
            [
                (F.col("billing_change_previous_month") > 0, "U"),
                (F.col("billing_change_previous_month") < 0, "D"),
            ],
            "A",
        ),
    )


def standing_invoices(movements: DataFrame) -> DataFrame:
    """One row per non-NULL dealer: its last invoice that did not lower the bill.

    ``order_key`` orders a dealer's invoices as the movement order does, so the latest
    qualifying invoice is a hash aggregate with partial aggregation on each partition.
    """
    return (
        movements.where(
            F.col("dealer_id").isNotNull() & F.col("dealer_change_status").isin("A", "U")
        )
        .groupBy("dealer_id")
        .agg(
            *[
                F.max_by(F.col(c), F.col(ORDER_KEY)).alias(c)
                for c in ("invoice_no", "invoice_date", "invoice_amount")
            ]
        )
    )


def dealer_last_billing(billing: DataFrame) -> DataFrame:
    """Per billed dealer: ``invoice_no``, ``invoice_date``, ``invoice_amount`` of its standing invoice."""
    return standing_invoices(billing_movements(billing))


def low_billing_flags(standing_amount: str = "last_month_billing_amount") -> dict[str, object]:
    """The four 0/1 flags, NULL on rows without a dealer, keyed by column name."""
    flags = {}
    for rule in config.REALM_RULES:
        if rule.billing_threshold is None:
            continue
        below = (F.col(standing_amount) < rule.billing_threshold) & (F.col("realm_id") == rule.realm_id)
        flags[rule.billing_label] = (
            F.when(F.col("dealer_id").isNull(), F.lit(None)).otherwise(binary_flag(below)).cast("int")
        )
    return flags


def standing_amounts(movements: DataFrame) -> DataFrame:
    """Per billed dealer: the amount of its standing invoice."""
    return standing_invoices(movements).select(
        "dealer_id", F.col("invoice_amount").alias("last_month_billing_amount")
    )


def billing_with_standing(billing: DataFrame, realms: DealerRealms) -> DataFrame:
    """Billing movements plus ``realm_id``, the standing bill and the flags."""
    moves = billing_movements(billing)
    # Realm and standing bill are put together per dealer first, so invoices are joined once
    # and adaptive execution can split a hot dealer's partition.
    dealers = realms.df.join(standing_amounts(moves), "dealer_id", "full")
    rows = moves.join(dealers, "dealer_id", "left")
    return rows.select("*", *[col.alias(name) for name, col in low_billing_flags().items()])


def _ordered(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("invoice_date").asc_nulls_last(), F.col("invoice_no").asc())


def billing_features(billing: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """Per invoice: movement, standing bill, flags and calendar, ordered by invoice date."""
    rows = billing_with_standing(billing, realms)
    out = _ordered(
        rows.select(
            "invoice_no", "dealer_id", "invoice_amount", "payment_due_date", "payment_date",
            "realm_id", "last30_billing_350", "last30_billing_270", "last30_billing_325",
            "billing_change_previous_month", "dealer_change_status", "last_month_billing_amount",
            "last30_billing_500",
            dates.previous_month_end(as_of).alias("event_date"),
            *dates.year_month(F.col("invoice_date"), "invoice"),
            "invoice_date",
        )
    )
    return out.drop("invoice_date")


def billing_parameters(billing: DataFrame, realms: DealerRealms) -> DataFrame:
    """Per invoice: standing bill and flags labelled with the realm's billing parameter."""
    rows = billing_with_standing(billing, realms)
    return _ordered(
        rows.select(
            "invoice_no", "dealer_id", "realm_id", "last_month_billing_amount",
            "last30_billing_500", "last30_billing_350", "last30_billing_270", "last30_billing_325",
            "invoice_date",
            realm_label(F.col("realm_id"), "billing_label").alias("parameter_name"),
        )
    )


def billing_calendar(billing: DataFrame, as_of: dt.date) -> DataFrame:
    """Per invoice: the run's reporting date and the invoice's calendar year and month."""
    return billing.select(
        "invoice_no", "dealer_id",
        dates.previous_month_end(as_of).alias("event_date"),
        *dates.year_month(F.col("invoice_date"), "invoice"),
    )


def billing_parameter_name(billing: DataFrame, realms: DealerRealms) -> DataFrame:
    """Per invoice: ``realm_id`` and the realm's billing parameter name."""
    rows = realms.attach(billing.sparkSession, billing.select("invoice_no", "dealer_id"))
    return rows.select(
        "invoice_no", "dealer_id", "realm_id",
        realm_label(F.col("realm_id"), "billing_label").alias("parameter_name"),
    )
