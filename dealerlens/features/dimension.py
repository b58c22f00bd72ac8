"""The dealer dimension: realm and category names resolved to lookup ids.

Names are matched exactly, as SQL equality does: case, spaces and Unicode matter, and a
NULL name matches nothing.  The lookups are fixed-size tables and are broadcast after a
row-count check; the dealer side is never broadcast unless its size is known to fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.operators.joins import bounded_join, checked_lookup


@dataclass(frozen=True)
class DealerRealms:
    """``(dealer_id, realm_id)`` for every dealer, with a bound on its row count."""

    df: DataFrame
    max_rows: int

    def attach(self, spark: SparkSession, fact: DataFrame, how: str = "left") -> DataFrame:
        """Add ``realm_id`` to fact rows by ``dealer_id``; unknown dealers get NULL."""
        return bounded_join(spark, fact, self.df, "dealer_id", how, self.max_rows)

    def of_realms(self, realm_ids: list[int]) -> DealerRealms:
        """Only the dealers of the given realms."""
        return DealerRealms(self.df.where(F.col("realm_id").isin(realm_ids)), self.max_rows)


def _lookup(table: DataFrame, id_name: str, name_name: str) -> DataFrame:
    return checked_lookup(
        table.select(F.col("id").alias(id_name), F.col("name").alias(name_name))
    )


def dealer_realms(dealer_master: DataFrame, realm_type: DataFrame) -> DealerRealms:
    """Map every dealer to the realm whose name equals its ``realm_name`` exactly."""
    rows = dealer_master.count()
    df = dealer_master.select("dealer_id", "realm_name").join(
        _lookup(realm_type, "realm_id", "realm_name"), "realm_name", "left"
    )
    return DealerRealms(df.select("dealer_id", "realm_id"), rows)


def dealer_dimension(
    dealer_master: DataFrame, realm_type: DataFrame, category: DataFrame
) -> DataFrame:
    """One row per dealer: ``dealer_id``, ``dealer_name``, ``realm_id``, ``category_id``."""
    return (
        dealer_master.join(_lookup(realm_type, "realm_id", "realm_name"), "realm_name", "left")
        .join(_lookup(category, "category_id", "category_name"), "category_name", "left")
        .select("dealer_id", "dealer_name", "realm_id", "category_id")
    )


def dealer_lookup_misses(
    dealer_master: DataFrame, realm_type: DataFrame, category: DataFrame
) -> DataFrame:
    """Dealers whose realm or category name resolves to no lookup id."""
    resolved = dealer_master.join(
        _lookup(realm_type, "realm_id", "realm_name"), "realm_name", "left"
    ).join(_lookup(category, "category_id", "category_name"), "category_name", "left")
    return resolved.select(
        "dealer_id",
        "realm_name",
        "category_name",
        F.col("realm_id").isNull().alias("realm_missing"),
        F.col("category_id").isNull().alias("category_missing"),
    ).where(F.col("realm_missing") | F.col("category_missing"))
