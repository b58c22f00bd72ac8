"""Data-quality reports over the stored tables: column profiles and orphan keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark type names reported under the names the extracts are documented with.
TYPE_NAMES = {"timestamp_ntz": "timestamp"}

#: Foreign keys the extracts should honour: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("ads_data", "dealer_id", "dealer_master", "dealer_id"),
    ("dealer_activity", "dealer_id", "dealer_master", "dealer_id"),
    ("billing_data", "dealer_id", "dealer_master", "dealer_id"),
    ("omniture_data", "dealer_id", "dealer_master", "dealer_id"),
    ("co_op_data", "dealer_id", "dealer_master", "dealer_id"),
    ("dealer_rep_manager_mapping", "dealer_id", "dealer_master", "dealer_id"),
    ("dealer_rep_manager_mapping", "rep_id", "rep_master", "rep_id"),
    ("dealer_rep_manager_mapping", "manager_id", "manager_master", "manager_id"),
)


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: type, rows, non-NULL values and complete rows.

    One aggregate pass computes every count; ``complete_rows`` counts the rows with no NULL
    in any column, which is what a load keeps.  Empty text counts as present.
    """
    cols = df.columns
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(f"`{c}`").isNotNull()
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(complete).alias("complete_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    types = dict(df.dtypes)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(TYPE_NAMES.get(types[c], types[c])).alias("data_type"),
                    F.col(f"n{i}").alias("non_null"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("c")
    return counts.select(F.lit(table_name).alias("table_name"), "rows", "complete_rows", per_column).select(
        "table_name", "c.column_name", "c.data_type", "rows", "c.non_null", "complete_rows"
    )


def table_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profiles of every table, stacked."""
    parts = [column_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_keys(
    child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Values of ``child.column`` that no parent row holds, with the child rows holding each.

    The child side is aggregated to one row per value first (partial aggregation, so a hot
    value costs no more than any other), then anti-joined with the parent keys.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).cast("bigint").alias("key_value"))
    return values.join(parents, "key_value", "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
        "key_value", "rows",
    )


def orphan_key_report(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Every child value without a parent, over all checked foreign keys."""
    parts = [
        orphan_keys(tables[child], child, col, tables[parent], pcol)
        for child, col, parent, pcol in foreign_keys
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
