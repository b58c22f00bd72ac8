"""Reading staged CSV members into typed DataFrames.

The text is read by Spark's CSV reader as strings first: headered, RFC 4180 quoting with
doubled quotes, quoted line breaks allowed.  Fields holding a missing-value token (empty,
``NA``, ``N/A``, ``null``, ``NaN``, ``None`` and the other tokens pandas treats as missing)
become NULL, and only then are the columns cast to the table's declared types.  A whole
number may be written with decimals (``5.0``).  A value that its column can't hold is reported
with the column's name, so that no complete row is dropped unnoticed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens import config


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )


def read_csv_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All columns as text, named by the header; text is kept exactly as written."""
    return _reader(spark).csv(list(paths))


def read_csv_inferred(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Columns typed by Spark's inference, for tables with no declared schema."""
    typed = _reader(spark).option("inferSchema", "true").option("nullValue", "").csv(list(paths))
    return typed.select(*[
        (missing_to_null(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name)
        for f in typed.schema.fields
    ])


def missing_to_null(col: Column, tokens: Sequence[str] = config.MISSING_TOKENS) -> Column:
    """NULL where the text is one of the missing-value tokens."""
    return F.when(col.isin(*tokens), F.lit(None)).otherwise(col)


def _typed(field: T.StructField) -> tuple[Column, Column]:
    """A column's text, and its value as the declared type; NULL where that can't hold it."""
    raw = missing_to_null(F.col(f"`{field.name}`"))
    if isinstance(field.dataType, T.StringType):
        return raw, raw
    value = raw.try_cast(field.dataType)
    if isinstance(field.dataType, T.IntegralType):
        number = raw.try_cast("decimal(38,10)")
        value = F.coalesce(value, F.when(number == F.floor(number), number.try_cast(field.dataType)))
    return raw, value


def typed_columns(schema: T.StructType) -> list[Column]:
    """The declared columns of ``schema``, parsed from text columns of the same names."""
    return [_typed(field)[1].alias(field.name) for field in schema.fields]


def problem(schema: T.StructType) -> Column:
    """Which value of a row its column can't hold, if any; such a row must not be taken for an incomplete one."""
    found = []
    for field in schema.fields:
        raw, value = _typed(field)
        said = F.concat(F.lit(f"column {field.name} can't hold "), raw, F.lit(f" as {field.dataType.simpleString()}"))
        found.append(F.when(raw.isNotNull() & value.isNull(), said))
    return F.coalesce(*found)
