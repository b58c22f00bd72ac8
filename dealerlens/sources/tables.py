"""Reading the stored extracts.

A *table root* is a folder holding one Parquet dataset per table, named after the table
(``<root>/<table>.parquet``, or ``<root>/<table>`` as written by the ingest job).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.ingest.store import read_stored


def _load(spark: SparkSession, root: str, name: str) -> DataFrame:
    root = root.rstrip("/")
    try:
        return spark.read.parquet(f"{root}/{name}.parquet")
    except AnalysisException:
        # A table stored by the archive load: a folder partitioned by load time.
        return read_stored(spark, root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table, checking that its declared columns are present.

    Extra columns are passed through; a declared column with another type is cast to the
    declared type, because every feature relies on them (exact money, dates).
    """
    df = _load(spark, root, name)
    declared = config.TABLE_SCHEMAS.get(name)
    if declared is not None:
        actual = {f.name: f.dataType for f in df.schema.fields}
        for field in declared.fields:
            if field.name not in actual:
                raise ValueError(f"{name}: column {field.name} is missing")
            if actual[field.name] != field.dataType:
                df = df.withColumn(field.name, F.col(field.name).cast(field.dataType))
    return df


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables of one root."""
    return {name: read_table(spark, root, name) for name in names}
