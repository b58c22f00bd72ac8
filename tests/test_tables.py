"""Reading tables: a wrong folder is an error, a table without rows is not."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from dealerlens.sources.tables import read_table


def test_a_missing_table_root_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path / "nowhere"), "billing_data")


def test_a_declared_table_that_no_load_stored_is_empty(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "store" / "other" / "created_at=2025-01-01"))
    assert read_table(spark, str(tmp_path / "store"), "billing_data").count() == 0
