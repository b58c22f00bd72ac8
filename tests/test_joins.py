"""Size-checked broadcasts: within the bound a side is broadcast, beyond it the join still runs."""

from __future__ import annotations

from dealerlens.operators.joins import checked_lookup, fits_broadcast


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_within_bound_is_broadcast_beyond_it_is_joined(spark):
    facts = spark.createDataFrame([(i, f"n{i % 3}") for i in range(30)], "id long, name string")
    lookup = spark.createDataFrame([(k, f"n{k}") for k in range(3)], "lookup_id int, name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = facts.join(checked_lookup(lookup, max_rows=3), "name", "left")
        large = facts.join(checked_lookup(lookup, max_rows=2), "name", "left")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        expected = {(i, i % 3) for i in range(30)}
        for joined in (small, large):
            assert {(r["id"], r["lookup_id"]) for r in joined.collect()} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_fits_broadcast_follows_the_session_threshold(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
        assert fits_broadcast(spark, 1000, 2)
        assert not fits_broadcast(spark, 1_000_000, 2)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert not fits_broadcast(spark, 1, 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
