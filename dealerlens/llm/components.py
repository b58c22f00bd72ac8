"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.frames import stored


def _ranked(name: str, turn: int) -> Column:
    return F.struct(F.xxhash64(name, F.lit(turn)).alias("rank"), F.col(name).alias("id"))


def components(edges: DataFrame) -> DataFrame:
    """(id, component): for every end of an edge (a, b), the smallest id that edges lead to.

    Each round merges every node into the neighbour (or itself) that a hash ranks first, and
    keeps the edges between merged nodes; the graph shrinks by a constant share a round, however
    long its paths are.  Only tables in the shared folder pass from round to round.
    """
    left = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "edges")
    merged: DataFrame | None = None
    turn = 0
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(_ranked("b", turn)).alias("best"))
        into = stored(first.select("node", F.least("best", _ranked("node", turn))["id"].alias("into")), "merges")
        if merged is None:
            merged = into.select(F.col("node").alias("id"), F.col("into").alias("component"))
        else:
            merged = merged.join(into, F.col("component") == F.col("node"), "left").select("id", F.coalesce("into", "component").alias("component"))
        one, other = (into.select(F.col("node").alias(c), F.col("into").alias(f"into_{c}")) for c in ("a", "b"))
        moved = left.join(one, "a").join(other, "b").select(F.col("into_a").alias("a"), F.col("into_b").alias("b"))
        left = stored(moved.where("a <> b").distinct(), "edges")
        turn += 1
    if merged is None:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    merged = stored(merged, "components")
    smallest = merged.groupBy("component").agg(F.min("id").alias("smallest"))
    return merged.join(smallest, "component").select("id", F.col("smallest").alias("component"))
