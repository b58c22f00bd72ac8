"""Near-duplicate embeddings by descent on a neighbour graph (NN-descent).

The graph starts from short runs of vectors that a few random orders put side by side.  Then
the neighbours of each vector are compared with each other, which finds the neighbours of
neighbours; every vector keeps its nearest.  Each further search lets lists that are full of
links grow.  Comparing some vectors with all others audits the share of its links that a vector
has found, and the search goes on with new orders while it is too low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.llm.components import components
from dealerlens.llm.frames import stored

#: Vectors compared with each other in one order; neighbours kept; random orders of a search at least.
RUN, NEIGHBOURS, ORDERS = 256, 6, 3
#: Random planes of an order; enough to tell runs apart among 2^32 vectors of a label.
PLANES = 24
#: Vectors of a component that meet in one task.
_MEET = 1024
_EDGES = "a long, b long, likeness double"


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one a row."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.values.to_numpy(zero_copy_only=False)[column.offsets[0].as_py() : column.offsets[-1].as_py()].astype(np.float64)
    rows = values.reshape(len(column), lengths[0]) if len(column) else np.empty((0, 1))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _of_one_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of each length of embeddings, in their order."""
    lengths = np.diff(batch["embedding"].offsets.to_numpy())
    if len(lengths) and (lengths == lengths[0]).all():
        yield batch
    elif len(lengths):
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            yield batch.take(pa.array(rows))


def orders_needed(size: int, least: float, recall: float) -> int:
    """Random orders that put two vectors just `least` alike into one run with a chance of `recall`.

    A run among `size` vectors spans those on the same side of about log2(2 * size / RUN) planes.
    """
    together = (1 - math.acos(max(-1.0, min(1.0, least))) / math.pi) ** math.log2(max(1.0, 2 * size / RUN))
    return max(ORDERS, math.ceil(math.log(max(1 - recall, 1e-6)) / math.log(max(1 - together, 1e-6))))


def _edges(ids: np.ndarray, units: np.ndarray, least: float, same: np.ndarray | None = None, most: int = NEIGHBOURS) -> list[np.ndarray]:
    """Edges from each vector to its nearest among these, and enough links to connect what links connect.

    Links may take up to `most` places, other neighbours no more than NEIGHBOURS.
    """
    likeness = units @ units.T
    np.fill_diagonal(likeness, -2)
    if same is not None:
        likeness[~same] = -2
    count, plain = min(most, len(ids) - 1), min(NEIGHBOURS, len(ids) - 1)
    if count < 1:
        return []
    near = np.argpartition(-likeness, sorted({plain - 1, count - 1}), axis=1)[:, :count]
    a, b = np.repeat(np.arange(len(ids)), count), near.ravel()
    if count > plain:
        kept = (np.arange(len(a)) % count < plain) | (likeness[a, b] >= least)
        a, b = a[kept], b[kept]
    left, chain = (likeness >= least).any(axis=1), []
    for root in np.flatnonzero(left):
        waiting = [root] if left[root] else []
        left[root] = False
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero((likeness[at] >= least) & left)
            left[new] = False
            waiting += new.tolist()
            chain += [(at, i) for i in new]
    if chain:
        a, b = np.concatenate([a, np.array(chain)[:, 0]]), np.concatenate([b, np.array(chain)[:, 1]])
    found = likeness[a, b] > -2
    return [ids[a[found]], ids[b[found]], likeness[a, b][found]]


def _as_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in edges], names=["a", "b", "likeness"])


def _first_graph(vectors: DataFrame, least: float, seed: int, orders: int, most: int) -> DataFrame:
    """Edges between vectors of one label that lie near each other in one of the random orders."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for mixed in batches for part in _of_one_length(mixed)):
            units = _units(batch["embedding"])
            planes = [np.random.default_rng([seed, turn]).standard_normal((units.shape[1], PLANES)) for turn in range(orders)]
            codes = np.stack([(units @ p > 0) @ (1 << np.arange(PLANES)[::-1]) for p in planes], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["embedding"], pa.array(list(codes), pa.list_(pa.int64()))], names=["vec_id", "label", "embedding", "places"]
            )

    placed = vectors.mapInArrow(places, "vec_id long, label string, embedding array<float>, places array<long>")
    ordered = (
        placed.select("vec_id", "label", "embedding", F.posexplode("places").alias("turn", "place"))
        .withColumn("tie", F.xxhash64("vec_id", "turn", F.lit(seed)))
    )
    order = ["turn", "label", "place", "tie"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (x for at in range(0, len(batch), RUN) for x in _of_one_length(batch.slice(at, RUN))):
                kind = np.unique([f"{t} {x}" for t, x in zip(part["turn"].to_pylist(), part["label"].to_pylist(), strict=True)], return_inverse=True)[1]
                if edges := _edges(part["vec_id"].to_numpy(), _units(part["embedding"]), least, kind[:, None] == kind, most):
                    yield _as_batch(edges)

    return ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(runs, _EDGES)


def _nearest(edges: DataFrame, of: str, to: str, least: float, most: int) -> DataFrame:
    best = Window.partitionBy(of).orderBy(F.desc("likeness"), to)
    places = F.when(F.col("likeness") >= least, most).otherwise(NEIGHBOURS)
    return edges.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= places).drop("_rank")


def _descend(vectors: DataFrame, edges: DataFrame, least: float, most: int) -> DataFrame:
    """Edges between neighbours of the same vector; each is neighbour of a neighbour."""
    graph = _nearest(edges, "a", "b", least, most)
    back = _nearest(graph, "b", "a", least, most).select(F.col("b").alias("centre"), F.col("a").alias("vec_id"))
    around = graph.select(F.col("a").alias("centre"), F.col("b").alias("vec_id")).union(back)
    around = around.union(vectors.select("vec_id", "vec_id")).distinct()  # at most 2 * most + 1 a centre
    met = around.join(vectors.select("vec_id", "embedding"), "vec_id").repartition("centre").sortWithinPartitions("centre", "vec_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            centres = table["centre"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(centres)) + 1).tolist()]
            yield from joined(table.slice(0, cuts[-1]))
            rest = table.slice(cuts[-1])
        if rest is not None:
            yield from joined(rest)

    def joined(table: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in _of_one_length(table):
            ids, units = part["vec_id"].to_numpy(), _units(part["embedding"])
            cuts = [0, *(np.flatnonzero(np.diff(part["centre"].to_numpy())) + 1).tolist(), len(part)]
            found = [x for a, b in zip(cuts[:-1], cuts[1:], strict=True) if (x := _edges(ids[a:b], units[a:b], least, most=most))]
            if found:
                yield _as_batch([np.concatenate(x) for x in zip(*found, strict=True)])

    return met.mapInArrow(compare, _EDGES)


def _link_counts(vectors: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """(vec_id, links): copies linked with each vector, its own included, among all of its component.

    Members of a large component are dealt into chunks, and every two chunks meet in a task.
    """
    chunks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / _MEET).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("vec_id", F.lit(5)), F.col("chunks")).cast("int")
    met = (
        groups.join(chunks, "component").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("meeting", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
        .join(vectors.select("vec_id", "copies", "embedding"), "vec_id")
        .select("meeting", "own", "vec_id", "copies", "embedding")
        .repartition("meeting").sortWithinPartitions("meeting", "own", "vec_id")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            cuts = [0, *(np.flatnonzero(np.diff(table["meeting"].to_numpy())) + 1).tolist()]
            yield from counted(table, cuts)
            rest = table.slice(cuts[-1])
        if rest is not None:
            yield from counted(rest, [0, len(rest)])

    def counted(table: pa.RecordBatch, cuts: list[int]) -> Iterator[pa.RecordBatch]:
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = table.slice(a, b - a)
            units, own, copies = _units(part["embedding"]), part["own"].to_numpy(), part["copies"].to_numpy()
            links = units @ units.T >= least
            np.fill_diagonal(links, True)
            if own[0] != own[-1]:  # vectors of one chunk meet each other where no other chunk is
                links &= own[:, None] != own
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array((links * copies).sum(axis=1))], names=["vec_id", "links"])

    return met.mapInArrow(count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))


def audited_recall(vectors: DataFrame, counts: DataFrame, least: float, audit: int) -> float:
    """The share of its links that a vector has found, averaged over those of `audit` vectors that have any.

    The vectors are chosen by hash.  Each counts alike, so a large group doesn't hide what small ones miss.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id", F.lit(11))).limit(audit)
    asked = chosen.join(counts, "vec_id", "left").select("vec_id", "label", "embedding", "copies", F.coalesce("links", "copies").alias("links")).toArrow()
    if not len(asked):
        return 1.0
    asked = asked.combine_chunks().to_batches()[0]
    sent = vectors.sparkSession.sparkContext.broadcast([
        (_units(x["embedding"]), np.array(x["label"].to_pylist()), x["vec_id"].to_numpy()) for x in _of_one_length(asked)
    ])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = {units.shape[1]: (units, labels, ids, np.zeros(len(ids), dtype=np.int64)) for units, labels, ids in sent.value}
        for batch in batches:
            for part in (x for at in range(0, len(batch), _MEET) for x in _of_one_length(batch.slice(at, _MEET))):
                others = _units(part["embedding"])
                if others.shape[1] in chosen:
                    units, labels, ids, total = chosen[others.shape[1]]
                    links = (units @ others.T >= least) & (labels[:, None] == np.array(part["label"].to_pylist()))
                    links &= ids[:, None] != part["vec_id"].to_numpy()
                    total += links @ part["copies"].to_numpy()
        for _, _, ids, total in chosen.values():
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["vec_id", "links"])

    everything = vectors.select("vec_id", "label", "embedding", "copies").mapInArrow(count, "vec_id long, links long")
    true = {r["vec_id"]: r["links"] for r in everything.groupBy("vec_id").agg(F.sum("links").alias("links")).collect()}
    found = (asked["links"].to_numpy() - asked["copies"].to_numpy()).tolist()
    shares = [min(1.0, n / true[i]) for i, n in zip(asked["vec_id"].to_pylist(), found, strict=True) if true[i]]
    return float(np.mean(shares)) if shares else 1.0


def near_vectors(rows: DataFrame, least: float, recall: float = 0.99, audit: int = 2048, searches: int = 8) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding, label).

    Vectors of the same label and length link when the cosine of their angle is at least `least`,
    in double precision.  Vectors that are null, zero or hold null or non-finite components link
    with nothing, nor do vectors without a label.  Equal vectors are
    compared once.  Raises RuntimeError if the audited recall stays below `recall` after `searches`.
    """
    whole = F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    table = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<float>"))
    usable = table.where(F.coalesce(whole, F.lit(False))).withColumn("label", F.concat_ws(" ", F.size("embedding"), "label"))
    named = stored(usable.withColumn("_same", F.struct(F.xxhash64("label", "embedding"), F.hash("embedding"))), "vectors")
    vectors = stored(
        named.groupBy("_same").agg(F.min_by(F.struct("vec_id", "label", "embedding"), "vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("first.*", "copies", "_same"), "distinct-vectors",
    )
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    edges, orders = None, orders_needed(largest, least, recall)
    for seed in range(searches):
        most = NEIGHBOURS << min(seed, 4)
        new = stored(_first_graph(vectors, least, seed, orders, most), "vector-edges")
        edges = new if edges is None else edges.union(new)
        edges = stored(edges.union(_descend(vectors, edges.distinct(), least, most)).distinct(), "vector-edges")
        groups = stored(components(edges.where(F.col("likeness") >= least)), "vector-groups")
        counts = stored(_link_counts(vectors, groups.withColumnRenamed("id", "vec_id"), least), "vector-links")
        reached = audited_recall(vectors, counts, least, audit)
        if reached >= recall:
            break
    else:
        raise RuntimeError(f"{searches} searches found {reached:.1%} of a vector's links on average, less than {recall:.1%}")
    found = (
        vectors.select("vec_id", "copies", "_same").join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left")
        .select("_same", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    linked = named.select("vec_id", "_same").join(found, "_same").select(F.col("vec_id").alias("_id"), "n_links", "component_id")
    return table.select("vec_id").join(linked, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
