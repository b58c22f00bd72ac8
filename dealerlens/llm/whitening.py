"""Whitening of embeddings by repeated, distributed Cholesky QR.

The covariance of wide vectors squares their condition, so small components drown when it is
decomposed directly.  Here the centred rows are made orthogonal step by step: a pass over all
rows gives the Gram matrix of the rows as they stand, its Cholesky factor R makes them more
orthogonal in the next pass (by a triangular solve), and the factors of all passes multiply to
the R of the whole table.  The first factor is shifted a little off zero, so that it exists for
vectors that depend on each other too.  The singular values of R give the components.

Only matrices as wide as a vector reach the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One shifted pass and two that mend what the shift left.
PASSES = 3
#: Rows projected at a time.
_SLICE = 8192


@dataclass(frozen=True)
class Whitening:
    """What a table of vectors looks like: rows, sums, and its components by falling variance."""

    rows: int
    #: Exact sum of each dimension.
    sums: list[int]
    #: One unit column a component; the largest entry of each is positive.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def projection(self, most: int) -> np.ndarray:
        """The matrix that takes a centred row to its first `most` whitened components."""
        return self.components[:, :most] / np.sqrt(self.variances[:most])


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector can be whitened: not null, all entries finite, and of the usual length.

    The usual length is the one that most of those vectors have, the longest of equally common ones.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))
    lengths = whole.groupBy(F.size(column).alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return whole.where(F.size(column) == F.lit(usual))


def fit_whitening(vectors: DataFrame) -> Whitening:
    """The components of all rows of `vector`, an array<long> column of equally long vectors.

    Components without variance are left out: dimensions that are constant or depend on others,
    a single row and an empty table have fewer components, or none.
    """
    width, rows, sums = _moments(vectors)
    if not rows:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    factor = np.eye(width)
    tiny = np.finfo(float).eps
    for turn in range(PASSES):
        gram = _gram(vectors, rows, sums, _divided_by(factor))
        if not gram.trace():
            break  # all rows are equal
        shift = (11 * width * (width + 1) if turn == 0 else width) * tiny * gram.trace()
        factor = np.linalg.cholesky(gram + shift * np.eye(width)).T @ factor
    else:
        _, stretched, turned = np.linalg.svd(factor / np.sqrt(rows))
        real = stretched > width * tiny * stretched[0] * 8
        components = turned[real].T
        signs = np.sign(components[np.abs(components).argmax(axis=0), np.arange(components.shape[1])])
        variances = stretched**2
        return Whitening(rows, sums, components * signs, variances[real], float(variances.sum()))
    return Whitening(rows, sums, np.zeros((width, 0)), np.zeros(0), 0.0)


def whiten(vectors: DataFrame, fitted: Whitening, most: int) -> DataFrame:
    """Add `whitened`, an array<double> of the first `most` components, to all rows."""
    if not fitted.rows:
        return vectors.withColumn("whitened", F.array().cast("array<double>"))
    project, centred = fitted.projection(most), _centring(fitted.rows, fitted.sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches):
            found = centred(block) @ project
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "whitened"])

    return vectors.mapInArrow(add, vectors.select("*", F.array().cast("array<double>").alias("whitened")).schema)


def identity_error(vectors: DataFrame, fitted: Whitening, most: int) -> float:
    """How far the whitened rows' covariance is from the identity, in its worst entry."""
    project = fitted.projection(most)
    if not project.shape[1]:
        return 0.0
    gram = _gram(vectors, fitted.rows, fitted.sums, lambda block: block @ project)
    return float(np.abs(gram / fitted.rows - np.eye(len(gram))).max())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _SLICE):
            rows = batch.slice(at, _SLICE)
            yield rows, rows["vector"].flatten().to_numpy().reshape(len(rows), -1)


def _moments(vectors: DataFrame) -> tuple[int, int, list[int]]:
    """Width, rows, and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, np.zeros(0, dtype=np.int64)
        for _, block in _blocks(batches):
            sums = block.sum(axis=0) + (sums if rows else 0)
            rows += len(block)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(sums)), "total": sums, "rows": np.full(len(sums), rows)})

    parts = vectors.select("vector").mapInArrow(add, "place long, total long, rows long")
    found = parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("rows")).orderBy("place").collect()
    return len(found), found[0][2] if found else 0, [int(total) for _, total, _ in found]


def _centring(rows: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean in two steps, so that nothing is rounded before the numbers are small."""
    whole = np.array([total // rows for total in sums])
    rest = np.array([total % rows / rows for total in sums])
    return lambda block: (block - whole) - rest


def _divided_by(factor: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    return lambda block: np.linalg.solve(factor.T, block.T).T


def _gram(vectors: DataFrame, rows: int, sums: list[int], change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all centred rows after `change`; each task adds up its own rows first."""
    centred = _centring(rows, sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in _blocks(batches):
            changed = change(centred(block))
            total = changed.T @ changed + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    parts = vectors.select("vector").mapInArrow(add, "place long, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()
    side = round(len(found) ** 0.5)
    return found.reshape(side, side)
