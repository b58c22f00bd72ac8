"""Toxicity grades by ordinal regression with cumulative links.

One weight for each word feature serves all grades: the chance that a passage's grade is above k
is a logistic function of its summed weights less the k-th threshold.  The chances add up to
the expected severity.  A text is judged by its worst passage, whose weights have to make up for the
number of passages: among many, chance alone brings some telling words together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.llm.frames import stored
from dealerlens.llm.shingles import word_features

#: Features are words and their first bytes, which inflected forms share, as 64-bit hashes.
BEGINNINGS = (4, 5, 6)
#: Passages have twice this many words and begin this many words apart.
STEP = 128
#: Labelled documents that a model is fitted on at most; they are chosen by a hash of their ids.
SAMPLE = 8_000
#: Texts whose chance of any grade above 0 reaches this count as toxic.  One or two telling words
#: put a text in the lowest toxic grade, whose chances are modest, so the mark lies below a half.
REJECTED = 0.2


def passages(words: np.ndarray, telling: np.ndarray) -> list[np.ndarray]:
    """For each passage with telling features, their distinct places in the sorted `telling`."""
    if not len(telling) or not words.size:
        return []
    at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
    held = telling[at] == words
    step, at = np.nonzero(held)[1] // STEP, at[held]
    order = np.argsort(step, kind="stable")
    step, at = step[order], at[order]
    begins = np.unique(np.concatenate([step, np.maximum(step - 1, 0)]))
    return [np.unique(at[a:b]) for a, b in zip(np.searchsorted(step, begins), np.searchsorted(step, begins + 2), strict=True)]


def chances_taken(words: np.ndarray | int) -> np.ndarray:
    """What the worst passage of a text of so many words has to make up for: the logarithm of its number of passages."""
    return np.log(np.maximum(words / STEP, 1))


class OrdinalModel(NamedTuple):
    """Telling features in order, their weights, and the ascending thresholds between grades."""

    telling: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, words: np.ndarray) -> np.ndarray:
        """The chance of each grade above 0, and with it all higher ones, in the worst passage."""
        worst = max((self.weights[x].sum() for x in passages(words, self.telling)), default=0.0)
        return _logistic(worst - chances_taken(words.shape[1]) - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_features(known: DataFrame, least: int = 3, deviations: float = 5.0) -> np.ndarray:
    """Features that toxic documents of (text, toxic) hold far more often than chance would have it, in order."""
    share = known.agg(F.avg((F.col("toxic") > 0).cast("int"))).first()[0] or 0.0

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(x) for x in word_features(batch["text"], BEGINNINGS)]
            toxic = np.repeat(batch["toxic"].to_numpy() > 0, [len(x) for x in held])
            features, at = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_inverse=True)
            counts = [np.bincount(at, weights=w, minlength=len(features)).astype(np.int64) for w in (toxic, None)]
            yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), *map(pa.array, counts)], names=["feature", "with_it", "all_with_it"])

    counts = known.select("text", "toxic").mapInArrow(holders, "feature long, with_it long, all_with_it long")
    expected = F.col("all_with_it") * share
    telling = counts.groupBy("feature").agg(F.sum("with_it").alias("with_it"), F.sum("all_with_it").alias("all_with_it")).where(
        (F.col("with_it") >= least) & (F.col("with_it") - expected > deviations * F.sqrt(expected * (1 - share)))
    )
    return np.sort(telling.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def severity_grades(documents: list[np.ndarray], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grades 1 to `grades` for toxic documents, by the number of telling features in them."""
    found = np.array([len(x) for x in documents])
    edges = np.quantile(found[toxic], np.arange(1, grades) / grades) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(edges, found), 0)


def fit(
    documents: list[np.ndarray], taken: np.ndarray, grades: np.ndarray, n: int, steps: int = 600, decay: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `n` features' weights and the thresholds by gradient descent (Adam) on the likelihood of the grades.

    `taken` is what each document's weights have to make up for.
    Weights don't fall below 0, so no ordinary words make up for toxic ones beside them.
    """
    top = max(1, int(grades.max(initial=0)))
    above = (grades[:, None] > np.arange(top)).astype(float)
    rows = np.repeat(np.arange(len(documents)), [len(x) for x in documents])
    columns = np.concatenate([*documents, np.empty(0, np.int64)]).astype(np.int64)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4) if len(grades) else np.full(top, 1e-4)
    values = np.concatenate([np.zeros(n), np.log((1 - share) / share)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1 if len(grades) else 1):
        score = np.bincount(rows, weights=values[columns], minlength=len(grades)) - taken
        error = _logistic(score[:, None] - values[n:]) - above
        slope = np.concatenate([np.bincount(columns, weights=error.sum(axis=1)[rows], minlength=n), -error.sum(axis=0)]) / len(grades)
        slope[:n] += decay * values[:n]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        values -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        np.maximum(values[:n], 0, out=values[:n])
    return values[:n], np.sort(values[n:])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most `sample` documents with a `toxic` label of 0 or 1, each by its worst passage."""
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    known = stored(known, "labelled")
    telling = telling_features(known)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for words in word_features(batch["text"], BEGINNINGS):
                found.append([x.tolist() for x in passages(words, telling)])
                sizes.append(words.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.list_(pa.int32())))],
                names=["doc_id", "toxic", "words", "passages"],
            )

    rows = known.mapInArrow(held, "doc_id long, toxic int, words long, passages array<array<int>>").toArrow().sort_by("doc_id")
    texts = [[np.array(x, dtype=np.int64) for x in found] or [np.empty(0, np.int64)] for found in rows["passages"].to_pylist()]
    worst = [max(found, key=len) for found in texts]
    grades = severity_grades(worst, rows["toxic"].to_numpy() > 0)
    taken = chances_taken(rows["words"].to_numpy())
    weights, _ = fit(worst, taken, grades, len(telling))
    worst = [max(found, key=lambda x: weights[x].sum()) for found in texts]
    return OrdinalModel(telling, *fit(worst, taken, grades, len(telling)))


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, toxic_chance, severity): the chance of any grade above 0, and the expected grade.

    Null and empty texts have no features and get the chances of the thresholds alone, which are
    those of an ordinary text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [sent.value.above(x) for x in word_features(batch["text"], BEGINNINGS)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([float(x[0]) for x in chances], pa.float64()), pa.array([float(x.sum()) for x in chances], pa.float64())],
                names=["doc_id", "toxic_chance", "severity"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, toxic_chance double, severity double")


def without_toxic(docs: DataFrame, model: OrdinalModel, rejected: float = REJECTED) -> DataFrame:
    """The documents whose chance of any grade above 0 is below `rejected`, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(sent.value.above(x)[0] < rejected) for x in word_features(batch["text"], BEGINNINGS)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
