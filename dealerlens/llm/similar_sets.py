"""Documents joined by the Jaccard similarity of their word shingles, without losing a link.

The join treats sets by size.  Of a small set, every subset that a partner must contain is
enumerated.  A large set is dealt by the shingles' hashes into so many parts that more hold
shingles than two linked sets can differ in, so linked sets agree on a whole part that isn't
empty; inverted lists are kept for parts, because a list for each shingle would gather all
documents that quote a common passage.  The size where one way takes over is the one with the
least estimated cost.

Sets on one list are compared by parity sketches, whose distance never exceeds the number of
shingles that differ.  What passes is compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlens.llm.components import components
from dealerlens.llm.frames import stored
from dealerlens.llm.shingles import mix, shingle_sets

#: Sizes within a class differ by this factor at most.
_CLASS = 1.5
#: Parts for each shingle that may differ: enough that hardly a set has too few parts filled.
_PARTS = 1.2
#: What a part on an inverted list costs beside an enumerated subset, which rarely meets a false partner.
_PART_COST = 4
#: Sizes up to which subsets are considered.
_SMALL = 24
#: Sets that meet in one task; longer lists are dealt into pairs of chunks.
_MEET = 1024
#: Remainders of document ids that a filter tells apart; above so many ids it lets some more rows pass.
_MARKS = 1 << 23


def _subset_count(size: int, similarity: float) -> int:
    return sum(math.comb(size, k) for k in range(int((1 - similarity) * size + 1e-9) + 1))


def _classes(size: int, similarity: float) -> list[tuple[int, int]]:
    """(class, parts) of a set: its own size class, and the next if partners may be there."""
    own = int(math.log(size) / math.log(_CLASS) + 1e-9)
    chosen = [own, own + 1] if size / similarity >= _CLASS ** (own + 1) else [own]
    most = (1 - similarity) / (1 + similarity)
    return [(c, int(2 * _CLASS ** (c + 1) * most * _PARTS + 1e-6) + 1) for c in chosen]


def cheapest_boundary(counts: dict[int, int], similarity: float) -> int:
    """The size from which parts are used, given how many sets there are of each small size."""
    def cost(boundary: int) -> int:
        small = sum(n * _subset_count(size, similarity) for size, n in counts.items() if size < boundary)
        return small + sum(
            n * _PART_COST * sum(parts for _, parts in _classes(size, similarity))
            for size, n in counts.items() if size >= similarity * boundary
        )

    return min(range(2, _SMALL + 1), key=cost)


def set_keys(shingles: np.ndarray, similarity: float, boundary: int) -> np.ndarray:
    """Keys of which two linked sets have one in common."""
    size = len(shingles)
    keys = []
    mixed = mix(shingles)
    if 0 < size < boundary:
        whole = mixed.sum(dtype=np.uint64)
        for gone in range(int((1 - similarity) * size + 1e-9) + 1):
            for left_out in combinations(range(size), gone):
                keys.append(np.array([whole - mixed[list(left_out)].sum(dtype=np.uint64)], dtype=np.uint64))
    if size and size >= similarity * boundary:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
        for kind, parts in _classes(size, similarity):
            part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            full = ends[1:] > ends[:-1]
            # What differs between linked sets of this class touches at most so many parts.
            apart = min(2 * _CLASS ** (kind + 1) * (1 - similarity) / (1 + similarity), size * (1 / similarity - 1))
            # Only sets with no more parts filled than that may agree on empty ones alone.
            wanted = full if full.sum() > apart + 1e-6 else np.ones(parts, bool)
            keys.append(mix(sums[ends[1:]] - sums[ends[:-1]] + np.arange(parts, dtype=np.uint64) * np.uint64(97) + np.uint64(kind + 1) * np.uint64(1 << 40))[wanted])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits telling whether an odd number of shingles fell on each; at least one for each shingle."""
    bits = 64 << max(0, math.ceil(math.log2(max(len(shingles), 1) / 64)))
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1, bitorder="little")


def _sketch_links(sizes: np.ndarray, sketches: list[bytes], similarity: float) -> Callable[[int], np.ndarray]:
    """For a member, which others its sketch allows it to link with."""
    width = min(map(len, sketches))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8), axis=0) for x in sketches])
    most = (1 - similarity) / (1 + similarity)

    def links(i: int) -> np.ndarray:
        apart = np.bitwise_count(folded ^ folded[i]).sum(axis=1)
        return apart <= most * (sizes + sizes[i]) + 1e-6

    return links


def _set_links(sizes: np.ndarray, sets: list[bytes], similarity: float) -> Callable[[int], np.ndarray]:
    """For a member, which others are as similar as asked, by their shingles."""
    shingles = np.concatenate([np.frombuffer(x, np.uint64) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    percent = round(similarity * 100)

    def links(i: int) -> np.ndarray:
        own = np.frombuffer(sets[i], np.uint64)
        starts, ends = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        held = ends - starts
        at = np.repeat(starts - np.concatenate([[0], np.cumsum(held)[:-1]]), held) + np.arange(held.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        return 100 * common >= percent * (sizes + sizes[i] - common)

    return links


def _spanning(links: Callable[[int], np.ndarray], n: int) -> Iterator[tuple[int, int]]:
    """Edges that connect what the links among n members connect, at most n - 1."""
    left = np.ones(n, dtype=bool)
    for root in range(n):
        if not left[root]:
            continue
        left[root] = False
        waiting = [root]
        while waiting and left.any():
            new = np.flatnonzero(links(waiting.pop()) & left)
            left[new] = False
            waiting += new.tolist()
            yield from ((root, i) for i in new.tolist())


def _linked(members: DataFrame, value: str, similarity: float, judge: Callable) -> DataFrame:
    """Edges (a, b) among the members of each list (list, set_id, size, <value>).

    Members of a long list are dealt into chunks, and every two chunks meet in a task.
    """
    counts = members.groupBy(F.col("list").alias("_list")).agg(F.ceil(F.count(F.lit(1)) / _MEET).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("set_id", F.lit(3)), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    met = (
        members.join(counts, F.col("list") == F.col("_list")).withColumn("own", own).select("*", other.alias("other"))
        .select(F.struct("list", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")).alias("meeting"), "set_id", "size", value)
        .withColumn("meeting", F.xxhash64("meeting"))
        .repartition("meeting").sortWithinPartitions("meeting", "set_id")
    )

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def flush() -> pa.RecordBatch | None:
            if len(held) < 2:
                return None
            found = list(_spanning(judge(np.array([x[1] for x in held]), [x[2] for x in held], similarity), len(held)))
            return pa.RecordBatch.from_arrays(
                [pa.array([held[i][0] for i, _ in found], pa.int64()), pa.array([held[j][0] for _, j in found], pa.int64())], names=["a", "b"]
            )

        for part in _parts(batches):
            for meeting, *row in zip(*(part[c].to_pylist() for c in ("meeting", "set_id", "size", value)), strict=True):
                if meeting != now:
                    if (done := flush()) is not None:
                        yield done
                    now, held = meeting, []
                held.append(row)
        if (done := flush()) is not None:
            yield done

    return met.mapInArrow(edges, "a long, b long")


def _lists(postings: DataFrame) -> DataFrame:
    """(list, set_id) for keys that different sets share; lists with the same members are kept once."""
    on_key = Window.partitionBy("key")
    shared = postings.withColumn("low", F.min("set_id").over(on_key)).withColumn("high", F.max("set_id").over(on_key))
    members = stored(shared.where("low <> high").select("key", "set_id").distinct(), "set-lists")
    name = F.xxhash64(F.count(F.lit(1)), F.sum(F.xxhash64("set_id") % (1 << 40)), F.sum(F.xxhash64("set_id", F.lit(1)) % (1 << 40)))
    kept = members.groupBy("key").agg(name.alias("list")).groupBy("list").agg(F.min("key").alias("key"))
    return members.join(kept, "key").select("list", "set_id")


def _marks(rows: DataFrame) -> np.ndarray:
    """Which remainders of doc_id occur, as _MARKS bits: a filter of a fixed size for rows to leave out early."""
    place = F.pmod("doc_id", F.lit(_MARKS)) + 1
    found = rows.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((_MARKS // 32768, 4096), dtype=np.uint8)
    for r in found.toLocalIterator():
        marks[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return np.unpackbits(marks.ravel(), bitorder="little").astype(bool)


def _marked(rows: pa.RecordBatch, marks: np.ndarray) -> pa.RecordBatch:
    return rows.filter(pa.array(marks[rows["doc_id"].fill_null(0).to_numpy() % _MARKS]))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, 256) for batch in batches for at in range(0, len(batch), 256))


def _names(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set, the same for equal ones."""
    return np.array([int(mix(mix(x).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(x)))[0]) for x in sets], np.uint64).view(np.int64)


def shingle_groups(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link when their distinct shingles of `width` words have a Jaccard similarity of at
    least `similarity` (whole per cent); component_id is the smallest doc_id that links lead to.
    A text of fewer words is one shingle.  Null, empty and blank texts link with nothing.  Equal
    sets count as one until the end, so copies cost nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    words = F.size(F.split("text", r"[\x20\x09-\x0D]+", _SMALL + width + 1))  # stops where sets are no longer small
    few = texts.select((words - (width - 1)).alias("size")).where(F.col("size").between(1, _SMALL))
    boundary = cheapest_boundary({r["size"]: r["count"] for r in few.groupBy("size").count().collect()}, similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = list(shingle_sets(part["text"], width))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(_names(sets)), pa.array([parity_sketch(x).tobytes() for x in sets], pa.binary())],
                names=["doc_id", "size", "set_id", "sketch"],
            )

    sets = stored(texts.mapInArrow(describe, "doc_id long, size long, set_id long, sketch binary"), "shingle-sets")
    distinct = sets.where("size > 0").groupBy("set_id")
    firsts = stored(distinct.agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "distinct-sets")
    once = docs.sparkSession.sparkContext.broadcast(np.packbits(_marks(firsts)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(once.value).astype(bool)
        for part in _parts(batches):
            sets = list(shingle_sets(_marked(part, marked)["text"], width))
            keys = [set_keys(x, similarity, boundary).view(np.int64) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(_names(sets), [len(x) for x in keys])), pa.array(np.concatenate([*keys, np.empty(0, np.int64)]))], names=["set_id", "key"]
            )

    lists = _lists(texts.mapInArrow(post, "set_id long, key long"))
    likely = components(_linked(lists.join(firsts, "set_id"), "sketch", similarity, _sketch_links))
    compared = stored(likely.select(F.col("id").alias("set_id"), F.col("component").alias("list")).join(firsts.drop("sketch"), "set_id"), "likely-sets")
    marks = docs.sparkSession.sparkContext.broadcast(np.packbits(_marks(compared)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(marks.value).astype(bool)
        for part in (_marked(rows, marked) for rows in _parts(batches)):
            found = pa.array([x.tobytes() for x in shingle_sets(part["text"], width)], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], found], names=["doc_id", "shingles"])

    members = compared.join(texts.mapInArrow(whole, "doc_id long, shingles binary"), "doc_id").select("list", "set_id", "size", "shingles")
    linked = components(_linked(members, "shingles", similarity, _set_links))
    groups = sets.select("doc_id", "size", "set_id").join(linked, F.col("set_id") == F.col("id"), "left").withColumn(
        "group", F.when(F.col("size") > 0, F.coalesce("component", "set_id"))
    )
    first = groups.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    return groups.join(first, "group", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))
