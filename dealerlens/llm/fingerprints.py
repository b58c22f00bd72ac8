"""Document fingerprints: the k smallest hashes of a text's word shingles (bottom-k sketches).

Sketches of parts merge into the sketch of the whole, and two sketches estimate how far their
texts resemble or contain each other and how many distinct shingles a text has.  All of it is
column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept; the standard error of an estimated resemblance is at most 0.5 / sqrt(64).
KEPT = 64
SHINGLE_WORDS = 5


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` applied to a value that is computed once, also when it is used many times."""
    return F.transform(F.array(value), then)[0]


def sketch(text: Column, kept: int = KEPT, width: int = SHINGLE_WORDS) -> Column:
    """The `kept` smallest shingle hashes, sorted.

    A text of fewer than `width` words is one shingle; null, empty and blank texts have none.
    """

    def shingles(words: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[words[i + k] for k in range(width)])
        )
        return F.when(F.size(words) >= width, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.slice(F.sort_array(F.array_distinct(_let(words, shingles))), 1, kept)


def merged(one: Column, other: Column, kept: int = KEPT) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, kept)


def resemblance(one: Column, other: Column, kept: int = KEPT) -> Column:
    """Estimated share of common shingles among all (Jaccard); two texts without words are alike."""
    def share(union: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(union, one), other))
        return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))

    return _let(merged(one, other, kept), share)


def distinct_shingles(of: Column, kept: int = KEPT) -> Column:
    """Estimated number of distinct shingles; exact below `kept`."""
    rank = (F.element_at(of, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(of) < kept, F.size(of).cast("double")).otherwise((kept - 1) / rank)


def containment(one: Column, other: Column, kept: int = KEPT) -> Column:
    """Estimated share of `one`'s shingles that `other` has too; null when `one` has none."""
    common = resemblance(one, other, kept) * distinct_shingles(merged(one, other, kept), kept)
    return F.when(F.size(one) > 0, F.least(F.lit(1.0), common / distinct_shingles(one, kept)))


def as_text(of: Column) -> Column:
    """A sketch as a string: base64 of its hashes, 8 bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(of, lambda x: F.lpad(F.hex(x), 16, "0")), "")))


def with_next(docs: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Add next_<column>: the values of the next row in descending `doc_id`; the first follows the last.

    Rows are dealt to ranges of `doc_id` whose largest id is copied to the range above, so no
    range needs another's rows.
    """
    quantiles = [k / buckets for k in range(1, buckets + 1)]
    found = docs.agg(F.percentile_approx("doc_id", quantiles, 10 * buckets + 1000), F.max("doc_id")).first()
    tops = sorted({*(found[0] or []), found[1]} - {None}) or [0]
    top_ids = F.array(*[F.lit(t) for t in tops])
    own = F.size(F.filter(top_ids, lambda t: t < F.col("doc_id")))
    copied = F.when(F.col("doc_id") == F.element_at(top_ids, own + 1), F.array(own, (own + 1) % len(tops))).otherwise(F.array(own))
    dealt = docs.select("*", F.posexplode(copied).alias("_copy", "_bucket"))
    order = Window.partitionBy("_bucket").orderBy("_copy", F.col("doc_id").desc())
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select(*docs.columns, "_copy", *following).where("_copy = 0").drop("_copy")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint texts beside their edited forms, to see how the likeness falls with an edit.

    The edited text's last half comes from the start of the next document in descending
    `doc_id`.  Null texts count as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("sketch", sketch(F.col("text")))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paired = with_next(texts, ["text", "sketch"], buckets).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half)
    )
    edits = paired.withColumn("edited", edited).drop("text", "next_text").withColumn("edited_sketch", sketch(F.col("edited")))
    return edits.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
