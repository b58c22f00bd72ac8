"""The corpus operators applied to whole tables: each takes (spark, folder of tables)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.llm.byte_pairs import decode_documents, encode_documents
from dealerlens.llm.fingerprints import fingerprint_edits
from dealerlens.llm.mixing import mix_documents
from dealerlens.llm.near_vectors import near_vectors
from dealerlens.llm.packing import Limits, pack_documents
from dealerlens.llm.page_text import extract_pages
from dealerlens.llm.phrases import collocations
from dealerlens.llm.secrets import secret_report
from dealerlens.llm.sharding import shard_documents
from dealerlens.llm.similar_sets import shingle_groups
from dealerlens.llm.token_store import read_tokens, write_tokens
from dealerlens.llm.toxicity import REJECTED, fit_toxicity, score_toxicity
from dealerlens.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten
from dealerlens.session import fresh_path

SHARDS = 8
#: Relative weights of the sources, in order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: Whitened components kept of each embedding.
COMPONENTS = 8


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids and read them back: place, count and checksum of each document's ids."""
    path = fresh_path(spark, "llm", "tokens")
    write_tokens(documents(spark, root), path, tokenizer_path(), end_id=2)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            found = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(np.array(found, dtype=np.int64))],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_tokens(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, as pieces with checksums."""
    packed = pack_documents(documents(spark, root), tokenizer_path(), end_id=1, limits=Limits(2048, 256, 2048))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(documents(spark, root))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each."""
    return fingerprint_edits(documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards of near-equal bytes."""
    placed = shard_documents(documents(spark, root), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of one and a half times all words, by source weights, repeating nothing more than twice."""
    return mix_documents(documents(spark, root), SOURCE_WEIGHTS, share=1.5, most=2, seed=7).drop("source")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of one label; the first vector of each group is kept."""
    found = near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), least=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by the similarity of their three-word shingles."""
    return shingle_groups(documents(spark, root), width=3, similarity=0.9)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The severity of all documents, by a model fitted on the labelled ones."""
    docs = documents(spark, root)
    scored = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.withColumn("toxic", F.col("toxic_chance") >= REJECTED)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(spark.read.parquet(f"{root}/pages.parquet"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first whitened components of all embeddings, fitted on all of them, a row for each.

    Embeddings are taken in steps of 1/1024, as whole numbers from 100,000.  `deviation` is null
    where it is too large for a long.
    """
    rows = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = rows.select("vec_id", steps.alias("vector"))
    fitted = fit_whitening(vectors)
    sums = F.array(*[F.lit(total) for total in fitted.sums]).cast("array<long>")
    from_mean = F.zip_with("vector", sums, lambda x, total: (x * F.lit(fitted.rows) - total).cast("decimal(19,0)"))
    squares = F.aggregate(from_mean, F.lit(0).cast("decimal(38,0)"), lambda all_, x: (all_ + x * x).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:COMPONENTS]]).cast("array<double>")
    return (
        whiten(vectors, fitted, COMPONENTS)
        .select("vec_id", squares.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
            F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(vectors, fitted, COMPONENTS)).alias("identity_error"),
        )
    )


def round_trips(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded by byte pairs and decoded again: counts and checksums of ids and bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(documents(spark, root), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases whose words attract each other most, from all documents."""
    return collocations(documents(spark, root), least=100, most=2000)
