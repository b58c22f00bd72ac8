"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and works on all that the one before it kept.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlens.llm.mixing import mix_documents
from dealerlens.llm.packing import Limits, pack_documents
from dealerlens.llm.queries import SOURCE_WEIGHTS, documents, tokenizer_path
from dealerlens.llm.secrets import redact
from dealerlens.llm.similar_sets import shingle_groups
from dealerlens.llm.toxicity import fit_toxicity, without_toxic
from dealerlens.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that a model fitted on the labelled ones finds toxic."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group that shares most of its five-word shingles."""
    groups = shingle_groups(docs, width=5, similarity=0.8)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mask."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their weights' share of the words.

    A document stays as many times, up to twice, as the mix takes its words, rounded.
    """
    taken = mix_documents(docs, SOURCE_WEIGHTS, share=1.5, most=2, seed=7)
    times = taken.where("size > 0").select(F.col("doc_id").alias("_id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    repeated = docs.join(times.where("_times > 0"), F.col("doc_id") == F.col("_id"))
    return repeated.select(*docs.columns, F.explode(F.sequence(F.lit(1), "_times")).alias("_time")).drop("_time")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' token ids into training sequences of 2048."""
    return pack_documents(docs, tokenizer_path(), end_id=1, limits=Limits(2048, 256, 2048))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to `documents`; each one's result is written to the shared folder and read again."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        path = fresh_path(spark, "llm", "pipeline", name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
