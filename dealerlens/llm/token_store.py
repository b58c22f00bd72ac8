"""Token ids as Parquet lists, laid out for reading some documents or only their metadata.

Ids are dictionary-encoded, document numbers and counts delta-encoded.  Row groups and pages
have set sizes, and files hold ascending ranges of documents, so a filter on `doc_id` skips
files, row groups and (through the page index) pages, and a read of metadata never touches
the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlens.llm.tokens import encoder

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
#: Documents encoded at a time.
_SLICE = 256


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int,
    row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10, page_rows: int = 2000,
) -> None:
    """Encode every whole text and write (doc_id, tokens) in ascending `doc_id` order.

    `end_id` is appended to each document.  Null and empty texts are only `end_id`; rows
    without a `doc_id` come first.  Other columns of `docs` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer).encode
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                rows = batch.slice(at, _SLICE)
                ids = [x + end for x in encode_texts(rows["text"].to_pylist())]
                counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                ends = np.cumsum(counts)
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends - counts), pa.array(counts), lists],
                    names=["doc_id", "part", "part_start", "n_tokens", "tokens"],
                )
                start += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encode, SCHEMA).write
        .option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#part_start", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with `start`, the number of ids of all documents before each."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(  # one row for each file
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")
    )
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )
