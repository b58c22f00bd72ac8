"""Loading archives as they land in a folder, each exactly once, with Structured Streaming.

The landing folder is read as a stream of files (``binaryFile``, metadata only).  Each
micro-batch takes one new archive and loads it with :func:`dealerlens.ingest.load.load_archives`,
stamping its rows with the batch's load time.  The stream's checkpoint records which files
were taken, so across a stop and restart every archive is loaded once; an archive that
lands again under a new name is a new file and is loaded again.

A micro-batch that is re-run after a failure reuses the load time recorded for it in the
store's batch ledger, so its table partitions are rewritten rather than added twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealerlens.ingest.load import load_archives
from dealerlens.ingest.store import table_location

LEDGER_TABLE = "_stream_batches"

#: The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _batch_load_time(spark: SparkSession, store: str, stream_key: str, batch_id: int) -> dt.datetime:
    ledger = table_location(store, LEDGER_TABLE)
    try:
        found = (
            spark.read.parquet(ledger)
            .where((F.col("stream_key") == stream_key) & (F.col("batch_id") == batch_id))
            .select("run_ts")
            .collect()
        )
    except AnalysisException:
        found = []
    if found:
        return found[0]["run_ts"]
    run_ts = dt.datetime.now().replace(microsecond=0)
    spark.createDataFrame(
        [(stream_key, batch_id, run_ts)], "stream_key string, batch_id long, run_ts timestamp"
    ).write.mode("append").parquet(ledger)
    return run_ts


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint: str,
    pattern: str = "*.zip",
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start loading the archives of ``landing_dir`` matching ``pattern`` into ``store``.

    With ``available_now`` the query loads what has landed and stops; otherwise it keeps
    watching the folder at ``processing_time`` intervals.
    """
    stream_key = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", 1)
        .load(landing_dir)
        .select("path")
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]  # at most maxFilesPerTrigger paths
        if not paths:
            return
        run_ts = _batch_load_time(spark, store, stream_key, batch_id)
        load_archives(spark, paths, store, run_ts)

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()
