"""Streaming state of the current page of every URL while fetch results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.streaming import BATCH_BYTES, changelog, start

SNAPSHOT_SCHEMA = "url string, status int, html string, fetched_at timestamp"


def read_snapshot_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (
        spark.readStream.schema(SNAPSHOT_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def start_latest_pages(stream: DataFrame, log: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the latest fetch of every URL in the state store.

    ``max_by`` on fetch time makes arrival order irrelevant: an older fetch
    arriving late never replaces a newer one, and a repeated fetch changes
    nothing. Updated URLs are appended to the change log each batch.
    """
    state = stream.groupBy("url").agg(
        F.max_by(F.struct("status", "html", "fetched_at"), "fetched_at").alias("p")
    ).select("url", "p.status", "p.html", "p.fetched_at")
    writer = state.writeStream.outputMode("update").foreachBatch(changelog.appender(log))
    return start(stream.sparkSession, writer, checkpoint, once)


def read_latest_pages(spark: SparkSession, log: str) -> DataFrame:
    cur = changelog.current(spark, log, ["url"])
    return cur.select(
        "url", "status", "html", "fetched_at",
        F.coalesce(F.col("status") < 400, F.lit(False)).alias("url_valid"),
    )
