"""Streaming pickup of landing files: classify, unpack and read film CSVs, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.sources import landing
from cinelake.streaming import BATCH_BYTES

BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Files appearing under ``folder`` (any depth), oldest first, with paths relative to it."""
    stream = (
        spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", batch_bytes)
        .load(folder)
    )
    return stream.select(
        landing.relative_path(F.col("path"), folder).alias("path"),
        F.col("modificationTime").alias("modification_time"), "length", "content",
    )


def _reader(sink: str):
    def read_batch(files: DataFrame, batch_id: int) -> None:
        landing.require_no_rejects(landing.catalog(files))
        rows = landing.film_rows(files)
        rows.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    return read_batch


def start_landing_stream(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Read the film CSVs of every landing file once; a rejected suffix stops the stream.

    The file source's checkpoint remembers which files were read, also across
    restarts. A batch holding a rejected file raises before reading anything.
    """
    writer = stream.writeStream.foreachBatch(_reader(sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_landing_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Film rows read so far; a batch replayed after a failure counts once."""
    rows = spark.read.parquet(sink)
    keys = ["source_path", "member_name", "record_no"]
    values = [c for c in rows.columns if c not in keys and c != "_batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
