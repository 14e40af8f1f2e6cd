"""Structured Streaming versions of the ingest and refresh jobs.

Each job takes a streaming DataFrame (a file source over a landing or export
folder), keeps its progress and state in a checkpoint folder, and writes to
a sink folder; a ``read_*`` function gives the current result as a batch
DataFrame. Restarting a job with the same checkpoint resumes it where it
stopped, with no input lost or counted twice.

A micro-batch takes landed files, oldest first, up to a volume. Its fixed costs, such as one commit for each
partition of the state, then grow with the data and not with the number of files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinelake.session import settings

BATCH_BYTES = 128 << 20
# Partitions of a stream's state. A checkpoint keeps the number it began with, and each partition writes files of
# its own in every micro-batch, so many small ones cost more than they spread.
STATE_PARTITIONS = 24


def start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, once: bool,
          state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start a stream, with its state in ``state_partitions`` or fewer if the session shuffles into fewer."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    shuffled = "spark.sql.shuffle.partitions"
    with settings(spark, {shuffled: str(min(int(spark.conf.get(shuffled)), state_partitions))}):
        return writer.start()
