"""Session helpers: a tuned local session and the shared folders a job writes to."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings this engine relies on: adaptive execution (coalescing and
# skew-join splitting), Arrow batches for the few Python steps, UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cinelake") -> SparkSession:
    """A local session with the recommended settings (for notebooks and tests)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Give session settings other values for a while. A stream keeps those that hold when it starts."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, taken from the session.

    ``spark.checkpoint.dir`` names it on a cluster. When the session has none
    yet, a folder under the warehouse directory is registered instead, so that
    reliable checkpoints always land on the same storage as the tables.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        configured = warehouse_dir(spark).rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published and staging tables.

    ``cinelake.warehouse`` wins; otherwise a ``cinelake`` folder under
    ``spark.sql.warehouse.dir`` is used.
    """
    own = _conf(spark, "cinelake.warehouse")
    if own:
        return own.rstrip("/")
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/cinelake"
