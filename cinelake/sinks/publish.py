"""Versioned, all-or-nothing publishing of table sets as Parquet.

Parquet has no multi-table transaction, so every publish writes each table
into a new run folder and then appends one commit record naming all of them.
Readers resolve a table through the newest commit that contains it. A run
that stops part way leaves only uncommitted folders behind, so readers keep
seeing the previous tables; a failed check before the commit publishes
nothing. Old runs are kept; nothing is deleted.

Layout under ``root``::

    <namespace>/<table>/run=<run_id>/part-*.parquet
    <namespace>/<table>/run=<run_id>/<column>=<part>/part-*.parquet    tables replaced part by part
    <namespace>/_commits/<run_id>/part-*.json    one row per (run_id, table, path)

Each run commits to a folder of its own, so concurrent runs cannot disturb each other's commits.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cinelake.session import warehouse_dir

COMMIT_SCHEMA = "run_id string, table_name string, path string, committed_at timestamp"


def new_run_id() -> str:
    """Sortable run id: nanosecond time, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of published table sets, grouped in namespaces such as ``staging`` and ``live``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, folder: str) -> "TableStore":
        """The store that holds the outputs derived from one input folder."""
        tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{warehouse_dir(spark)}/catalog-{tag}")

    def _commits_path(self, namespace: str) -> str:
        return f"{self.root}/{namespace}/_commits"

    def commits(self, namespace: str) -> DataFrame:
        try:
            reader = self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
            return reader.json(self._commits_path(namespace))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def current_paths(self, namespace: str) -> dict[str, str]:
        """Table name -> folder of its newest committed version (commit metadata only)."""
        latest = self.commits(namespace).groupBy("table_name").agg(
            F.max_by("path", "run_id").alias("path")
        )
        return {r["table_name"]: r["path"] for r in latest.collect()}

    def has(self, namespace: str, name: str) -> bool:
        return name in self.current_paths(namespace)

    def read(self, namespace: str, name: str) -> DataFrame:
        return self.read_all(namespace, [name])[name]

    def read_all(self, namespace: str, names: list[str]) -> dict[str, DataFrame]:
        """Several tables as of one reading of the commits, so that no run in between mixes into them."""
        paths = self.current_paths(namespace)
        if missing := [x for x in names if x not in paths]:
            raise KeyError(f"no committed table {namespace}.{missing[0]} under {self.root}")
        return {x: self.spark.read.parquet(paths[x]) for x in names}

    def read_parts(self, paths: dict[str, str], name: str, wanted: list | None = None) -> DataFrame | None:
        """The rows of a table published in parts, all or the ``wanted`` ones, or None if there are none.

        ``paths`` comes from ``current_paths``, so that several tables can be read as of one commit.
        """
        names = [x for x in paths if x.startswith(f"{name}/")] if wanted is None else [f"{name}/{x}" for x in wanted]
        found = [paths[x] for x in names if x in paths]
        return self.spark.read.parquet(*found) if found else None

    def register_views(self, namespace: str, prefix: str = "") -> list[str]:
        """Register every current table of ``namespace`` as a temporary view for ``spark.sql``."""
        names = []
        for name, path in sorted(self.current_paths(namespace).items()):
            if "/" in name:  # one part of a table
                continue
            self.spark.read.parquet(path).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def publish(
        self,
        namespace: str,
        tables: dict[str, DataFrame],
        check: Callable[[dict[str, DataFrame]], None] | None = None,
        parts: dict[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Write every table, run ``check`` on the written copies, then commit them together.

        ``parts`` names, for tables that are replaced part by part, the column that holds each row's part.
        Parts without a row in the given table keep their committed rows; ``read_parts`` reads them all.

        Tables are written in the given order, so a later table may be built
        from an earlier written one (pass a callable instead of a DataFrame;
        it receives the tables written so far). ``check`` raises to abort;
        then nothing is committed. Returns the written tables read back.
        """
        run_id = new_run_id()
        written: dict[str, DataFrame] = {}
        paths: dict[str, str] = {}
        for name, table in tables.items():
            df = table(written) if callable(table) else table
            path = f"{self.root}/{namespace}/{name}/run={run_id}"
            column = (parts or {}).get(name)
            df.write.mode("errorifexists").parquet(path, partitionBy=column)
            written[name] = self.spark.read.parquet(path)
            if column is None:
                paths[name] = path
            else:
                replaced = written[name].select(column).distinct().collect()
                paths |= {f"{name}/{part}": f"{path}/{column}={part}" for (part,) in replaced}
        if check is not None:
            check(written)
        now = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
        rows = [(run_id, name, path, now) for name, path in paths.items()]
        (
            self.spark.createDataFrame(rows, "run_id string, table_name string, path string, committed_at string")
            .withColumn("committed_at", F.to_timestamp("committed_at"))
            .coalesce(1)
            .write.json(f"{self._commits_path(namespace)}/{run_id}")
        )
        return written
