"""Versions of keyed records over time, for keys that may hold any share of the records."""

from __future__ import annotations

from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir


def _differs(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Whether each value but the first differs from the one before it; null equals null."""
    now, before = column.slice(1), column.slice(0, len(column) - 1)
    return pc.or_(pc.fill_null(pc.not_equal(now, before), False), pc.xor(pc.is_null(now), pc.is_null(before)))


def _change_batches(columns: list[str]):
    """``mapInArrow`` body over sorted rows: those that differ from the row before in any of ``columns``.

    ``_edge`` marks the first row of the partition, which has no row before it here, and a copy of the
    last one, which the next partition is compared with.
    """

    def run(batches):
        part, last = TaskContext.get().partitionId(), None

        def marked(table: pa.Table, edge: str | None):
            ends = {"_part": pa.array([part] * len(table), pa.int32()), "_edge": pa.array([edge] * len(table), pa.string())}
            for name, values in ends.items():
                table = table.append_column(name, values)
            return table.to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if last is None:
                yield from marked(rows.slice(0, 1), "first")
            else:
                rows = pa.concat_tables([last, rows])
            changed = reduce(pc.or_, [_differs(rows.column(x)) for x in columns])
            yield from marked(rows.slice(1).filter(changed), None)
            last = rows.slice(len(rows) - 1)
        if last is not None:
            yield from marked(last, "last")

    return run


def versions(records: DataFrame, key: str, order: list[str], values: list[str], num_partitions: int | None = None) -> DataFrame:
    """Runs of equal ``values`` in the records of each ``key``: ``key, version, *values, valid_from, valid_to``.

    Records are taken in ``order``, whose first column is the time. A version starts at each record that
    differs from the one before it (null equals null) and ends where the next starts; the last has a null
    ``valid_to``. Versions count from 1. Repeated records change nothing, so they need no removal first.

    The records are range-partitioned by key and order, so a key with many records spreads over many tasks.
    Each task keeps only the records that start a version. What crosses a boundary is at most one key for each
    partition: its last record and how many versions it had so far, both in tables of a few rows for each
    partition, which are broadcast.
    """
    spark = records.sparkSession
    checkpoint_dir(spark)
    time, parts = order[0], num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = records.select(key, *order, *values)
    sorted_rows = rows.repartitionByRange(parts, key, *order).sortWithinPartitions(key, *order)
    schema = f"{rows._jdf.schema().toDDL()}, _part int, _edge string"
    marked = sorted_rows.mapInArrow(_change_batches([key, *values]), schema).checkpoint()

    last = marked.where("_edge = 'last'")
    compared = [key, *values]
    before = last.select(
        (F.lead("_part").over(Window.orderBy("_part"))).alias("_part"), *[F.col(x).alias(f"_{x}") for x in compared]
    )
    same = reduce(and_, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in compared])
    starts = marked.where("_edge is null or _edge = 'first'").alias("s").join(
        F.broadcast(before.alias("b")), (F.col("_edge") == "first") & (F.col("s._part") == F.col("b._part")) & same, "left_anti"
    )
    within = Window.partitionBy("_part", key).orderBy(*order)
    starts = starts.withColumn("_nth", F.row_number().over(within)).withColumn("_next", F.lead(time).over(within))

    crossing = starts.join(F.broadcast(last.select(key).distinct()), key, "left_semi")
    pieces = crossing.groupBy(key, "_part").agg(F.count("*").alias("_n"), F.min(time).alias("_start"))
    along = Window.partitionBy(key).orderBy("_part")
    pieces = pieces.select(
        key, "_part", F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lead("_start").over(along).alias("_later"),
    )
    return starts.join(F.broadcast(pieces), [key, "_part"], "left").select(
        key, (F.col("_nth") + F.coalesce("_earlier", F.lit(0))).cast("int").alias("version"), *values,
        F.col(time).alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to"),
    )


def last_values(records: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """The ``values`` of each key's last record, which are those of its last version."""
    last = records.groupBy(key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    return last.select(key, *[F.col(f"_last.{x}").alias(x) for x in values])
