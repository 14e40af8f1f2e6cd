"""Ranking operators that scale past one partition.

``dense_rank() OVER (ORDER BY ...)`` without a partition clause plans as an
``Exchange SinglePartition``: every row passes through one task. The
operators here give the same numbers with a range-partitioned sort instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def ordinal_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows from 1 within each group in ascending ``order_cols`` order.

    Rows must be unique on ``group_cols + order_cols`` (so the number is also
    the dense rank). The rows are range-partitioned on the group and order columns,
    sorted within each partition and given a position; a reliable checkpoint
    fixes the sampled range boundaries and positions, so a lost executor
    cannot renumber them. Per-partition counts (one row per partition and
    group, broadcast) turn positions into global numbers.
    """
    checkpoint_dir(df.sparkSession)
    keys = group_cols + order_cols
    n = num_partitions or _partitions(df)
    positioned = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per (partition, group): how many rows the group has in it.
    counts = positioned.groupBy(part.alias("_part"), *group_cols).agg(F.count("*").alias("_n"))
    order = Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
    offsets = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    # First local position of each group inside each partition.
    firsts = positioned.groupBy(part.alias("_part"), *group_cols).agg(F.min(local).alias("_first"))
    bounds = offsets.join(firsts, ["_part"] + group_cols)
    return (
        positioned.withColumn("_part", part)
        .join(F.broadcast(bounds), ["_part"] + group_cols)
        .withColumn(out_col, (F.col("_before") + local - F.col("_first") + 1).cast("bigint"))
        .drop("_pos", "_part", "_before", "_first")
    )


def exact_median(df: DataFrame, column: str, key: str) -> float | None:
    """The median of a column, the mean of the middle two for an even number of values; None without values.

    The values are sorted over all partitions and only the middle ones are read, so no task holds them all.
    Equal values are spread by ``key``.
    """
    ranked = ordinal_within(df.where(F.col(column).isNotNull()).select(column, key), [], [column, key], "_nth")
    count = ranked.count()
    return ranked.where(F.col("_nth").isin((count + 1) // 2, count // 2 + 1)).agg(F.avg(column)).first()[0]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as TakeOrderedAndProject (no global sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: list[str], k: int, order: list[Column], rank_col: str
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``rank_col``.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most ``k`` rows per
    group and a hot group never lands whole on one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def forward_fill(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Carry the last non-null ``value_col`` forward in ``order_col`` order within each group.

    Rows must be unique on ``partition_cols + order_col``. A
    window would put a hot group (one file holding a third of all rows) on a
    single task, so the rows are range-partitioned on the group and order
    columns instead. Each piece (range partition x group) fills within itself;
    the value that enters a piece comes from the last non-null value of the
    earlier pieces of the same group, computed on the small per-piece table.
    """
    checkpoint_dir(df.sparkSession)
    keys = partition_cols + [order_col]
    n = num_partitions or _partitions(df)
    ranged = (
        df.repartitionByRange(n, *keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    present = F.col(value_col).isNotNull()
    pieces = ranged.groupBy("_part", *partition_cols).agg(
        F.max_by(F.when(present, F.col(value_col)), F.when(present, F.col(order_col))).alias("_tail")
    )
    earlier = (
        Window.partitionBy(*partition_cols)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = pieces.withColumn("_carry", F.last("_tail", ignorenulls=True).over(earlier)).drop("_tail")
    within = (
        Window.partitionBy("_part", *partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged.join(carried, ["_part"] + partition_cols)
        .withColumn(out_col, F.coalesce(F.last(value_col, ignorenulls=True).over(within), F.col("_carry")))
        .drop("_part", "_carry")
    )
