"""Key checks and column profiles.

Parquet tables have no constraints, so primary and foreign keys are checked
as queries before anything is published: a non-empty violation report stops
the publish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

class KeyViolation(RuntimeError):
    """Raised when a key check finds violations; nothing has been published."""


def _key_text(cols: list[str]):
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols]
    return F.concat_ws("|", *parts)


def primary_key_violations(table_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key value with a null part or held by more than one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.select(*keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("rows"))
        .where((F.col("rows") > 1) | any_null)
        .select(F.lit(table_name).alias("table_name"), _key_text(keys).alias("key_value"), "rows")
    )


def foreign_key_violations(
    table_name: str,
    child: DataFrame,
    combination_col: str,
    child_col: str,
    parent: DataFrame,
    parent_col: str,
) -> DataFrame:
    """Distinct (combination id, child id) whose non-null child id is absent from the parent."""
    parent_keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
    return (
        child.select(combination_col, child_col)
        .where(F.col(child_col).isNotNull())
        .join(parent_keys, child_col, "left_anti")
        .distinct()
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(combination_col).cast("bigint").alias("combination_id"),
            F.col(child_col).cast("int").alias("child_id"),
        )
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def require_empty(report: DataFrame, what: str) -> None:
    """Raise :class:`KeyViolation` with a sample when the report has rows."""
    sample = report.limit(20).collect()
    if sample:
        lines = "\n".join(str(r.asDict()) for r in sample)
        raise KeyViolation(f"{what} found violations (first {len(sample)} shown):\n{lines}")


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null and null counts, distinct non-null values, exact min and max.

    One pass over the table: every column is unpivoted to (name, value) and
    aggregated by name; the distinct count comes from a second aggregation on
    (name, value) that Spark plans with partial aggregation.
    """
    value_type = T.DecimalType(38, 4)
    cells = df.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                for c in columns
            ])
        )
    )
    basic = cells.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    distinct = (
        cells.where(F.col("value").isNotNull())
        .select("column_name", "value").distinct()
        .groupBy("column_name").agg(F.count("*").alias("distinct_values"))
    )
    return basic.join(distinct, "column_name", "left").select(
        "column_name", "non_null", "nulls",
        F.coalesce(F.col("distinct_values"), F.lit(0)).alias("distinct_values"),
        "min_value", "max_value",
    )
