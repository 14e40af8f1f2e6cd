"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_KEYS = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, weight: str, common_keys: int = COMMON_KEYS, tasks: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with a table that has one row for each key and counts the key's rows in ``weight``.

    A key with more than one in ``common_keys`` of all rows is joined by broadcast, so its rows stay where they are;
    there are fewer than ``common_keys`` of them, whatever the size of the tables. All others are shuffled. Rows with
    a null key are left out. Both tables are read twice: pass written or checkpointed ones. ``tasks`` is how many tasks
    join the shuffled rows, if not Spark's number of shuffle partitions.
    """
    total = per_key.agg(F.sum(weight)).first()[0] or 0
    is_common = F.col(weight) * common_keys > total
    common = F.broadcast(per_key.where(is_common))
    others = rows.join(common.select(key), key, "left_anti")
    rare = (others.repartition(tasks, key) if tasks else others).join(per_key.where(~is_common), key)
    return rows.join(common, key).unionByName(rare)
