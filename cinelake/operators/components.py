"""Connected components of a link table, without gathering links or components in one place."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition; returns a link from each node to its smallest one."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    links = [(node, root(node)) for node in parent if root(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each link in both directions, with ``up`` true for the given one."""
    ways = F.array(F.struct("a", "b", F.lit(True).alias("up")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(False).alias("up")))
    return edges.select(F.inline(ways))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; the component is its smallest node.

    Each partition first reduces its links to a forest by union-find. Then every node is linked to the
    smallest of its neighbours, in turn from its larger and its smaller ones, until each node has one link,
    to a node that has none of its own; that takes about as many steps as the logarithm of the longest path.
    Nodes without a link are not returned; links of a node to itself or with a null end are ignored, and an
    empty table gives an empty one.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    edges = links.mapInArrow(_forest, "a long, b long").checkpoint()
    while _both_ways(edges).groupBy("a").agg(F.count_if("up").alias("ups"), F.count("*").alias("n")).where("ups > 0 and n > 1").count():
        both = _both_ways(edges)
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(least, "a").select(F.when(F.col("b") != F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        edges = downward.distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
