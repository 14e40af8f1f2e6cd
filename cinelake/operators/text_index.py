"""A full-text index as a table, and ranked search over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.skew import join_per_key
from cinelake.session import checkpoint_dir

# A longest run of letters, combining marks and decimal digits.
TERM = r"[\p{L}\p{M}\p{Nd}]+"
# About how much text a task indexes, so that more text takes more tasks and not more memory.
TASK_LETTERS = 8_000_000


def terms(text: Column) -> Column:
    """The terms of a text in order, in lower case; a null text has none."""
    found = F.regexp_extract_all(text, F.lit(TERM), 0)
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def index_tasks(items: DataFrame, texts: list[str], letters: int = TASK_LETTERS) -> int:
    """How many tasks an index over ``texts`` of ``items`` needs, so that each has about as many ``letters`` at most."""
    length = sum((F.coalesce(F.length(x), F.lit(0)) for x in texts), F.lit(0))
    total = items.agg(F.sum(length.cast("long"))).first()[0] or 0
    return max(int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // letters))


def build_index(items: DataFrame, key: str, texts: list[str], count: str, tasks: int | None = None) -> DataFrame:
    """One row for each term and item that has it: ``term, key, in_<text> for each text, count``.

    ``in_<text>`` is how often the term occurs in that text of the item and ``count`` how many items have it in
    any text. Nothing is dropped: a term that nearly every item has is counted by partial aggregation, and its
    count reaches its rows by broadcast, so no task gets all of them. ``tasks`` comes from ``index_tasks``; without
    it Spark's number of shuffle partitions holds.
    """
    checkpoint_dir(items.sparkSession)
    items = items.repartition(tasks, key) if tasks else items

    def of_text(place: int) -> Column:
        return F.transform(terms(F.col(texts[place])), lambda t: F.struct(t.alias("term"), F.lit(place).alias("text")))

    each = items.select(key, F.inline(F.concat(*map(of_text, range(len(texts))))))
    counts = [F.count_if(F.col("text") == k).alias(f"in_{x}") for k, x in enumerate(texts)]
    postings = each.groupBy("term", key).agg(*counts).checkpoint()
    holders = postings.groupBy("term").agg(F.count("*").alias(count)).checkpoint()
    return join_per_key(postings, holders, "term", count, tasks=tasks)


def search(index: DataFrame, query: str, items: int, key: str, texts: dict[str, float], count: str, k: int = 10) -> DataFrame:
    """The ``k`` items that fit ``query`` best: ``key, score``, best first, ties by key.

    A term adds its occurrences, weighted by text as ``texts`` says, times the logarithm of how rare it is among all
    ``items``. The filter on terms reaches the scan, so an index stored in term order is read only where they stand.
    """
    wanted = index.sparkSession.range(1).select(F.array_distinct(terms(F.lit(query)))).first()[0]
    weight = sum((F.col(f"in_{x}") * w for x, w in texts.items()), F.lit(0.0))
    scored = index.where(F.col("term").isin(wanted)).groupBy(key).agg(F.sum(weight * F.log1p(F.lit(items) / F.col(count))).alias("score"))
    return scored.orderBy(F.desc("score"), key).limit(k)
