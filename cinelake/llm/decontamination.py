"""Benchmark decontamination: which short test items occur inside which documents.

Items are partitioned by size. An item with q distinct shingles that is contained to a share t shares at
least ceil(t q) of them, so it shares one of any q - ceil(t q) + 1; its MinHash sketch is that many of its
smallest shingle hashes. Each size class has a ceiling, the largest hash in any of its sketches, and a document's
sketch for the class is what it has below the ceiling. Equal hashes in both sketches make a candidate,
so no contained item is missed however long the document is, and exact shingles then confirm it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinelake.session import checkpoint_dir

BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(table: DataFrame, key: str, size: int) -> DataFrame:
    """``(key, hash, shingle)`` for every run of ``size`` words, repeats included."""
    words = table.select(key, _words(F.col("text")).alias("words")).where(F.size("words") >= size)
    placed = words.select(key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
    run = [F.col("words")[F.col("at") + i] for i in range(size)]
    return placed.select(key, F.xxhash64(*run).alias("hash"), F.concat_ws(" ", *run).alias("shingle"))


def _small(table: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table whose counted rows are few; else Spark joins it by shuffling."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """One row per document and test item of which it holds at least ``containment``.

    Takes ``docs(doc_id, text)`` and ``items(item_id, text)``; other columns are ignored. Returns
    ``doc_id, item_id, n_shared, n_item, containment``, the counts being of distinct shingles of ``words``
    lower-case words. Texts that are null or shorter than one shingle, and rows without an id, match
    nothing. Repeated items are reported one by one, and repeated rows of an id count as one text.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("item_id is not null")
    parts = _shingles(items, "item_id", words).distinct()
    whole = Window.partitionBy("item_id")
    parts = parts.withColumn("n_item", F.count("*").over(whole))
    parts = parts.withColumn("rank", F.row_number().over(whole.orderBy("hash")))
    needed = F.ceil(F.col("n_item") * F.lit(containment) - 1e-9)
    parts = parts.withColumn("sketched", F.col("rank") <= F.col("n_item") - needed + 1)
    parts = parts.withColumn("size_class", F.floor(F.log2("n_item"))).checkpoint()
    n_parts = parts.count()

    sketches = parts.where("sketched").select("size_class", "item_id", "hash")
    ceilings = dict(sketches.groupBy("size_class").agg(F.max("hash")).collect())
    below = [F.when(F.col("hash") <= F.lit(top), F.lit(size_class)) for size_class, top in ceilings.items()]
    classes = F.array_compact(F.array(F.lit(None).cast("long"), *below))
    found = _shingles(docs, "doc_id", words).where(F.col("hash") <= F.lit(max(ceilings.values(), default=-(2**63))))
    found = found.select("doc_id", "hash", F.explode(classes).alias("size_class"))
    candidates = found.join(_small(sketches, n_parts), ["size_class", "hash"]).select("doc_id", "item_id").distinct().checkpoint()

    suspects = candidates.select("doc_id").distinct()
    texts = docs.join(_small(suspects, candidates.count()), "doc_id", "left_semi")
    full = parts.select("item_id", "hash", "shingle", "n_item")
    shared = _shingles(texts, "doc_id", words).join(_small(full, n_parts), ["hash", "shingle"])
    shared = shared.groupBy("doc_id", "item_id", "n_item", "shingle").count()
    counts = shared.groupBy("doc_id", "item_id", "n_item").agg(F.count("*").alias("n_shared"))
    share = (F.col("n_shared") / F.col("n_item")).alias("containment")
    sure = counts.where(F.col("n_shared") >= F.ceil(F.col("n_item") * F.lit(containment) - 1e-9))
    return sure.join(candidates, ["doc_id", "item_id"], "left_semi").select("doc_id", "item_id", "n_shared", "n_item", share)
