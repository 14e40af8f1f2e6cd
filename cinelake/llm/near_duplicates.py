"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union-find grouping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinelake.llm.arrays import lower_ascii, mix, span_hashes, text_slices, utf8, word_spans
from cinelake.operators.components import connected_components
from cinelake.session import checkpoint_dir

REGISTERS = 64
BAND_ROWS = 3
RANK_SHIFT = 26


def shingle_sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row's text; a text with fewer words is one shingle."""
    data, offsets = utf8(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets)
    codes = span_hashes(data, starts, ends)
    runs = codes.copy()
    for k in range(1, min(words, len(runs))):
        runs[: len(runs) - k] = mix(runs[: len(runs) - k]) + codes[k:]
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(runs[first : last - words + 1]))
        else:
            whole = np.zeros(min(1, last - first), np.uint64)
            for at in range(first, last):
                whole = mix(whole + codes[at : at + 1] + np.uint64(1))
            sets.append(whole)
    return sets


def superminhash(sets: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """One row of ``registers`` values for each set.

    An element gives every register another rank, walking them in an order of its own, and a random fraction to
    each rank; a register keeps the least rank and fraction. Ranks are handed out in rounds, and a set is
    finished once no register can be lowered by a higher rank, mostly after the first round for long texts.
    The order is a random start and odd step modulo ``registers``, a power of two.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    values = np.full(len(sets) * registers, np.iinfo(np.uint32).max, np.uint32)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    for rank in range(registers):
        order = mix(elements)
        step = (order >> np.uint64(32)) | np.uint64(1)
        at = ((order + step * np.uint64(rank)) % np.uint64(registers)).astype(np.int64)
        drawn = (mix(elements + np.uint64(rank + 1)) >> np.uint64(64 - RANK_SHIFT)).astype(np.uint32)
        np.minimum.at(values, rows * registers + at, drawn + np.uint32(rank << RANK_SHIFT))
        highest = values.reshape(-1, registers).max(axis=1)
        going = (highest >= np.uint64(rank + 1) << np.uint64(RANK_SHIFT))[rows]
        elements, rows = elements[going], rows[going]
        if not len(elements):
            break
    return values.reshape(-1, registers)


def _signer(words: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch, words)
            values = superminhash(sets).astype(np.uint64)
            bands = np.zeros((len(sets), REGISTERS // BAND_ROWS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + values[:, k : bands.shape[1] * BAND_ROWS : BAND_ROWS] + np.uint64(1))
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
            prints = [[int(mix(x + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for x in sets] for k in (1, 2)]
            ends = np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), *[pa.array(x, pa.int64()) for x in prints],
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
                ["doc_id", "n_shingles", "print1", "print2", "bands"],
            )

    return sign


def _set_reader(words: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch, words)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            items = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), items)], ["node", "items"])

    return read


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have ``percent`` or more of their union in common."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(right, "b").join(left, "a").where(common * 100 >= union * percent).select("a", "b")


def _sharing_rare_shingles(open_sets: DataFrame, percent: int) -> DataFrame:
    """Every pair ``(a, b)`` of different components that can have ``percent`` of its union in common.

    ``open_sets`` has ``node, component, items``. With all shingles in one order, rarest first, two similar sets
    share one of the first ``100 - percent`` percent of each, so only those are joined. A shingle's most frequent
    component is not compared with itself: a group of copies takes one row for each member, not for each pair.
    """
    rows = open_sets.select("node", "component", F.size("items").alias("size"), F.explode("items").alias("item"))
    rows = rows.withColumn("n", F.count("*").over(Window.partitionBy("item")))
    place = F.row_number().over(Window.partitionBy("node").orderBy("n", "item"))
    rows = rows.withColumn("left", F.col("size") - place + 1).where(F.col("n") > 1).where(F.col("left") * 100 >= F.col("size") * percent)
    rows = rows.drop("n").checkpoint()
    kinds = rows.groupBy("item").agg(F.mode("component").alias("main"), F.min("component").alias("x"), F.max("component").alias("y"))
    rows = rows.join(kinds.where("x != y").select("item", "main"), "item")
    others = rows.where("component != main").select("item", *[F.col(x).alias(f"{x}2") for x in ("node", "component", "size", "left")])
    fits = F.least("left", "left2") * (100 + percent) >= (F.col("size") + F.col("size2")) * percent
    pairs = rows.join(others, "item").where(F.col("component") != F.col("component2")).where(fits)
    return pairs.select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Takes ``docs(doc_id, text)``, other columns are ignored, and returns one row for each of its rows:
    ``doc_id, n_shingles, component_id, kept``. The component is the smallest ``doc_id`` reachable over links
    and ``kept`` says whether it is the document itself. Texts that are null or hold no word are linked
    with nothing; rows without an id have no component and are kept; rows that repeat an id share its group.

    Equal sets are one node. Nodes with an equal band of their signatures share a bucket, and each is
    compared with the most central node of its bucket, the one that meets most others in all its buckets. The nodes of buckets that still hold several groups are
    then compared with those of other groups that share a rare shingle, which finds all links left between them.
    So a large group of copies takes one comparison per document and bucket, a passage that many documents
    share makes no pairs, and no link is lost.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = docs.mapInArrow(_signer(words), "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>").checkpoint()
    same = ["n_shingles", "print1", "print2"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    classes = classes.checkpoint()

    members = classes.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # The text that others resemble most meets most of them in its buckets.
    met = members.join(shared, "bucket").withColumn("met", F.sum("n").over(Window.partitionBy("node"))).drop("n").checkpoint()
    central = met.groupBy("bucket").agg(F.max(F.struct("met", "node", "size")).alias("first"))
    members = met.drop("met").join(central, "bucket").checkpoint()
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    sets = docs.join(nodes, "doc_id", "left_semi").mapInArrow(_set_reader(words), "node long, items array<long>").checkpoint()

    alike = F.least("size", "first.size") * 100 >= F.greatest("size", "first.size") * percent
    pairs = members.where("first.node != node").where(alike).select(F.least("first.node", "node").alias("a"), F.greatest("first.node", "node").alias("b")).distinct()
    groups = connected_components(_verified(pairs, sets, percent)).checkpoint()

    labelled = members.select("bucket", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    unsure = labelled.join(mixed, "bucket", "left_semi").select("node", "component").distinct()
    more = _verified(_sharing_rare_shingles(sets.join(unsure, "node"), percent), sets, percent)
    # A link from each node to its component stands for all links found before.
    groups = connected_components(groups.toDF("a", "b").union(more)).checkpoint()

    named = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("class_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    found = signed.drop("bands").join(named, same, "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
