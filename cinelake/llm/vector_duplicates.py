"""Near-duplicate embeddings: all pairs of vectors compared tile by tile in the order of their principal components.

Leading components are multiplied first. The norms of what is left bound the rest of a product, so a tile stops
as soon as no pair in it can reach the threshold. Tiles hold neighbours on the first component, and tiles too far
apart on it are not compared at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.components import connected_components
from cinelake.session import checkpoint_dir

TILE_ROWS = 2048
# About how many tiles a task compares with as many others.
BLOCK_TILES = 16
BASIS_ROWS = 10_000
SLACK = 1e-9


def principal_basis(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal axes of about ``BASIS_ROWS`` vectors chosen by hash; any orthonormal basis gives the same links."""
    share = BASIS_ROWS / max(1, vectors.count())
    chosen = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < share * 1_000_000).select("embedding")
    rows = [x + [0.0] * (size - len(x)) for x in chosen.toArrow().column(0).to_pylist()]
    matrix = np.array(rows, float).reshape(len(rows), size)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=1e-300)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.linalg.eigh(matrix.T @ matrix)[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b``, unit vectors with leading components first, have that cosine."""
    size, done = a.shape[1], 0
    total = np.zeros((len(a), len(b)))
    while done < size:
        stop = min(size, max(8, 2 * done))
        total += a[:, done:stop] @ b[:, done:stop].T
        done = stop
        rest = np.linalg.norm(a[:, done:], axis=1)[:, None] * np.linalg.norm(b[:, done:], axis=1)
        open_pairs = total + rest >= threshold - SLACK
        count = np.count_nonzero(open_pairs)
        if count * 50 < open_pairs.size:
            i, j = np.nonzero(open_pairs)
            exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
            open_pairs[i[~exact], j[~exact]] = False
            return open_pairs
    return total >= threshold


def _smallest_labels(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each row and column of a link matrix reaches."""
    top = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(linked, b, top).min(axis=1))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], top).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more and group them.

    Takes ``vectors(vec_id, embedding)``, other columns are ignored, and returns for each row ``vec_id, n_links``
    (other rows linked directly), ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (whether that is
    the row itself). Vectors that are null, zero or hold a null or non-finite component are linked with nothing;
    shorter ones count as filled up with zeros, and rows without an id are not compared. Equal vectors are
    compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("code", F.when(usable & F.col("vec_id").isNotNull(), F.struct(F.xxhash64("embedding").alias("x"), F.hash("embedding").alias("y"))))
    classes = rows.where("code is not null").groupBy("code").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    classes = classes.checkpoint()
    size = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    shared = spark.sparkContext.broadcast(principal_basis(classes, size))

    def rotate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = [x + [0.0] * (size - len(x)) for x in batch.column("embedding").to_pylist()]
            matrix = np.array(given, float).reshape(len(given), size)
            matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=1e-300)
            matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ shared.value
            packed = pa.array([x.tobytes() for x in matrix], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), pa.array(matrix[:, 0]), packed], ["node", "copies", "lead", "unit"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                part, place = batch.slice(start, TILE_ROWS), place + 1
                lead = part.column("lead").to_numpy()
                columns = [[place], [lead[0]], [lead[-1]]]
                columns += [[part.column(x).to_numpy().tobytes()] for x in ("node", "copies")] + [[b"".join(part.column("unit").to_pylist())]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["tile", "low", "high", "nodes", "copies", "units"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                (a, n_a), (b, n_b) = ([np.frombuffer(pair[x + y], np.int64) for x in ("nodes", "copies")] for y in ("", "_b"))
                units = [np.frombuffer(pair[x]).reshape(-1, size) for x in ("units", "units_b")]
                linked = linked_pairs(*units, threshold)
                if pair["tile"] == pair["tile_b"]:
                    np.fill_diagonal(linked, False)
                in_a, in_b = linked.any(axis=1), linked.any(axis=0)
                linked, a, b, n_a, n_b = linked[np.ix_(in_a, in_b)], a[in_a], b[in_b], n_a[in_a], n_b[in_b]
                if not len(a):
                    continue
                label_a, label_b = _smallest_labels(linked, a, b)
                found = [(a, label_a, linked @ n_b)]
                if pair["tile"] != pair["tile_b"]:
                    found.append((b, label_b, n_a @ linked))
                columns = [pa.array(np.concatenate([x[k] for x in found])) for k in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    units = classes.mapInArrow(rotate, "node long, copies long, lead double, unit binary").repartitionByRange(parts, "lead", "node")
    tiles = units.sortWithinPartitions("lead", "node").mapInArrow(pack, "tile long, low double, high double, nodes binary, copies binary, units binary").checkpoint()
    gap = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    # Each task reads two blocks of tiles where they are stored, so no tile is written again for each of its pairs.
    blocks = tiles.coalesce(max(BLOCK_TILES, tiles.count() // BLOCK_TILES))
    other = blocks.toDF(*[f"{x}_b" for x in blocks.columns]).hint("shuffle_replicate_nl")
    reach = (F.col("tile") <= F.col("tile_b")) & (F.col("low_b") <= F.col("high") + gap) & (F.col("low") <= F.col("high_b") + gap)
    found = blocks.join(other, reach).mapInArrow(compare, "a long, b long, n long").checkpoint()

    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    known = classes.select("code", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    links = F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links")
    component = F.coalesce("component", "node", "vec_id").alias("component_id")
    result = rows.select("vec_id", "code").join(known, "code", "left").select("vec_id", links, component)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
