"""Language-model scoring with hierarchical Pitman-Yor restaurants.

A text is lower-cased, its white space made single spaces, and predicted byte by byte. Each context of up to five
bytes is a restaurant of the bytes that follow it; its parent is the same context without its first byte, so contexts with
equal ends share parents. Customers are seated by Gibbs sampling, each new table sends a customer to the parent,
and the predictive probabilities of several samples are averaged.

Every context of the training texts keeps its restaurant, however rare it is. Contexts that end in the same ``TOP`` + 1 bytes
descend from one restaurant, so their counts are kept together in one bucket of a table and seated in one task; only the
restaurants above them, of contexts of up to ``TOP`` bytes, are broadcast. Texts are dealt into parts: the distinct grams of a
part are sent to their buckets, and the part gets their probabilities back. Token frequencies, which the plain comparison score
uses, are treated alike: only the most frequent words are broadcast, the others joined.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.arrays import lower_ascii, mix, span_hashes, text_slices, utf8, word_spans
from cinelake.session import checkpoint_dir

DEPTH, TOP = 5, 2
DISCOUNT, STRENGTH = 0.6, 1.0
BURN_IN, SAMPLES = 3, 5
FREQUENT = 1 << 19
PART_BYTES = 32 << 20
PACKED = "part long, bucket int, body binary, n binary"
END = 0


def token_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes and rows of the lower-cased words of each text; its end is a token too, with code ``END``."""
    data, offsets = utf8(column)
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets)
    codes = span_hashes(data, starts, ends).view(np.int64)
    texts = np.arange(len(offsets) - 1)
    return np.concatenate([codes, np.full(len(texts), END)]), np.concatenate([rows, texts])


def byte_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text, and a zero for its end, packed with the ``DEPTH`` bytes before it; and their rows."""
    data, offsets = utf8(column)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    again = np.zeros(len(data), bool)
    again[1:] = space[1:] & space[:-1] & (rows[1:] == rows[:-1])
    data, rows = np.where(space, 32, lower_ascii(data))[~again], rows[~again]
    ends = np.cumsum(np.bincount(rows, minlength=len(offsets) - 1)) + np.arange(1, len(offsets)) * (DEPTH + 1) - 1
    stream = np.ones(len(data) + (len(offsets) - 1) * (DEPTH + 1), np.int64)
    stream[ends] = 0
    at = np.concatenate([np.arange(len(data)) + rows * (DEPTH + 1) + DEPTH, ends])
    stream[at[: len(data)]] = data
    grams = stream.copy()
    for k in range(1, DEPTH + 1):
        grams[k:] |= stream[:-k] << 8 * k
    return grams[at], np.concatenate([rows, np.arange(len(offsets) - 1)])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the distinct words of a partition before they are shuffled."""
    held = []
    for batch in text_slices(batches):
        held.append(np.unique(token_codes(batch.column("text"))[0], return_counts=True))
        if len(held) == 8:
            held = [_merge(held)]
    codes, n = _merge(held) if held else (np.zeros(0, np.int64),) * 2
    for start in range(0, len(codes), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(x[start : start + 100_000]) for x in (codes, n)], ["code", "n"])


def _merge(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, n = (np.concatenate([x[k] for x in counted]) for k in (0, 1))
    order = np.argsort(codes, kind="stable")
    codes, n = codes[order], n[order]
    first = np.flatnonzero(np.diff(codes, prepend=codes[:1] - 1))
    return codes[first], np.add.reduceat(n, first) if len(first) else n


def _squeeze(numbers: np.ndarray) -> bytes:
    """The numbers compressed byte by byte: first the lowest byte of all, then the next."""
    return zlib.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _expand(body: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(body.as_buffer()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _turn(grams: np.ndarray, low: int, high: int) -> np.ndarray:
    """Swap the ``low`` bytes above the last byte of each gram with the ``high`` bytes above those."""
    context = grams >> 8
    return ((context & (1 << 8 * low) - 1) << 8 * high | context >> 8 * low) << 8 | grams & 255


def _pack(part: int, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows of ``PACKED`` for the grams of buckets and a number for each gram; grams with equal ends lie together."""
    bodies = []
    for _, grams, n in rows:
        turned = _turn(grams, TOP + 1, DEPTH - TOP - 1)
        order = np.argsort(turned)
        bodies.append((_squeeze(np.diff(turned[order], prepend=0)), _squeeze(n[order])))
    columns = [pa.array([part] * len(rows), pa.int64()), pa.array([x[0] for x in rows], pa.int32())]
    return pa.RecordBatch.from_arrays([*columns, *[pa.array([x[k] for x in bodies], pa.binary()) for k in (0, 1)]], ["part", "bucket", "body", "n"])


def _unpack(batches: Iterable[pa.RecordBatch], kind: type = np.int64) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bucket, part, grams and numbers of each packed row."""
    for batch in batches:
        for bucket, part, body, n in zip(*[batch.column(x) for x in ("bucket", "part", "body", "n")]):
            yield bucket.as_py(), part.as_py(), _turn(np.cumsum(_expand(body, np.int64)), DEPTH - TOP - 1, TOP + 1), _expand(n, kind)


def _pack_texts(part: int, bucket: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    """One row of ``PACKED`` that holds whole documents."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(texts)
    columns = [pa.array([part], pa.int64()), pa.array([bucket], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.nulls(1, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["part", "bucket", "body", "n"])


def _deal(buckets: int):
    """A task function that deals texts into parts and adds the distinct grams of each part, with their count in training texts."""

    def listed(part: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, n = _merge(held)
        ends = (grams >> 8 & (1 << 8 * (TOP + 1)) - 1).astype(np.uint64)
        bucket = (mix(ends + np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        found = bucket[order][np.concatenate([[0], cuts])]
        return _pack(part, list(zip(found.tolist(), np.split(grams[order], cuts), np.split(n[order], cuts))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size, held = TaskContext.get().partitionId() << 24, 0, []
        for batch in text_slices(batches):
            if size >= PART_BYTES:
                yield listed(part, held)
                part, size, held = part + 1, 0, []
            grams, of = byte_grams(batch.column("text"))
            trained = batch.column("trained").to_numpy(zero_copy_only=False)[of]
            for some, weight in ((grams[trained], 1), (grams[~trained], 0)):
                codes, n = np.unique(some, return_counts=True)
                held.append((codes, n * weight))
            if len(held) >= 16:
                held = [_merge(held)]
            size += len(grams)
            yield _pack_texts(part, buckets, batch.select(["doc_id", "text"]))
        if held:
            yield listed(part, held)

    return run


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with the training counts of all parts; takes rows in order of buckets."""
    for bucket, rows in groupby(_unpack(batches), lambda x: x[0]):
        held = []
        for _, _, grams, n in rows:
            held.append((grams[n > 0], n[n > 0]))
            if len(held) == 64:
                held = [_merge(held)]
        yield _pack(-1, [(bucket, *_merge(held))])


def seat(customers: np.ndarray, attraction: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables the customers of each dish take, ``attraction`` being the weight of a new table.

    They are seated one after another, and from the ninth on in groups of an eighth of those seated.
    """
    tables = np.minimum(customers, 1)
    seated, left = tables.copy(), np.flatnonzero(customers > 1)
    while len(left):
        group = np.minimum(np.maximum(1, seated[left] // 8), customers[left] - seated[left])
        new = attraction[left] / (seated[left] - DISCOUNT * tables[left] + attraction[left])
        tables[left] += rng.binomial(group, new)
        seated[left] += group
        left = left[seated[left] < customers[left]]
    return tables


class Restaurants:
    """The restaurants of contexts of consecutive lengths, as sorted arrays for each length."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], seed: int | tuple[int, ...] = 11, base: Restaurants | None = None, samples: int = SAMPLES) -> None:
        """``levels`` has, for each length, packed contexts with their next byte, and customers who came there directly.

        The shortest are of no bytes, or one byte longer than the longest of ``base``, their parents. ``sent`` gets the
        customers that the last seating sends to ``base``.
        """
        rng = np.random.default_rng(seed)
        masks = [(1 << 8 * (k + 1 + (len(base.grams) if base else 0))) - 1 for k in range(len(levels))]
        grams = [levels[-1][0]]
        for (gram, _), mask in zip(levels[-2::-1], masks[-2::-1]):
            grams.insert(0, np.union1d(gram, grams[0] & mask))
        direct = []
        for known, (gram, n) in zip(grams, levels):
            direct.append(np.zeros(len(known), np.int64))
            np.add.at(direct[-1], np.searchsorted(known, gram), n)
        up = [None, *[np.searchsorted(low, high & mask) for low, high, mask in zip(grams, grams[1:], masks)]]
        above = grams[0] & masks[0] >> 8
        outside = base.likelihood(above) if base else np.full(len(grams[0]), 1 / 256)
        contexts = [np.unique(x >> 8, return_inverse=True) for x in grams]
        self.base, self.masks, self.grams, self.contexts = base, masks, grams, [x for x, _ in contexts]
        self.chance = [np.zeros(len(x)) for x in grams]
        self.new = [np.zeros(len(x)) for x in self.contexts]
        chance, weight = [np.full(len(x), 1 / 256) for x in grams], [np.full(len(x), STRENGTH) for x in self.contexts]
        for sweep in range(BURN_IN + samples):
            tables, customers = [None] * len(grams), [x.copy() for x in direct]
            for k in reversed(range(len(grams))):
                parent = chance[k - 1][up[k]] if k else outside
                tables[k] = seat(customers[k], weight[k][contexts[k][1]] * parent, rng)
                if k:
                    np.add.at(customers[k - 1], up[k], tables[k])
            for k, (_, of) in enumerate(contexts):
                parent = chance[k - 1][up[k]] if k else outside
                total = np.bincount(of, customers[k], len(self.contexts[k])) + STRENGTH
                weight[k] = STRENGTH + DISCOUNT * np.bincount(of, tables[k], len(self.contexts[k]))
                chance[k] = (customers[k] - DISCOUNT * tables[k] + weight[k][of] * parent) / total[of]
                if sweep >= BURN_IN:
                    self.chance[k] += chance[k] / samples
                    self.new[k] += weight[k] / total / samples
        self.sent = _merge([(above, tables[0])])

    def likelihood(self, grams: np.ndarray) -> np.ndarray:
        """The probability of the last byte of each gram after those before it."""
        found, open_, total = np.zeros(len(grams)), np.arange(len(grams)), np.ones(len(grams))
        for k in reversed(range(len(self.grams))):
            wanted = grams[open_] & self.masks[k]
            at, hit = _lookup(self.grams[k], wanted)
            found[open_[hit]] = total[open_[hit]] * self.chance[k][at[hit]]
            open_ = open_[~hit]
            at, hit = _lookup(self.contexts[k], wanted[~hit] >> 8)
            total[open_[hit]] *= self.new[k][at[hit]]
        found[open_] = total[open_] * (self.base.likelihood(grams[open_]) if self.base else 1 / 256)
        return found

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The logarithm of ``likelihood``."""
        return np.log10(self.likelihood(grams))


def _below(grams: np.ndarray, n: np.ndarray, bucket: int, top: Restaurants, samples: int = SAMPLES) -> Restaurants:
    """The restaurants of a bucket, whose contexts are longer than ``TOP`` bytes."""
    return Restaurants([(grams[:0], n[:0])] * (DEPTH - TOP - 1) + [_merge([(grams, n)])], (11, bucket), top, samples)


def _lookup(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it does."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _restored(state: dict) -> Restaurants:
    model = Restaurants.__new__(Restaurants)
    vars(model).update(state)
    return model


def fit_top(counts: DataFrame) -> Restaurants:
    """Seat the restaurants of contexts of up to ``TOP`` bytes, given the packed counts of all buckets.

    Their customers come from the buckets: first one for each distinct gram, then one for each table that is taken there. There
    are no more of these restaurants than strings of ``TOP`` bytes.
    """
    spark, top = counts.sparkSession, None
    for _ in range(2):
        shared = spark.sparkContext.broadcast(top and vars(top))

        def send(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            above = _restored(shared.value) if shared.value else None
            for bucket, _, grams, n in _unpack(batches):
                if above:
                    sent = _below(grams, n, bucket, above, 0).sent
                else:
                    sent = np.unique(np.unique(grams & (1 << 8 * (TOP + 2)) - 1) & (1 << 8 * (TOP + 1)) - 1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in sent], ["gram", "n"])

        sent = counts.repartition(_partitions(spark), "bucket").mapInArrow(send, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        order = np.argsort(sent.column("gram").to_numpy())
        grams, n = (sent.column(x).to_numpy()[order] for x in ("gram", "n"))
        top = Restaurants([(grams[:0], n[:0])] * TOP + [(grams, n)])
    return top


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def gram_chances(dealt: DataFrame, buckets: int) -> DataFrame:
    """The log-probability of every distinct gram of each part, packed like the grams that ``_deal`` listed."""
    spark = dealt.sparkSession
    wanted, n = dealt.where(F.col("bucket") < buckets), _partitions(spark)
    folder = f"{checkpoint_dir(spark)}/byte-grams-{uuid.uuid4().hex}"
    wanted.repartition(n, "bucket").sortWithinPartitions("bucket").mapInArrow(_add_up, PACKED).write.parquet(folder, compression="none")
    counts = spark.read.parquet(folder)
    shared = spark.sparkContext.broadcast(vars(fit_top(counts)))

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, model = _restored(shared.value), None
        for bucket, part, grams, n in _unpack(batches):
            if part < 0:
                model = _below(grams, n, bucket, top)
            else:
                yield _pack(part, [(bucket, grams, model.log10(grams).astype(np.float32))])

    return counts.union(wanted).repartition(n, "bucket").sortWithinPartitions("bucket", "part").mapInArrow(answer, PACKED)


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """Score every text after learning from the rows for which ``trained`` holds.

    Takes ``docs(doc_id, text)`` and what else ``trained`` reads, and returns for each ``doc_id``: ``n_tokens`` (words and the
    end of the text), ``n_known`` (tokens that occur in training texts), ``train_tokens``, ``base_score`` (log10 under
    token frequencies with 0.1 added) and ``score`` (log10 under this model). A null text counts as empty; rows that repeat an
    id are added up, also those without one. With nothing to learn from, every byte is equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = docs.where(trained).select(F.col("text").cast("string"))
    folder = f"{checkpoint_dir(spark)}/word-counts-{uuid.uuid4().hex}"
    texts.mapInArrow(_count_words, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") > n_tokens / FREQUENT).toArrow()
    order = np.argsort(frequent.column("code").to_numpy())
    common = spark.sparkContext.broadcast([frequent.column(x).to_numpy()[order] for x in ("code", "n")])
    buckets, folder = 4 * _partitions(spark), f"{checkpoint_dir(spark)}/dealt-texts-{uuid.uuid4().hex}"
    marked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(trained, F.lit(False)).alias("trained"))
    marked.mapInArrow(_deal(buckets), PACKED).write.parquet(folder, compression="none")
    dealt = spark.read.schema(PACKED).parquet(folder)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = common.value
        current, held, grams, chances = None, [], None, None
        for batch in batches:
            for row in range(len(batch)):
                part, bucket, body, _ = (x[row] for x in batch.columns)
                if bucket.as_py() < buckets:
                    held = held if part == current else []
                    held += [x[2:] for x in _unpack([batch.slice(row, 1)], np.float32)]
                    current = part
                    continue
                if held:
                    grams, chances = (np.concatenate(x) for x in zip(*held))
                    order, held = np.argsort(grams), []
                    grams, chances = grams[order], chances[order]
                for texts in pa.ipc.open_stream(body.as_buffer()):
                    codes, at_row = token_codes(texts.column("text"))
                    at, hit = _lookup(known, codes)
                    base = np.log10((n[at[hit]] + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
                    found, of = byte_grams(texts.column("text"))
                    found, which = np.unique(found, return_inverse=True)
                    chance, size = chances[np.searchsorted(grams, found)].astype(float)[which], len(texts)
                    sums = [np.bincount(at_row, minlength=size), np.bincount(at_row[hit], minlength=size)]
                    sums += [np.bincount(x, y, size).astype(float) for x, y in ((at_row[hit], base), (of, chance))]
                    yield pa.RecordBatch.from_arrays([texts.column("doc_id"), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base", "score"])

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, _ = common.value
        for batch in text_slices(batches):
            codes, at_row = token_codes(batch.column("text"))
            hit = _lookup(known, codes)[1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at_row[~hit])), pa.array(codes[~hit])], ["doc_id", "code"])

    answered = dealt.where(F.col("bucket") == buckets).union(gram_chances(dealt, buckets))
    answered = answered.repartition(_partitions(spark), "part").sortWithinPartitions("part", "bucket")
    whole = answered.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base double, score double")
    others = rows.mapInArrow(rare, "doc_id long, code long").join(counts, "code", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    base = F.log10((F.col("n") + 0.1) / (F.lit(float(n_tokens)) + 0.1 * (n_words + 1)))
    others = others.select("doc_id", F.lit(0), (F.col("n") > 0).cast("long"), base, F.lit(0.0))
    total = whole.union(others).groupBy("doc_id").agg(*[F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base", "score")])
    return total.select("doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
