"""Repeated passages: bytes covered by a string of fixed length that an earlier document has too.

Every such string is assigned to one anchor in it, the shorter string with the least hash, so equal strings have equal
anchors wherever they stand. Neighbouring strings with one anchor form a run of some dozen bytes more. Runs are shuffled as
hashes only. One that is in an earlier document as a whole is settled. Where runs with an anchor differ, as at the edges of
copied passages, their bytes are fetched and the strings in them sorted as suffixes: polynomial prefix hashes
and binary search find the common extension of two suffixes, so a comparison in the mergesort takes few steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinelake.llm.arrays import SpanHasher, mix, text_slices, utf8
from cinelake.session import checkpoint_dir

LENGTH = 50
ANCHOR = 16
COUNT_BITS = 6
PLACE_BITS = 28


def anchored_runs(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """All strings of ``LENGTH`` bytes inside texts, as runs.

    Returns the row of each run, where its first string starts, how many it has, where their anchor starts, the hash of the
    anchor and that of all bytes of the run.
    """
    empty = (np.zeros(0, np.int64),) * 6
    width = LENGTH - ANCHOR + 1
    if len(data) < LENGTH:
        return empty
    sums = hasher.prefixes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = hasher.spans(sums, at, at + ANCHOR)
    least = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | at.astype(np.uint64)
    span = 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = rows[: len(place)] == rows[LENGTH - 1 :]
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new)
    if not len(starts):
        return empty
    counts = np.add.reduceat(inside.astype(np.int64), starts)
    codes = hasher.spans(sums, starts, starts + counts + LENGTH - 1)
    return rows[starts], starts, counts, place[starts], (grams[place[starts]] >> np.uint64(16)).astype(np.int64), codes.view(np.int64)


class SuffixSorter:
    """Sorts suffixes of a text by their first ``LENGTH`` bytes, within groups that are already together."""

    def __init__(self, data: np.ndarray, hasher: SpanHasher) -> None:
        self.data, self.hasher, self.sums = data, hasher, hasher.prefixes(data)

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The sign of each comparison; suffixes with equal hashes are compared byte by byte as well."""
        whole = self.hasher.spans(self.sums, a, a + LENGTH) == self.hasher.spans(self.sums, b, b + LENGTH)
        low, high = np.where(whole, LENGTH, 0), np.full(len(a), LENGTH)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hasher.spans(self.sums, a, a + middle) == self.hasher.spans(self.sums, b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        at = np.minimum(low, LENGTH - 1)
        sign = np.sign(self.data[a + at].astype(np.int64) - self.data[b + at])
        equal = np.flatnonzero(low == LENGTH)
        for k in range(0, len(equal), 100_000):
            part = equal[k : k + 100_000]
            left, right = (self.data[x[part][:, None] + np.arange(LENGTH)].astype(np.int64) for x in (a, b))
            other = left != right
            first = other.argmax(axis=1)
            sign[part] = np.sign(left - right)[np.arange(len(part)), first]
        return sign

    def sort(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The order that sorts each group, by merging neighbouring blocks of growing width."""
        order, size = np.arange(len(suffixes)), len(suffixes)
        starts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - np.uint64(1)))
        ends = np.append(starts[1:], size)
        first, last = np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)
        width = 1
        while (moving := np.flatnonzero(last - first > width)).size:
            inside = moving - first[moving]
            block = inside // width
            other = first[moving] + (block ^ 1) * width
            low = np.minimum(other, last[moving])
            start, high, mine = low.copy(), np.minimum(other + width, last[moving]), suffixes[order[moving]]
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                sign = self.compare(suffixes[order[middle]], mine[open_])
                before = (sign < 0) | (sign == 0) & (block[open_] % 2 == 1)
                low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
            target = first[moving] + block // 2 * 2 * width + inside % width + low - start
            merged = order.copy()
            merged[target] = order[moving]
            order, width = merged, width * 2
        return order


def _repeats(runs: list[bytes], anchors: np.ndarray, docs: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> np.ndarray:
    """For each string of each run, in order, whether an earlier document has it.

    ``offsets`` say where the anchor is in each run. Strings with the same anchor at the same distance, and the same first and
    last eight bytes, are sorted together.
    """
    data = np.frombuffer(b"".join(runs), np.uint8)
    sizes = np.array([len(x) for x in runs], np.int64)
    counts = sizes - LENGTH + 1
    of = np.repeat(np.arange(len(runs)), counts)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = (np.cumsum(sizes) - sizes)[of] + inside
    eight = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        eight = eight << np.uint64(8) | data[k : k + len(eight)]
    keys = mix((anchors[of] * 64 + offsets[of] - inside).view(np.uint64))
    keys = mix(mix(keys + eight[suffixes]) + eight[suffixes + LENGTH - 8])
    together = np.argsort(keys, kind="stable")
    sorter = SuffixSorter(data, hasher)
    order = together[sorter.sort(suffixes[together], keys[together])]
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    near = np.flatnonzero(~new)
    new[near] = sorter.compare(suffixes[order[near - 1]], suffixes[order[near]]) != 0
    earliest = np.minimum.reduceat(docs[of[order]], np.flatnonzero(new))
    found = np.zeros(len(order), bool)
    found[order] = docs[of[order]] > earliest[np.cumsum(new) - 1]
    return found


def _packed(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return starts << COUNT_BITS | counts


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Sorted batches cut anew so that rows with one key are in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller ``doc_id``.

    Takes ``docs(doc_id, text)``, other columns are ignored, and returns for each row ``doc_id, n_bytes, n_removed,
    n_spans`` (maximal removed runs) and ``kept``, the remaining bytes. Texts count as UTF-8, null as empty; strings are judged
    on the input and never cross documents. Rows without an id are left whole and are earlier than none; rows that
    repeat an id are not earlier than each other, and what is found in one of them holds only where the text agrees.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = f"{checkpoint_dir(spark)}/repeated-text-{uuid.uuid4().hex}"

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            rows, starts, counts, _, anchors, codes = anchored_runs(data, offsets, hasher)
            at = _packed(starts - offsets[rows], counts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *map(pa.array, (at, anchors, codes))], ["doc_id", "at", "anchor", "code"])

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            rows, starts, counts, places, anchors, _ = anchored_runs(data, offsets, hasher)
            at = _packed(starts - offsets[rows], counts)
            wanted = batch.column("wanted")
            each = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            pairs = np.unique(each << 40 | wanted.flatten().to_numpy(zero_copy_only=False))
            chosen = np.flatnonzero(np.isin(rows << 40 | at, pairs))
            body = data.tobytes()
            texts = [body[a : a + n + LENGTH - 1] for a, n in zip(starts[chosen].tolist(), counts[chosen].tolist())]
            columns = [batch.column("doc_id").take(pa.array(rows[chosen])), *[pa.array(x[chosen]) for x in (at, anchors, places - starts)]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], ["doc_id", "at", "anchor", "offset", "run"])

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in _whole_groups(batches, "anchor"):
            at, anchors, places, ids = (batch.column(x).to_numpy() for x in ("at", "anchor", "offset", "doc_id"))
            found = _repeats(batch.column("run").to_pylist(), anchors, ids, places, hasher)
            counts = at & (1 << COUNT_BITS) - 1
            of = np.repeat(np.arange(len(at)), counts)
            starts = (at >> COUNT_BITS)[of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            begins = found.copy()
            begins[1:] &= ~found[:-1] | (of[1:] != of[:-1])
            begins = np.flatnonzero(begins)
            sizes = np.add.reduceat(found.astype(np.int64), begins) if len(begins) else begins
            yield pa.RecordBatch.from_arrays([pa.array(ids[of[begins]]), pa.array(_packed(starts[begins], sizes))], ["doc_id", "at"])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            covers = batch.column("covers")
            sizes = np.diff(covers.offsets.to_numpy())
            at = covers.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.repeat(offsets[1:], sizes)
            starts = np.minimum(np.repeat(offsets[:-1], sizes) + (at >> COUNT_BITS), ends)
            ends = np.minimum(starts + (at & (1 << COUNT_BITS) - 1) + LENGTH - 1, ends)
            depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, begins))
            left = np.diff(offsets) - removed
            kept = pa.BinaryArray.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(left)]).astype(np.int32).tobytes()), pa.py_buffer(data[~gone].tobytes())]
            )
            columns = [batch.column("doc_id"), *[pa.array(x.astype(np.int64)) for x in (np.diff(offsets), removed, spans)], kept]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = docs.where("doc_id is not null").mapInArrow(runs, "doc_id long, at long, anchor long, code long")
    anchor, whole = Window.partitionBy("anchor"), Window.partitionBy("anchor", "code")
    found = found.withColumn("first", F.min("doc_id").over(whole))
    found = found.withColumns({"low": F.min("doc_id").over(anchor), "high": F.max("doc_id").over(anchor)})
    found = found.withColumn("differ", F.min("code").over(anchor) != F.max("code").over(anchor))
    settled = F.col("doc_id") > F.col("first")
    found.where((F.col("low") < F.col("high")) & (settled | F.col("differ"))).select("doc_id", "at", settled.alias("settled")).write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")

    wanted = found.where("not settled").groupBy("doc_id").agg(F.collect_list("at").alias("wanted"))
    fetched = docs.join(wanted, "doc_id").mapInArrow(fetch, "doc_id long, at long, anchor long, offset long, run binary")
    fetched = fetched.repartition("anchor").sortWithinPartitions("anchor")
    more = fetched.mapInArrow(settle, "doc_id long, at long")
    covers = found.where("settled").select("doc_id", "at").union(more).groupBy("doc_id").agg(F.collect_list("at").alias("covers"))
    given = docs.join(covers, "doc_id", "left").select("doc_id", "text", F.coalesce("covers", F.array().cast("array<long>")).alias("covers"))
    return given.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
