"""Aligning the tokens of two tokenizers on the same text, by the byte offsets at which tokens of both end.

An interval of tokens is cut at a shared end near its middle, found by bisection, and both halves are cut in the same way;
an interval without such an end is one group. All intervals of a batch of texts are halved at the same time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import ragged_take, text_slices, utf8
from cinelake.llm.tokenizer_files import ByteTokenizer, PieceTokenizer
from cinelake.session import checkpoint_dir

BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 18


def shared_ends(first: np.ndarray, second: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Marks the values of ``first`` that ``second`` has too; both ascend.

    ``starts`` and ``stops`` are the intervals of ``first`` to cut, each of whose last value is known to be shared.
    """
    shared = np.zeros(len(first), bool)
    shared[stops - 1] = True
    low, high, reach = starts, stops - 1, np.zeros(len(starts), np.int64)
    while len(low := low[keep := low < high]):
        high, reach = high[keep], reach[keep]
        middle = (low + high) // 2
        begin, end = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
        sizes = end - begin
        ends = np.cumsum(sizes)
        tried = np.repeat(begin - ends + sizes, sizes) + np.arange(ends[-1])
        values, away = first[tried], tried - np.repeat(middle, sizes)
        rank = np.where(second[np.searchsorted(second, values)] == values, 2 * np.abs(away) + (away > 0), 2 * len(first))
        best = np.minimum.reduceat(rank, ends - sizes)
        found = best < 2 * len(first)
        cut = (middle + np.where(best % 2, best // 2, -(best // 2)))[found]
        shared[cut] = True
        wider = ~found & ((begin > low) | (end < high))
        low, high, reach = (
            np.concatenate([low[found], cut + 1, low[wider]]), np.concatenate([cut, high[found], high[wider]]),
            np.concatenate([np.zeros(2 * len(cut), np.int64), 2 * reach[wider] + 1]),
        )
    return shared


class Vocabulary:
    """The bytes and the decimal digits of every id, to write out many ids at once."""

    def __init__(self, token_bytes: list[bytes]) -> None:
        self.sizes = np.array([len(x) for x in token_bytes], np.int64)
        self.starts, self.flat = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(token_bytes), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return ragged_take(self.flat, self.starts[ids], self.sizes[ids])


def _digit_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of the numbers below ``size``, each in a row with room for a mark after them, and their lengths."""
    width = len(str(size))
    digits = np.frombuffer(b"".join(str(k).encode().ljust(width + 1) for k in range(size)), np.uint8)
    return digits.reshape(size, width + 1), np.array([len(str(k)) for k in range(size)], np.int64)


class Aligner:
    """Encodes texts with both tokenizers and cuts their tokens into groups."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a, self.b = ByteTokenizer(byte_file), PieceTokenizer(piece_file)
        self.words_a, self.words_b = Vocabulary(self.a.token_bytes), Vocabulary(self.b.token_bytes)
        self.digits, self.widths = _digit_table(max(len(self.a.token_bytes), len(self.b.token_bytes)))

    def _same_bytes(self, ids: np.ndarray, ends: np.ndarray, words: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the ids of each text spell exactly its bytes."""
        sums = np.concatenate([[0], np.cumsum(words.sizes[ids])])
        sizes = np.diff(sums[ends])
        same = sizes == np.diff(offsets)
        spelled, given = words.spell(ids), data
        if not same.all():
            spelled, given = ragged_take(spelled, sums[ends[:-1]][same], sizes[same]), ragged_take(data, offsets[:-1][same], sizes[same])
        wrong = np.searchsorted(np.cumsum(sizes[same]), np.flatnonzero(spelled != given), side="right")
        same[np.flatnonzero(same)[wrong]] = False
        return same

    def _listed(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of all groups, ``a1,a2|b1;a3|b2``, and where that of each document ends; ``stops`` counts groups by document."""
        ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        at_a = np.arange(len(a)) + np.concatenate([[0], ends_b])[group_a]
        at_b = np.arange(len(b)) + ends_a[group_b]
        ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
        ids[at_a], ids[at_b] = a, b
        marks[at_a], marks[at_b] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
        sizes, finals = self.widths[ids] + 1, at_b[ends_b[stops - 1] - 1]
        rows = self.digits[ids]
        rows[np.arange(len(ids)), sizes - 1] = marks
        sizes[finals] -= 1
        return rows[np.arange(rows.shape[1]) < sizes[:, None]], np.cumsum(sizes)[finals]

    def align(self, column: pa.Array) -> dict[str, list | np.ndarray]:
        """For each text its numbers of tokens and groups, the text of its groups, and its links as pairs of ids."""
        data, offsets = utf8(column)
        full = np.flatnonzero(np.diff(offsets))
        count = len(column)
        out = {"n_a": np.zeros(count, np.int64), "n_b": np.zeros(count, np.int64), "n_groups": np.zeros(count, np.int64),
               "groups": [""] * count, "links": [b""] * count}
        if not len(full):
            return out
        texts = column.take(pa.array(full)).to_pylist()
        data = np.insert(data, offsets[full], 32)
        offsets = offsets[np.append(full, len(offsets) - 1)] + np.arange(len(full) + 1)
        coded_a, coded_b = [self.a.ids(" " + x, special=False) for x in texts], self.b.encode(texts)
        ends_a, ends_b = (np.concatenate([[0], np.cumsum([len(x) for x in y])]) for y in (coded_a, coded_b))
        a, b = np.concatenate(coded_a).astype(np.int64), np.fromiter((k for x in coded_b for k in x), np.int64, ends_b[-1])
        whole = self._same_bytes(a, ends_a, self.words_a, data, offsets) & self._same_bytes(b, ends_b, self.words_b, data, offsets)
        if not whole.any():
            return out
        sizes_a, sizes_b = np.diff(ends_a)[whole], np.diff(ends_b)[whole]
        a, b = ragged_take(a, ends_a[:-1][whole], sizes_a), ragged_take(b, ends_b[:-1][whole], sizes_b)
        places_a, places_b = np.cumsum(self.words_a.sizes[a]), np.cumsum(self.words_b.sizes[b])
        stops_a = np.cumsum(sizes_a)
        last_a = shared_ends(places_a, places_b, stops_a - sizes_a, stops_a)
        last_b = np.zeros(len(b), bool)
        last_b[np.searchsorted(places_b, places_a[last_a])] = True
        stops = np.cumsum(last_a)[stops_a - 1]
        listed, ends = self._listed(a, b, last_a, last_b, stops)
        listed, links = listed.tobytes(), (a[last_a] << 32 | b[last_b]).astype("<i8")
        n_groups = np.diff(stops, prepend=0)
        for name, values in (("n_a", sizes_a), ("n_b", sizes_b), ("n_groups", n_groups)):
            out[name][full[whole]] = values
        for row, start, end, link, stop in zip(full[whole].tolist(), [0, *ends[:-1].tolist()], ends.tolist(), (stops - n_groups).tolist(), stops.tolist()):
            out["groups"][row], out["links"][row] = listed[start:end].decode(), links[link:stop].tobytes()
        return out


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of every whole text of ``docs(doc_id, text)`` under two tokenizers.

    A space and the text are encoded by the byte-level vocabulary ``byte_file`` (A), and the text by the pieces of
    ``piece_file`` (B), which add that space themselves. No special token is added, and their strings are plain text.
    Returns for each row ``doc_id, n_a, n_b, n_groups``, ``groups`` with the ids of each group in order
    (``a1,a2|b1;a3|b2,b3``) and ``links``: for each end that both tokenizers share, the A id that ends there in the upper and
    the B id in the lower half of a little-endian 64-bit integer. Every token has bytes, so there is one link for each group.
    Texts that are null, empty or not spelled exactly by either tokenizer have no tokens. ``block`` numbers runs of rows
    with up to 8 MB of text, or one longer text. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held = Aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32, 0
        for batch in text_slices(batches, limit=SLICE_BYTES):
            size = batch.column("text").nbytes
            if held and held + size > BLOCK_BYTES:
                block, held = block + 1, 0
            held += size
            found = aligner.align(batch.column("text"))
            columns = [batch.column("doc_id"), *map(pa.array, found.values()), pa.array([block] * len(batch), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *found, "block"])

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return docs.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary, block long")


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the rows of each block in a batch link each pair of ids."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for block in np.unique(blocks):
            links = _links(batch.column("links").filter(pa.array(blocks == block)))[0]
            pairs, counts = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([block] * len(pairs), pa.int64()), pa.array(pairs), pa.array(counts)], ["block", "pair", "n"])


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of packed rows, one row after another, and how many each row has."""
    rows = [np.frombuffer(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True), "<i8") for x in column.to_pylist()]
    return np.concatenate(rows) if rows else np.empty(0, np.int64), np.array([len(x) for x in rows], np.int64)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their links compressed, to be written and shuffled."""
    for batch in batches:
        packed = [len(x).to_bytes(8, "little") + pa.compress(x, "zstd", asbytes=True) for x in batch.column("links").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("links"), "links", pa.array(packed, pa.binary()))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Aligned rows with ``n_links, n_best, count_sum`` in place of ``links`` and ``block``.

    The count of a pair of ids is how many links of all rows hold it; ``count_sum`` adds it up over a row's links, and
    ``n_best`` counts those for which no other pair with the same B id has a higher one.

    Pairs are counted by block first. So a pair that every text has reaches the shuffle once for each block, and each
    block gets back the counts of its own pairs, never those of the whole table.
    """
    spark = aligned.sparkSession
    checkpoint_dir(spark)
    rows = aligned.mapInArrow(_pack, aligned.schema).checkpoint()
    pairs = rows.select("block", "links").mapInArrow(_pair_counts, "block long, pair long, n long").checkpoint()
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    needed = pairs.select("block", "pair").join(counts, "pair")
    kept = [x for x in aligned.columns if x not in ("links", "block")]

    def add(texts: pa.Table, known: pa.Table) -> pa.Table:
        links, sizes = _links(texts.column("links"))
        pair, n, best = (known.column(x).to_numpy() for x in ("pair", "n", "best"))
        order = np.argsort(pair)
        at = order[np.searchsorted(pair, links, sorter=order)] if len(links) else np.empty(0, np.int64)
        ends = np.cumsum(sizes)
        sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, n)]
        found = [sizes, *(x[ends] - x[ends - sizes] for x in sums)]
        return pa.Table.from_arrays([*(texts.column(x) for x in kept), *map(pa.array, found)], [*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in aligned.schema if x.name in kept), "n_links long, n_best long, count_sum long"])
    return rows.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(add, schema)
