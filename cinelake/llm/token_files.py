"""Token-id shards as wavelet matrices: compressed bit planes that answer access, counts and lookups.

A shard is one row, and one compressed payload, of a Parquet table: the ids of consecutive documents in ascending
``doc_id`` order. Spark commits the files, so a task that is lost or repeated leaves no half-written shard.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinelake.llm.arrays import text_slices
from cinelake.llm.bpe import SLICE_BYTES, TextEncoder

BLOCK_BITS = 4096
SHARD_TOKENS = 4_000_000


class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first; each plane is in the order that the ones above it sort."""

    def __init__(self, size: int, planes: list[np.ndarray]) -> None:
        self.size, self.planes = size, planes
        ones = [np.bitwise_count(np.pad(x, (0, -len(x) % (BLOCK_BITS // 8) + BLOCK_BITS // 8))) for x in planes]
        sums = [x.reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.int64) for x in ones]
        self.ranks = [np.concatenate([[0], np.cumsum(x)]) for x in sums]
        self.zeros = [size - int(x[-1]) for x in self.ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ids = [], ids.astype(np.uint16 if len(ids) == 0 or ids.max() < 1 << 16 else np.uint32)
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // BLOCK_BITS
        inside = self.planes[level][block * BLOCK_BITS // 8 : at // 8]
        rest = int(self.planes[level][at // 8]) & (1 << at % 8) - 1 if at % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(inside).sum()) + rest.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at // 8]) >> at % 8 & 1
            ones = self._ones(level, at)
            at, value = (self.zeros[level] + ones if one else at - ones), value << 1 | one
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            one = value >> len(self.planes) - 1 - level & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end``, or at all."""
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, nth: int) -> int:
        """The position of the occurrence number ``nth`` of an id, from 0, or -1."""
        start, stop = self._range(value, self.size)
        if not 0 <= nth < stop - start:
            return -1
        at = start + nth
        for level in reversed(range(len(self.planes))):
            one = value >> len(self.planes) - 1 - level & 1
            wanted = at - self.zeros[level] if one else at
            low, high = 0, self.size
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (middle + 1, high) if (ones if one else middle + 1 - ones) <= wanted else (low, middle)
            at = low
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, planes undone from the last to the first."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above, zeros = np.empty_like(values), self.size - np.count_nonzero(ones)
            above[~ones], above[ones] = values[:zeros], values[zeros:] | values.dtype.type(1 << bit)
            values = above
        return values


def pack(ids: np.ndarray, doc_ids: list[int | None], ends: np.ndarray) -> bytes:
    """A shard: the length of a JSON header, the header, then the compressed ends and planes."""
    matrix = WaveletMatrix.build(ids)
    parts = [pa.compress(x.tobytes(), codec="zstd", asbytes=True) for x in (ends.astype("<i8"), *matrix.planes)]
    header = json.dumps({"tokens": len(ids), "doc_ids": doc_ids, "parts": [len(x) for x in parts]}).encode()
    return len(header).to_bytes(8, "little") + header + b"".join(parts)


def unpack(shard: bytes) -> tuple[WaveletMatrix, list[int | None], np.ndarray]:
    """The matrix, document ids and ends of a packed shard."""
    start = 8 + int.from_bytes(shard[:8], "little")
    header = json.loads(shard[8:start])
    plane = (header["tokens"] + 7) // 8
    parts = []
    for k, size in enumerate(header["parts"]):
        raw = 8 * len(header["doc_ids"]) if k == 0 else plane
        parts.append(pa.decompress(shard[start : start + size], decompressed_size=raw, codec="zstd", asbytes=True) if raw else b"")
        start += size
    return WaveletMatrix(header["tokens"], [np.frombuffer(x, np.uint8) for x in parts[1:]]), header["doc_ids"], np.frombuffer(parts[0], "<i8")


def write_shards(docs: DataFrame, tokenizer_file: str, end_id: int, path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids, ``end_id`` after each document, to a new folder ``path``.

    Rows are written in ascending ``doc_id`` order, those without an id first and those that repeat one by
    text; a null text counts as empty. A shard is closed once it holds ``shard_tokens`` ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        part, place = TaskContext.get().partitionId(), 0

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(held)
            columns = [[part], [place], [len(ids)], [pack(ids, doc_ids, np.cumsum(sizes))]]
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["part", "place", "n_tokens", "shard"])

        for batch in text_slices(batches, limit=SLICE_BYTES):
            ids, offsets = encoder.encode(batch.column("text"))
            held.append(np.insert(ids, offsets[1:], end_id))
            doc_ids += batch.column("doc_id").to_pylist()
            sizes += (np.diff(offsets) + 1).tolist()
            if sum(map(len, held)) >= shard_tokens:
                yield shard()
                held, doc_ids, sizes, place = [], [], [], place + 1
        if held:
            yield shard()

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "part int, place int, n_tokens long, shard binary").write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the shards of a folder hold: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it, and the checksum is over its ids as little-endian
    unsigned 32-bit integers. Only one row for each shard is summed in order, never one for each document.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, place, shard in zip(batch.column("part").to_pylist(), batch.column("place").to_pylist(), batch.column("shard")):
                matrix, doc_ids, ends = unpack(shard.as_py())
                body = memoryview(matrix.ids().astype("<u4")).cast("B")
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(body[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                shard_at = [pa.array([x] * len(sums), pa.int32()) for x in (part, place)]
                columns = [*shard_at, pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "place", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    found = shards.select("part", "place", "shard").mapInArrow(read, "part int, place int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("part", "place", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return found.join(bases, ["part", "place"]).select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
