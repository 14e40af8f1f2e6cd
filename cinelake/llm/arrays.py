"""Arrow text columns as NumPy arrays: whole texts as bytes, word spans and span hashes.

Tasks that hash every word or character of a corpus work on these arrays, so no Python string is made
per word. All functions take whole texts; ``text_slices`` only bounds how many rows are worked on at once.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
LONG_SPAN = 128  # longer spans are hashed and compared one by one


def release_memory() -> None:
    """Give freed memory back to the system, as the processes of other tasks share the executor's.

    Spark keeps Python workers for later tasks; without this they also keep the most that any task of theirs took.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces with at most ``limit`` bytes of text each, or one row if that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        release_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row in them (one more than rows); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a run of bytes other than space and control characters 9 to 13."""
    if not len(data):
        return (np.empty(0, np.int64),) * 3
    solid = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = solid & cut[:-1], solid & cut[1:]
    first[1:] |= solid[1:] & ~solid[:-1]
    last[:-1] |= solid[:-1] & ~solid[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _eight_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of every span of up to ``LONG_SPAN`` bytes, eight at a time: the spans that have some left, and those bytes."""
    whole = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    kept = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    rows = np.flatnonzero(sizes <= LONG_SPAN)
    for done in range(0, LONG_SPAN, 8):
        rows = rows[sizes[rows] > done]
        if not len(rows):
            break
        yield rows, whole[starts[rows] + done] & kept[np.minimum(sizes[rows] - done, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, equal for equal bytes wherever they stand; each step mixes in eight bytes."""
    sizes = ends - starts
    codes = mix(sizes.astype(np.uint64) * np.uint64(HASH_BASE))
    for rows, part in _eight_bytes(data, starts, sizes):
        codes[rows] = mix((codes[rows] ^ part) + np.uint64(HASH_BASE))
    for k in np.flatnonzero(sizes > LONG_SPAN).tolist():
        codes[k] = int.from_bytes(blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest(), "little")
    return codes


def same_spans(data: np.ndarray, starts: np.ndarray, other: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each span of ``data`` has the same bytes as that of ``other``, given spans of equal sizes."""
    same = np.ones(len(sizes), bool)
    for (rows, here), (_, there) in zip(_eight_bytes(data, starts, sizes), _eight_bytes(other, at, sizes)):
        same[rows] &= here == there
    for k in np.flatnonzero(sizes > LONG_SPAN).tolist():
        same[k] = np.array_equal(data[starts[k] : starts[k] + sizes[k]], other[at[k] : at[k] + sizes[k]])
    return same


class SpanHasher:
    """Polynomial prefix hashes of a byte array, from which the hash of any span takes constant time.

    Different spans can be made to share such a hash, so equal hashes need a check of the bytes.
    """

    def __init__(self) -> None:
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(HASH_BASE)) | np.uint64(1)
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            for name, base in (("powers", HASH_BASE), ("inverse", pow(HASH_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], dtype=np.uint64, out=sums[1:])
        return sums

    def spans(self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span, equal for equal bytes wherever they stand."""
        self._grow(len(prefixes))
        return mix((prefixes[ends] - prefixes[starts]) * self.inverse[starts])


def ragged_take(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + size]`` one after another."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
