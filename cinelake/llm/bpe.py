"""Byte-pair encoding and decoding of whole texts with a tokenizer file, identical to encoding each text at once.

A text is cut where white space begins and between a letter and a mark after it, which no token spans, and every
distinct word is encoded once. Words count as equal if they differ only in what the tokenizer ignores.
Words too long for that, such as text in a script without spaces, are encoded by tree concatenation: pieces
are encoded side by side, then neighbours are joined by encoding a window around the joint again, widened
until it agrees with the tokens on both sides. A sequence of tokens is the encoding of its text exactly if every
two neighbours are, so agreement on one token at either side of the window makes the whole right.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinelake.llm.arrays import ragged_take, same_spans, span_hashes, text_slices, utf8
from cinelake.llm.tokenizer_files import WordTokenizer

LONG_WORD = 4096
WINDOW_TOKENS = 8
KNOWN_WORDS = 1_000_000
WORDS_AT_ONCE = 5_000
SLICE_BYTES = 1 << 20


class TreeEncoder:
    """Encodes one long piece without word boundaries; ``pieces`` are ``(ids, starts)`` arrays."""

    def __init__(self, tokenizer: Tokenizer, leaf: int = LONG_WORD // 4) -> None:
        self.bare, self.leaf = Tokenizer(tokenizer.model), leaf

    def _encode(self, texts: list[str], at: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        found = self.bare.encode_batch(texts, add_special_tokens=False)
        return [(np.array(x.ids, np.uint32), np.array([a for a, _ in x.offsets], np.int64) + s) for x, s in zip(found, at)]

    def _join(self, text: str, left: tuple, right: tuple, end: int) -> tuple[np.ndarray, np.ndarray]:
        width = WINDOW_TOKENS
        while True:
            i, j = max(0, len(left[0]) - width), min(len(right[0]), width)
            start, stop = int(left[1][i]), int(right[1][j]) if j < len(right[0]) else end
            ids, starts = self._encode([text[start:stop]], [start])[0]
            before = i == 0 or (ids[0] == left[0][i] and len(ids) > 1 and starts[1] == left[1][i + 1])
            if j == len(right[0]):
                cut, rest = len(ids), j
            else:
                _, ours, theirs = np.intersect1d(starts[:-1], right[1][:j], return_indices=True)
                same = (ids[ours] == right[0][theirs]) & (starts[ours + 1] == right[1][theirs + 1])
                cut, rest = (int(ours[same][-1]), int(theirs[same][-1])) if same.any() else (-1, 0)
            if before and cut >= 0:
                return tuple(np.concatenate([a[:i], b[:cut], c[rest:]]) for a, b, c in zip(left, (ids, starts), right))
            width *= 2

    def encode(self, text: str) -> np.ndarray:
        cuts = list(range(0, len(text), self.leaf))
        parts = self._encode([text[x : x + self.leaf] for x in cuts], cuts)
        while len(parts) > 1:
            ends = [*cuts[2::2], len(text)]
            joined = [self._join(text, a, b, end) for a, b, end in zip(parts[::2], parts[1::2], ends)]
            parts, cuts = joined + parts[len(joined) * 2 :], cuts[::2]
        return parts[0][0]


class TextEncoder:
    """Encodes columns of whole texts; keeps up to ``KNOWN_WORDS`` distinct words with their ids."""

    def __init__(self, tokenizer_file: str) -> None:
        # A task has its own core; the environment can still allow the library's threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tree, self.by_word = TreeEncoder(self.tokenizer), WordTokenizer.read(tokenizer_file)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {x.content: k for k, x in added.items()}
        self.tree_fits = not any(x.normalized or x.lstrip or x.rstrip or x.single_word for x in added.values())
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self._find_rules()
        self._forget()

    def _find_rules(self) -> None:
        """Which marks end a word after a letter, and whether the tokenizer ignores case and leading white space."""

        def parts(text: str) -> list[str]:
            return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

        self.letters, self.marks = np.zeros(256, bool), np.zeros(256, bool)
        self.letters[list(string.ascii_letters.encode())] = True
        self.marks[[ord(x) for x in string.punctuation if parts(f"a{x}b")[0] == "a"]] = True
        self.ignores_space = parts(" a") == parts("a")
        self.ignores_case = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("A") == "a"

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.flat, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.words, self.word_sizes = np.empty(0, np.uint8), np.empty(0, np.int64)

    def _long_word(self, word: str) -> np.ndarray:
        if not self.tree_fits:
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
        parts = []
        for k, part in enumerate(self.special.split(word) if self.special else [word]):
            if k % 2:
                parts.append([self.added[part]])
                continue
            if self.tokenizer.normalizer:
                part = self.tokenizer.normalizer.normalize_str(part)
            parts += [self.tree.encode(x) for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part) if x]
        return np.concatenate([np.array(x, np.uint32) for x in parts]) if parts else np.empty(0, np.uint32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after another, and the number of each."""
        ids: list = [None] * len(texts)
        short = [k for k, x in enumerate(texts) if len(x) <= LONG_WORD]
        for start in range(0, len(short), WORDS_AT_ONCE):
            part = short[start : start + WORDS_AT_ONCE]
            for k, found in zip(part, self.tokenizer.encode_batch_fast([texts[k] for k in part], add_special_tokens=False)):
                ids[k] = found.ids
        ids = [self._long_word(text) if x is None else x for x, text in zip(ids, texts)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes

    def _learn(self, words: list[bytes], codes: list[int]) -> None:
        texts = [x.decode("utf-8") for x in words]
        if self.by_word:
            sure = [len(x) <= LONG_WORD and not self.by_word.unsure(x) for x in texts]
            found = [self.by_word.encode(list(compress(texts, sure))), self._ids([x for x, y in zip(texts, sure) if not y])]
            ids, sizes = map(np.concatenate, zip(*found))
            at = np.argsort(np.argsort(~np.array(sure), kind="stable"))  # back to the order of the words
            ids, sizes = ragged_take(ids, (np.cumsum(sizes) - sizes)[at], sizes[at]), sizes[at]
        else:
            ids, sizes = self._ids(texts)
        self.place.update(zip(codes, range(len(self.sizes), len(self.sizes) + len(words))))
        self.sizes, self.flat = np.concatenate([self.sizes, sizes]), np.concatenate([self.flat, ids])
        self.words = np.concatenate([self.words, np.frombuffer(b"".join(words), np.uint8)])
        self.word_sizes = np.concatenate([self.word_sizes, np.fromiter(map(len, words), np.int64, len(words))])

    @staticmethod
    def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Marks the bytes where ASCII white space begins after anything but other white space, and where texts begin."""
        space = (data == 32) | ((data >= 9) & (data <= 13))
        found = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        a, b, c = (np.where(found >= k, data[found - k], 0) for k in (3, 2, 1))
        wide = (a == 0xE2) & ((b == 0x80) | (b == 0x81)) | (c == 0x80) & ((a == 0xE3) & (b == 0x80) | (a == 0xE1) & (b == 0x9A))
        other = wide | (b == 0xC2) & ((c == 0x85) | (c == 0xA0)) | (c >= 0x1C) & (c <= 0x1F)
        begins = np.zeros(len(data), bool)
        begins[found[~other]] = begins[offsets[:-1][np.diff(offsets) > 0]] = True
        return begins

    def _without_ignored(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes and word starts without differences in case and leading white space that the tokenizer ignores."""
        if self.ignores_space:
            solid = np.append(np.flatnonzero((data != 32) & ((data < 9) | (data > 13))), len(data))
            starts = np.minimum(solid[np.searchsorted(solid, starts)], np.append(starts[1:], len(data)))
        if self.ignores_case:
            # A letter before other than ASCII may take an accent from it, which some letters do in one case only.
            capital = (data >= 65) & (data <= 90) & np.append(data[1:] < 128, True)
            data = data + 32 * capital.astype(np.uint8)
        return data, starts

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the offset of each text in them (one more than rows)."""
        data, offsets = utf8(column)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        begins = self._word_starts(data, offsets)
        lowered = data.tobytes().lower()
        if any(x.lower().encode() in lowered for x in self.added):  # those are found before words are cut
            cuts = starts = np.flatnonzero(begins)
        else:
            begins[1:] |= self.letters[data[:-1]] & self.marks[data[1:]]
            cuts = np.flatnonzero(begins)
            data, starts = self._without_ignored(data, cuts)
        ends = np.append(cuts[1:], len(data))
        codes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        codes = codes.tolist()
        if len(self.place) > KNOWN_WORDS:
            self._forget()
        new = [k for k, code in enumerate(codes) if code not in self.place]
        if new:
            body = data.tobytes()
            at = first[new]
            self._learn([body[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], [codes[k] for k in new])
        rows = np.fromiter(map(self.place.__getitem__, codes), np.int64, len(codes))[which]
        known, long = self.word_sizes[rows], ends - starts
        same = known == long
        same[same] = same_spans(data, starts[same], self.words, (np.cumsum(self.word_sizes) - self.word_sizes)[rows[same]], long[same])
        if not same.all():
            # Other words share the hash of a known one; they are learned under a number of their own.
            body, others = data.tobytes(), {}
            for k in np.flatnonzero(~same).tolist():
                others.setdefault(body[starts[k] : ends[k]], []).append(k)
            for number, places in enumerate(others.values(), len(self.sizes)):
                rows[places] = number
            self._learn(list(others), [-1 - k for k in range(len(self.sizes), len(self.sizes) + len(others))])
        sizes = self.sizes[rows]
        ids = ragged_take(self.flat, (np.cumsum(self.sizes) - self.sizes)[rows], sizes)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(cuts, offsets)]


class ByteDecoder:
    """Decodes ids of a byte-level tokenizer; the text of each id is a run of bytes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [x for x in range(256) if x not in printable]
        byte_of = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}
        words = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size(with_added_tokens=True))]
        texts = [bytes(map(byte_of.__getitem__, x)) if set(x) <= byte_of.keys() else x.encode() for x in words]
        self.sizes = np.array([len(x) for x in texts], np.int64)
        self.starts, self.flat = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """One text for each run of ids; bytes that are no UTF-8 become replacement characters."""
        sizes = self.sizes[ids]
        data = ragged_take(self.flat, self.starts[ids], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets].astype(np.int32)
        raw = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())


def id_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    ends = (offsets * 4).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Takes ``docs(doc_id, text)``, other columns are ignored, and returns for each row ``doc_id, n_tokens,
    token_ids`` (little-endian unsigned 32-bit integers) and ``decoded``. A null text counts as empty and gives
    no ids. The tokenizer must be a byte-level one; strings of its special tokens in a text become those
    tokens, and none are added.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        decoder = ByteDecoder(encoder.tokenizer)
        for batch in text_slices(batches, limit=SLICE_BYTES):
            ids, offsets = encoder.encode(batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), id_bytes(ids, offsets), decoder.decode(ids, offsets)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "token_ids", "decoded"])

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, decoded string")
