"""Tokenizer files behind one interface, with byte-level vocabularies on the fastest library that gives the same ids."""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from importlib.metadata import version

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# How a byte-level tokenizer file cuts texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same for a tokenizer file that ignores case and drops white space.
LOWER_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
LOWER_RULES = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 as itself, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}


def file_version(path: str) -> str:
    """A digest of everything that decides a tokenizer's output: the file and the versions of the libraries."""
    with open(path, "rb") as file:
        digest = hashlib.file_digest(file, "sha256")
    digest.update(",".join(version(x) for x in ("tiktoken", "tokenizers", "sentencepiece")).encode())
    return digest.hexdigest()


class ByteTokenizer:
    """A byte-level vocabulary read from a ``.json`` file; ``token_bytes`` has the bytes of each id."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {x["content"]: x["id"] for x in content["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, text)): k for text, k in content["model"]["vocab"].items() if text not in added}
        self.library = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
        by_id = {k: text for text, k in ranks.items()} | {k: text.encode() for text, k in added.items()}
        self.token_bytes = [by_id.get(k, b"") for k in range(max(by_id) + 1)]

    @staticmethod
    def fits(path: str) -> bool:
        """Whether the file holds a plain byte-level vocabulary, merged in the order of its ids."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, cut, vocab = content["model"], content["pre_tokenizer"] or {}, content["model"]["vocab"]
        plain = not any(model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        level = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        added = all(not any(x[y] for y in ("single_word", "lstrip", "rstrip", "normalized")) for x in content["added_tokens"])
        if not (plain and level and added) or content["normalizer"] or model["type"] != "BPE":
            return False
        merged = [vocab["".join(x) if isinstance(x, list) else x.replace(" ", "", 1)] for x in model["merges"]]
        return merged == sorted(merged)

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a text; strings of special tokens in it become those tokens unless ``special`` is false."""
        return self.library.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


class WordTokenizer:
    """A lower-case vocabulary with tokens of its own for word ends, read from a ``.json`` file.

    A space stands for the end of a word, which no word can hold. The tokens of one byte and a word end come before
    all merges in such a vocabulary, so that plain merging by rank joins them first, as the file's own rules do.
    """

    def __init__(self, content: dict) -> None:
        added, letters, ranks = {x["content"] for x in content["added_tokens"]}, byte_letters(), {}
        for text, k in content["model"]["vocab"].items():
            if text not in added:
                word = text.removesuffix("</w>")
                ranks[bytes(map(letters.__getitem__, word)) + b" " * (word != text)] = k
        self.library = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.find, self.line_end = regex.compile(LOWER_WORDS).findall, ranks[b"\n "]
        # Libraries differ in how they class newer characters of other scripts.
        self.unsure = re.compile("|".join(["[^\0-\u04ff]", *map(re.escape, added)])).search

    @classmethod
    def read(cls, path: str) -> WordTokenizer | None:
        """The tokenizer of a file, or nothing if the file has other rules."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, cut, vocab = content["model"], content["pre_tokenizer"] or {}, content["model"]["vocab"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != "</w>" or (content["normalizer"] or {}).get("normalizers") != LOWER_RULES:
            return None
        split, *level = cut.get("pretokenizers", [{}])
        words = split.get("pattern") == {"Regex": LOWER_WORDS} and split["invert"] and split["behavior"] == "Removed"
        plain = not any(model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges"))
        level_fits = [(x["type"], x["use_regex"], x["add_prefix_space"]) for x in level] == [("ByteLevel", False, False)]
        merged = [vocab["".join(x) if isinstance(x, list) else x.replace(" ", "", 1)] for x in model["merges"]]
        ends = [vocab.get(f"{x}</w>", len(vocab)) for x in byte_letters()]
        fits = words and plain and level_fits and merged == sorted(merged) and max(ends) < merged[0]
        return cls(content) if fits else None

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of each; none may be ``unsure``."""
        # Lower-casing by letter has one small sigma, whatever its place in a word.
        cut = [" ".join(self.find(unicodedata.normalize("NFC", x).replace("Σ", "σ").lower())) for x in texts]
        ids = self.library.encode_to_numpy(" \n ".join([*cut, ""]), disallowed_special=())
        ends = np.flatnonzero(ids == self.line_end)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


class PieceTokenizer:
    """A ``.model`` file of pieces; ``token_bytes`` has the bytes that each id stands for."""

    def __init__(self, path: str) -> None:
        self.library = SentencePieceProcessor(model_file=path)
        texts = [self.library.id_to_piece(k) for k in range(self.library.get_piece_size())]
        self.token_bytes = [
            bytes([int(x[3:5], 16)]) if self.library.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(texts)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


def counter(path: str):
    """A function from texts to their numbers of tokens, as the library for the file gives them.

    No begin, end or other token is added, nothing is cut or padded, and strings of special tokens count as the library's
    default has it.
    """
    if path.endswith(".model"):
        pieces = PieceTokenizer(path)
        return lambda texts: [len(x) for x in pieces.encode(texts)]
    if ByteTokenizer.fits(path):
        tokenizer = ByteTokenizer(path)
        return lambda texts: [len(tokenizer.ids(x)) for x in texts]
    # A task has its own core; the environment can still allow the library's threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    plain = Tokenizer.from_file(path)
    plain.no_truncation()
    plain.no_padding()
    return lambda texts: [len(x.ids) for x in plain.encode_batch_fast(texts, add_special_tokens=False)]
