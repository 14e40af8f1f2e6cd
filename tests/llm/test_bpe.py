import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinelake.llm import arrays, bpe, token_files

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Texts made up for the test, with odd white space, special-token strings, accents and very long words."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t ", " ", " ", "　", "\x1c", "\x85", "a", "The", "don't", "'ll", "é", "é", "ß", "Σ", "漢字",
             "<|endoftext|>", "<|endof", "text|>", "123", "...", "!?", "“", "🙂", "</w>", "İ"]
    texts: list[str | None] = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", " ", "a" * 20_000, "ab" * 9_000 + "<|endoftext|>" + "ba" * 9_000]
    texts += ["".join(rng.choices("thequickzx", k=15_000)), "漢字仮名" * 4_000, "".join(rng.choices("aA1!.é", k=30_000))]
    return texts


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_encoding_each_text_at_once(name):
    texts = made_up_texts()
    encoder = bpe.TextEncoder(tokenizer_file(name))
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    plain = Tokenizer.from_file(tokenizer_file(name))
    for k, text in enumerate(texts):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]


def test_decoding_returns_the_texts():
    texts = made_up_texts()
    encoder = bpe.TextEncoder(tokenizer_file(FILES[0]))
    decoded = bpe.ByteDecoder(encoder.tokenizer).decode(*encoder.encode(pa.array(texts, pa.string())))
    assert decoded.to_pylist() == [x or "" for x in texts]


def test_wavelet_matrix_answers_like_the_plain_sequence():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 49_000, 20_000), rng.integers(0, 3, 9_000), np.array([7]), np.array([], int)):
        matrix, doc_ids, ends = token_files.unpack(token_files.pack(ids.astype(np.uint32), [4, None], np.array([0, len(ids)])))
        assert doc_ids == [4, None] and ends.tolist() == [0, len(ids)]
        assert matrix.ids().tolist() == ids.tolist()
        for at in rng.integers(0, max(1, len(ids)), 20)[: len(ids)]:
            value = int(ids[at])
            assert matrix.access(int(at)) == value
            assert matrix.count(value, int(at)) == (ids[:at] == value).sum()
            assert matrix.find(value, int((ids[:at] == value).sum())) == at
        assert matrix.count(50_000) == 0 and matrix.find(50_000, 0) == -1


def test_shards_hold_all_documents_in_order(spark, scratch_dir):
    rows = [(5, "a b"), (None, "x"), (3, None), (3, ""), (9, "long " * 500), (7, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as n_tokens")
    token_files.write_shards(docs, tokenizer_file(FILES[1]), 2, f"{scratch_dir}/shards", shard_tokens=4)
    found = token_files.read_documents(spark, f"{scratch_dir}/shards").orderBy("start").collect()
    assert [x.doc_id for x in found] == [None, 3, 3, 5, 7, 9]
    assert [x.start for x in found] == np.cumsum([0, *[x.n_tokens for x in found[:-1]]]).tolist()
    token_files.write_shards(docs.limit(0), tokenizer_file(FILES[1]), 2, f"{scratch_dir}/empty")
    assert token_files.read_documents(spark, f"{scratch_dir}/empty").count() == 0


def swapped_words(letters: int) -> tuple[str, str]:
    """Two words made up to collide under a polynomial hash modulo a power of two."""
    word = "a"
    while len(word) < letters:
        word += word.translate({97: 98, 98: 97})
    return word, word.translate({97: 98, 98: 97})


def test_words_made_to_share_a_hash_keep_their_own_ids(monkeypatch):
    plain = Tokenizer.from_file(tokenizer_file(FILES[0]))
    texts = [*swapped_words(1024), *swapped_words(64), "one two three", " two one", "xyz " * 50]
    hashes = arrays.span_hashes(*spans_of(texts))
    assert len(set(hashes[:4].tolist())) == 4
    for collide in (False, True):
        if collide:
            monkeypatch.setattr(bpe, "span_hashes", lambda data, starts, ends: (ends - starts).astype(np.uint64) % 3)
        encoder = bpe.TextEncoder(tokenizer_file(FILES[0]))
        for part in (texts, texts[::-1], made_up_texts()[:200]):
            ids, offsets = encoder.encode(pa.array(part, pa.string()))
            assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [plain.encode(x or "", add_special_tokens=False).ids for x in part]


def spans_of(texts: list[str]):
    data, offsets = arrays.utf8(pa.array(texts))
    return (data, *arrays.word_spans(data, offsets)[:2])
