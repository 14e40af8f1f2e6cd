"""Token counts against the tokenizer libraries, and the cache that keeps them."""

import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinelake.llm import queries, token_counts, tokenizer_files
from test_bpe import made_up_texts, tokenizer_file


def plain_counts(name, texts):
    if name.endswith(".model"):
        return [len(x) for x in SentencePieceProcessor(model_file=tokenizer_file(name)).encode(texts)]
    plain = Tokenizer.from_file(tokenizer_file(name))
    return [len(plain.encode(x, add_special_tokens=False).ids) for x in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_the_library(name):
    texts = [x or "" for x in made_up_texts()]
    assert tokenizer_files.counter(tokenizer_file(name))(texts) == plain_counts(name, texts)


def test_byte_level_ids_equal_those_of_the_library():
    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(3)
    assert tokenizer_files.ByteTokenizer.fits(path) and not tokenizer_files.ByteTokenizer.fits(tokenizer_file("word_bpe_49k.json"))
    fast, plain = tokenizer_files.ByteTokenizer(path), Tokenizer.from_file(path)
    texts = [x or "" for x in made_up_texts()] + [c * n for c in " -=.a0\né漢" for n in range(1, 120)]
    texts += [b"".join(rng.choices(fast.token_bytes, k=5)).decode("utf-8", "ignore") for _ in range(5000)]
    texts += [f"a{chr(c)}b {chr(c)} 1{chr(c)}.{chr(c)}  {chr(c)}" for c in range(0, 0x30000) if not 0xD800 <= c < 0xE000 and c % 5 == 0]
    found = plain.encode_batch(texts, add_special_tokens=False)
    assert [x for x, y in zip(texts, found) if fast.ids(x).tolist() != y.ids] == []


def test_word_ids_equal_those_of_the_library():
    path, rng = tokenizer_file("word_bpe_49k.json"), random.Random(4)
    assert tokenizer_files.WordTokenizer.read(tokenizer_file("byte_bpe_50k.json")) is None
    fast, plain = tokenizer_files.WordTokenizer.read(path), Tokenizer.from_file(path)
    tokens = [x.removesuffix("</w>") for x in plain.get_vocab() if x.isascii()]
    texts = ["", " ", "\n", "a\nb \n c", "ΑΣ Σ'S", "I'LL we'Ve o's", "e\u0301 E\u0301\u0301", *[x or "" for x in made_up_texts()]]
    texts += ["".join(rng.choices(tokens, k=5)) for _ in range(20000)]
    texts += [f"a{chr(c)}b {chr(c)} 1{chr(c)}.{chr(c)}  {chr(c)}" for c in range(0x500)]
    texts = [x for x in texts if not fast.unsure(x)]
    ids, sizes = fast.encode(texts)
    assert len(texts) > 21000 and fast.unsure("漢") and fast.unsure("a<|endoftext|>")
    expected = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    found = [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    assert [x for x, a, b in zip(texts, found, expected) if a != b] == []


@pytest.mark.parametrize("few", [True, False])
def test_only_distinct_texts_that_the_cache_lacks_are_encoded(spark, scratch_dir, monkeypatch, few):
    monkeypatch.setattr(token_counts, "BROADCAST_DIGESTS", 1000 if few else 0)
    cache, path = f"{scratch_dir}/counts", tokenizer_file("byte_bpe_50k.json")
    rows = [(k, "same text", 0) for k in range(200)] + [(200, None, 1), (201, "", 1), (None, "é é", 2), (7, "seven", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(4)
    expected = sorted((str(k), len((t or "").encode()), n) for (k, t, _), n in zip(rows, plain_counts("byte_bpe_50k.json", [r[1] or "" for r in rows])))

    def counted(table, **options):
        return sorted((str(a), b, c) for a, b, c in token_counts.count_tokens(table, path, cache, **options).collect())

    assert counted(docs) == expected and spark.read.parquet(cache).count() == 4
    assert counted(docs) == expected and spark.read.parquet(cache).count() == 4
    more = docs.unionByName(spark.createDataFrame([(300, "new", 0)], docs.schema))
    assert len(counted(more)) == len(rows) + 1 and spark.read.parquet(cache).count() == 5
    # A stored count is used as it stands, and belongs to its tokenizer version alone.
    digest = F.unhex(F.sha2(F.lit("stored"), 256)).alias("digest")
    for version, count in ((tokenizer_files.file_version(path), 777), ("another", 888)):
        spark.range(1).select(digest, F.lit(count).cast("long").alias("n_tokens"), F.lit(version).alias("version")).write.mode("append").partitionBy("version").parquet(cache)
    assert counted(spark.createDataFrame([(1, "stored", 0)], docs.schema)) == [("1", 6, 777)]
    assert counted(spark.createDataFrame([(1, "SEVEN", 0)], docs.schema), normalise=F.lower) == [("1", 5, plain_counts("byte_bpe_50k.json", ["seven"])[0])]
    assert counted(docs.limit(0)) == []


def test_document_counts_of_the_table(spark, odd):
    texts = duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{odd}/documents.parquet'").fetchall()
    counts = plain_counts("byte_bpe_50k.json", [x[1] for x in texts])
    found = queries.document_token_counts(spark, odd)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = [(k, len(text.encode()), n, n > 1024) for (k, text), n in zip(texts, counts)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
