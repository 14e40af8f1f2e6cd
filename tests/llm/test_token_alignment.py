"""Token alignment against a plain walk over both token sequences."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinelake.llm import queries, token_alignment
from test_bpe import made_up_texts, tokenizer_file


class Plain:
    """Both tokenizers through their own libraries, one token at a time."""

    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printable)}

    def groups(self, text):
        a = self.a.encode(" " + text, add_special_tokens=False)
        a = [(k, bytes(self.letters[c] for c in t)) for k, t in zip(a.ids, a.tokens)]
        b = [(k, self.b.id_to_piece(k)) for k in self.b.encode(text)]
        b = [(k, bytes.fromhex(t[3:5]) if self.b.is_byte(k) else t.replace("▁", " ").encode()) for k, t in b]
        spelled = (" " + text).encode()
        if not text or b"".join(x[1] for x in a) != spelled or b"".join(x[1] for x in b) != spelled:
            return []
        found, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a == at_b and found[-1][0]:
                found.append(([], []))
            if at_a <= at_b:
                found[-1][0].append(a[i][0])
                at_a, i = at_a + len(a[i][1]), i + 1
            else:
                found[-1][1].append(b[j][0])
                at_b, j = at_b + len(b[j][1]), j + 1
        return found


def plain_rows(texts):
    plain, counts = Plain(), Counter()
    groups = [(k, plain.groups(text or "")) for k, text in texts]
    for _, found in groups:
        counts.update((x[-1], y[-1]) for x, y in found)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = []
    for k, found in groups:
        links = [(x[-1], y[-1]) for x, y in found]
        listed = ";".join("|".join(",".join(map(str, side)) for side in x) for x in found)
        rows.append((k, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), hashlib.sha256(listed.encode()).hexdigest() if found else "",
                     len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)))
    return rows


def test_shared_ends_of_many_intervals():
    rng = np.random.default_rng(6)
    for share in (0.02, 0.3, 0.9):
        first, second, starts, end = [], [], [0], 0
        for _ in range(40):
            size = int(rng.integers(1, 400))
            places = end + 1 + np.arange(size)
            first += [*places[:-1][rng.random(size - 1) < share], end + size]
            second += [*places[:-1][rng.random(size - 1) < share], end + size]
            starts.append(len(first))
            end += size
        found = token_alignment.shared_ends(np.array(first), np.array(second), np.array(starts[:-1]), np.array(starts[1:]))
        assert found.tolist() == np.isin(first, second).tolist()


@pytest.mark.parametrize("block", [1, 8 << 20])
def test_alignment_equals_a_plain_walk_on_odd_texts(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    texts = list(enumerate([*made_up_texts()[::6], None, "", "▁", "a▁b", "</s> <s>", "<0x41>", "x", "x", "\x00", "tail "]))
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts], "doc_id long, text string, block int").repartition(3)
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    found = token_alignment.with_link_counts(aligned)
    digested = found.selectExpr("doc_id", "n_a", "n_b", "n_groups", "if(n_groups > 0, sha2(groups, 256), '')", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, digested.collect())) == plain_rows(texts)
    assert token_alignment.with_link_counts(aligned.limit(0)).collect() == []


def test_alignment_of_the_documents_table(spark, odd):
    texts = duckdb.sql(f"SELECT doc_id, text FROM '{odd}/documents.parquet'").fetchall()
    found = queries.document_token_alignment(spark, odd).select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, found.collect())) == sorted(plain_rows(texts))
