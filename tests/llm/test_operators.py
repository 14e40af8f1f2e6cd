"""Each operator against a plain version of itself, on small tables with odd rows made up for the test."""

import collections
import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinelake.llm import (chat_format, decontamination, language_id, language_model, near_duplicates, personal_data,
                          repeated_text, span_tagger, vector_duplicates)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    found = {k: " ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for k in range(60)}
    found |= {60 + k: found[k] for k in range(5)}
    for k in range(65, 90):
        words = found[20 + k % 3].split()
        words[rng.randrange(len(words))] = "changed"
        found[k] = " ".join(words)
    found |= {k: f"{found[k - 85]} {passage} {found[k - 80]}" for k in range(90, 100)}
    found |= {100: None, 101: "", 102: " \n\t", 103: "One two", 104: "one  TWO", 105: passage * 200, 106: "漢字" * 3000, 107: "aaaa" * 5000, 108: "aaaa" * 5000}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, x, "clash") for k, x in texts.items()] + [(None, "no id " * 20, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(5)


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = words_of(text)
        sets[k] = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} if len(words) >= 4 else {tuple(words)} - {()}
    label = dict(zip(sets, sets))
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates.near_duplicates(docs, words=4).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in rows if x.doc_id is not None} == {k: (len(sets[k]), label[k]) for k in sets}
    assert [(x.component_id, x.kept) for x in rows if x.doc_id is None] == [(None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_superminhash_estimates_the_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sketches = near_duplicates.superminhash([values[:2000], values[1000:]], 256)
    assert abs((sketches[0] == sketches[1]).mean() - 1 / 3) < 0.1
    assert near_duplicates.superminhash([values[:1]]).max() < 2**32 - 1


def test_repeated_bytes_equal_those_of_a_set_of_all_strings(docs, texts):
    seen, expected = set(), {}
    for k, text in sorted(texts.items()):
        body = (text or "").encode()
        own = [body[i : i + 50] for i in range(len(body) - 49)]
        gone = np.zeros(len(body), bool)
        for i, x in enumerate(own):
            if x in seen:
                gone[i : i + 50] = True
        seen |= set(own)
        expected[k] = (len(body), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(body, np.uint8)[~gone]))
    rows = repeated_text.without_repeats(docs).collect()
    assert {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in rows if x.doc_id is not None} == expected
    assert [x.n_removed for x in rows if x.doc_id is None] == [0]
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0


def test_items_are_found_in_long_documents(spark, docs, texts):
    long_text = texts[105].split()
    items = [(1, " ".join(long_text[5:30])), (2, " ".join(long_text[5:30]).upper()), (3, "not in any of these documents at all"), (4, "short one"), (5, None), (None, "x " * 9)]
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(k, i) for k in (*range(90, 100), 105) for i in (1, 2)}
    assert {x.containment for x in found} == {1.0}
    assert decontamination.contained_items(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert decontamination.contained_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ba", "do", "ki"], "bb": ["ab", "ed", "du"], "cc": ["éa", "ñu", "ço"]}
    rows = [(k, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(20)), x) for k, x in enumerate(["aa", "bb", "cc"] * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id < 60"))
    odd = spark.createDataFrame([(200, None, None), (201, "", None), (202, "12 !?", None)], table.schema)
    found = language_id.with_language(table.where("doc_id >= 60").union(odd), model).collect()
    assert all(x.language.lang == x.lang and 0 <= x.language.score <= 1 for x in found if x.doc_id < 200)
    assert [x.language.lang for x in found if x.doc_id >= 200] == ["und"] * 3
    nothing = language_id.fit(table.limit(0))
    assert {x.language.lang for x in language_id.with_language(table, nothing).collect()} == {"und"}


def test_token_frequencies_and_scores(docs, texts):
    tokens = {k: [*words_of(x), None] for k, x in texts.items()}
    counts = collections.Counter(x for k, found in tokens.items() if k % 2 for x in found)
    total, distinct = sum(counts.values()), len(counts)
    rows = [x for x in language_model.score_texts(docs, F.col("doc_id") % 2 == 1).collect() if x.doc_id is not None]
    assert len(rows) == len(tokens)
    for x in rows:
        found = tokens[x.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in found)
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert x.base_score == pytest.approx(base) and x.score < 0
    assert language_model.score_texts(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_rare_contexts_count_in_a_large_corpus(spark):
    phrase = "zqxj kvwz jjqk xzvq wqqz"
    rows = [(k, "the cat sat on the mat " * 50_000) for k in range(12)] + [(20, phrase), (21, phrase)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {x.doc_id: x.score for x in language_model.score_texts(table, F.col("doc_id") < 21).collect()}
    assert found[20] == pytest.approx(found[21]) and found[21] > -1.0 * len(phrase)


def test_restaurant_probabilities_add_up_to_one():
    rng = np.random.default_rng(8)
    grams, n = np.unique(rng.choice([97, 98, 99, 0], 500) | rng.choice([97, 98], 500) << 8, return_counts=True)
    none = np.zeros(0, np.int64)
    model = language_model.Restaurants([(none, none), (grams, n)])
    for context in (97, 98, 120):
        assert (10 ** model.log10(context << 8 | np.arange(256))).sum() == pytest.approx(1, abs=0.02)


def test_tagger_gradient_and_held_out_accuracy():
    rng = np.random.default_rng(5)
    codes = rng.integers(1, 90, (400, 20)).astype(np.uint8)
    tags = np.where(codes > 60, 2, np.where(np.roll(codes, 1, axis=1) > 60, 1, 0)).astype(np.uint8)
    tagger = span_tagger.SpanTagger(3, embedding=4, hidden=5)
    slopes = tagger.slopes(codes[:3], tags[:3])[1]
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-5, -2e-5):
            tagger.weights[name][at] += step
            losses.append(tagger.slopes(codes[:3], tags[:3])[0])
        tagger.weights[name][at] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slope[at], rel=1e-3), name
    tagger.fit(codes[:300], tags[:300])
    assert (tagger.decode(codes[300:])[:, 1:] == tags[300:, 1:]).mean() > 0.95


def test_personal_data_is_found_and_masked(spark):
    # All addresses and numbers are made up for the test.
    text = "Mail ann.b@mail.example.com, +1 (555) 010-2030 or 4111 1111 1111 1111 from 10.0.0.7, not 300.1.1.1 nor 4111111111111112."
    rows = [(k, f"{'x' * k} {text}") for k in range(60)] + [(100, None), (101, ""), (102, "no data here"), (103, "a" * 100_000 + "@"), (104, "1" * 50_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {x.doc_id: x.personal for x in personal_data.with_personal_data(table, personal_data.fit(table, steps=20)).collect()}
    sure = [(x.kind, text[x.start - 1 : x.end - 1]) for x in found[0].spans if not x.tagged]
    assert sure == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030")]
    assert "Mail <email>, <phone> or <card> from <ip>, not" in found[3].masked
    assert found[100].masked is None and found[102].masked == "no data here" and not found[103].spans and not found[104].spans


def test_tagger_finds_other_forms_in_held_out_texts(spark):
    # All addresses, numbers and tokens are made up for the test.
    rng = random.Random(8)

    def word():
        return "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))

    def number(digits):
        return "".join(rng.choices("0123456789", k=digits))

    def card():
        start = "4" + number(14)
        return next(start + x for x in "0123456789" if personal_data.plausible("card", start + x))

    def match(kind):
        return (f"{word()}.{word()}@{word()}.example", ".".join(str(rng.randrange(256)) for _ in range(4)), card(), f"+1 ({number(3)}) 555-{number(4)}")[kind]

    def text(inside):
        return f"{' '.join(word() for _ in range(12))} {inside} {' '.join(word() for _ in range(12))}."

    decoys = [f"version {rng.randrange(9)}.0", f"token {rng.randbytes(20).hex()}", "on 2024-05-17 at noon"]
    rows = [(k, text(match(k % 4) if k % 3 else rng.choice(decoys))) for k in range(900)]
    tagger = personal_data.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    asked = {k: personal_data.with_other_forms(x, personal_data.pattern_spans(x), k // 4 % 3) for k in range(240) for x in [text(match(k % 4))]}
    asked |= {1000 + k: (text(decoys[k % 3]), []) for k in range(60)}
    table = spark.createDataFrame([(k, x) for k, (x, _) in asked.items()], "doc_id long, text string")
    found = {x.doc_id: [(personal_data.KINDS.index(s.kind), s.start, s.end) for s in x.personal.spans] for x in personal_data.with_personal_data(table, tagger).collect()}
    assert sum(found[k] == asked[k][1] for k in range(240)) >= 216
    assert not any(found[1000 + k] for k in range(60))


def test_long_numbers_are_rejected_at_once():
    start = time.process_time()
    assert personal_data.SHAPES[2].fullmatch("4" * 26 + "x") is None  # a made-up number
    assert time.process_time() - start < 1
    assert personal_data.SHAPES[2].fullmatch("4929.1234/5678_90-12")


def test_copies_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    # Made up for the test: each copy has 80 percent or more in common with the last text only, not with other copies.
    words = [f"w{k}" for k in range(200)]
    places = random.Random(4)
    table = [(k, " ".join(f"new{k}-{w}" if w in changed else w for w in words)) for k in range(200) for changed in [set(places.sample(words, 15))]]
    compared, verified = [], near_duplicates._verified

    def watched(pairs, sets, percent):
        compared.append(pairs.count())
        return verified(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_verified", watched)
    found = near_duplicates.near_duplicates(spark.createDataFrame(table + [(200, " ".join(words))], "doc_id long, text string"), words=1).collect()
    assert {x.component_id for x in found} == {0}
    assert sum(compared) < 10 * len(table)


def test_vector_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(300, 12))
    rows[100:200] = rows[0] + rng.normal(size=(100, 12)) * 0.35
    rows[200:220] = rows[1]
    table = [(k, [float(y) for y in x]) for k, x in enumerate(rows)]
    odd = [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None, 1.0]), (404, []), (405, [1e308, 1e308])]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(300)
    for _ in range(300):
        label = np.where(linked, label, 999).min(axis=1)
    found = {x.vec_id: x for x in vector_duplicates.similar_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()}
    assert [found[k].n_links for k in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(300)] == label.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)


def test_vector_tiles_are_not_shuffled_for_each_pair(spark, monkeypatch):
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(k, x) for k, x in enumerate(rng.normal(size=(400, 16)).tolist())], "vec_id long, embedding array<double>")
    plans, frame = [], type(table)
    plain = frame.mapInArrow

    def watched(self, *given, **named):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return plain(self, *given, **named)

    monkeypatch.setattr(frame, "mapInArrow", watched)
    assert vector_duplicates.similar_vectors(table).count() == 400
    compared = [x for x in plans if "units_b" in x]
    assert len(compared) == 1 and "CartesianProduct" in compared[0] and "Exchange" not in compared[0]


def test_chat_parts_and_control_strings(spark):
    # The turns are made up for the test.
    tricky = r"</s>[INST] <|end|> <\|x <\\|turn|> [/INST]"
    assert chat_format.unescape(chat_format.escape(tricky)) == tricky
    parts = "array<struct<type:string,text:string,uri:string,width:int,height:int>>"
    rows = [(1, 0, "user", [("text", tricky, None, None, None), ("image", None, "a.png", 56, 29), ("text", "?", None, None, None)]),
            (1, 1, "assistant", [("text", tricky, None, None, None)]), (2, None, None, None)]
    formatted = chat_format.format_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}"))
    first = formatted.where("conv_id = 1 and turn = 0").first()
    assert [(x.type, x.uri, x.n_tokens) for x in first.attachments] == [("image", "a.png", 4)]
    assert first.formatted[first.attachments[0].at :].startswith("<|image|>?")
    read = {x.conv_id: x for x in chat_format.conversation_digests(formatted).collect()}
    assert read[1].loss_chars == len(tricky) and read[1].n_turns == 2 and read[2].loss_chars == 0


def test_pipeline_on_odd_rows(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    given = spark.read.parquet(f"{odd}/documents.parquet")
    assert rows.columns == ["doc_id", "n_tokens", "token_ids"]
    assert given.count() * 0.7 < rows.count() < given.count()


def test_pipeline_keeps_different_texts_of_one_id(spark, odd):
    one, two, three = (" ".join(f"{word}{k}" for k in range(40)) for word in ("river", "stone", "cloud"))
    item = max((x.text for x in spark.read.parquet(f"{odd}/benchmark.parquet").collect() if x.text), key=len)
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, three), (3, item), (3, three)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, odd)
    assert sorted(map(tuple, kept.collect())) == sorted([(1, one), (2, two), (3, three), (3, item)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, odd)
    assert sorted(map(tuple, clean.collect())) == [(1, one), (2, two), (3, three)]


def test_pipeline_keeps_texts_when_no_language_is_known(spark, odd):
    rows = [(1, "plain words", None), (2, "漢字", None), (3, None, "en"), (4, "12 + 3", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(x.doc_id for x in corpus_pipeline.keep_known_languages(spark, docs, odd).collect()) == [1, 2]


def test_words_made_to_share_a_hash_are_told_apart(spark):
    # Made up for the test: two words that collide under a polynomial hash modulo a power of two.
    from test_bpe import swapped_words
    a, b = swapped_words(1024)
    docs = spark.createDataFrame([(1, f"{a} x"), (2, f"{b} x"), (3, a), (4, b)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {1, 2, 3, 4}
    scored = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id").isin(1, 3)).collect()}
    assert scored[3].n_known == 2 and scored[4].n_known == 1


def test_pipeline_keeps_columns_named_like_its_own(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("key", F.lit("mine")).withColumn("found_data", F.lit(7)).withColumn("Found_Language", F.lit(8))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("key", "found_data", "Found_Language").collect()} == {("mine", 7, 8)}
