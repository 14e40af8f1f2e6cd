"""The trie of conversation turns on small tables with odd rows made up for the test."""

import hashlib

from cinelake.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_nodes_with_odd_rows(spark):
    rows = [
        (5, 1, "user", "héllo", "x"), (5, 2, "bot", "yes", "x"), (2, 7, "user", "héllo", None), (2, None, "sys", None, None),
        (9, 1, "user", "héllo", "x"), (9, 2, "bot", "no", "x"), (9, 2, "bot", "no", "x"), (3, 1, None, None, None), (None, 1, "user", "lost", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    more = spark.createDataFrame([(1,), (5,)], "conv_id long")
    expected = {
        (1, 0, None, 5, 3, 4, 5, sha("1")), (2, 1, 1, 1, 1, 1, 0, sha("")), (2, 2, 2, 1, 0, 1, 0, sha("2")), (3, 1, 1, 1, 0, 1, 0, sha("3")),
        (5, 1, 1, 2, 2, 2, 5, sha("")), (5, 2, 5, 1, 0, 1, 0, sha("5")), (9, 2, 5, 1, 1, 1, 0, sha("")), (9, 3, 9, 1, 0, 1, 0, sha("9")),
    }
    for limit in (1, 3, 1000):
        found = [tuple(r) for r in prefix_nodes(turns, more, container_turns=limit).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_copies_and_empty_tables(spark):
    copies = spark.range(70_000).selectExpr("id conv_id", "0 turn", "'user' role", "'hi' text")
    ids = sha(",".join(map(str, range(70_000))))
    assert sorted(map(tuple, prefix_nodes(copies).collect())) == [(0, 0, None, 70_000, 1, 1, 2 * 69_999, sha("")), (0, 1, 0, 70_000, 0, 1, 2 * 69_999, ids)]
    assert prefix_nodes(copies.limit(0)).collect() == []
