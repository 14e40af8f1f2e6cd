"""Versions over time against a plain loop, on records made up for the test."""

import random

import pytest

from cinelake.operators import history
from cinelake.operators.skew import join_per_key

SCHEMA = "film long, at timestamp, file string, line long, title string, budget decimal(18,2)"


def plain_versions(rows):
    """(film, version, title, budget, valid_from, valid_to) by walking each film's records in order."""
    found = []
    for film in {r[0] for r in rows}:
        runs = []
        for _, at, _, _, title, budget in sorted({r for r in rows if r[0] == film}, key=lambda r: r[1:4]):
            if not runs or runs[-1][:2] != (title, budget):
                runs.append((title, budget, at))
        ends = [x[2] for x in runs[1:]] + [None]
        found += [(film, k + 1, *x, end) for k, (x, end) in enumerate(zip(runs, ends))]
    return sorted(found, key=repr)


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_versions_equal_a_plain_loop_when_films_cross_partitions(spark, parts):
    import datetime as dt
    rng = random.Random(parts)
    rows = []
    for line in range(900):
        # One film has a third of the records, values return after a change, and late files hold early exports.
        film = 5 if line % 3 == 0 else rng.randint(1, 12)
        title = rng.choice(["a", "a", "a", "b", None]) if film != 7 else "same"
        at = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 200))
        rows.append((film, at, f"f{rng.randint(0, 3)}", line, title, None))
    records = spark.createDataFrame(rows + rng.sample(rows, 100), SCHEMA).repartition(5)
    found = history.versions(records, "film", ["at", "file", "line"], ["title", "budget"], parts)
    assert found.columns == ["film", "version", "title", "budget", "valid_from", "valid_to"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_versions(rows)
    last = history.last_values(records, "film", ["at", "file", "line"], ["title"])
    assert set(map(tuple, last.collect())) == {(x[0], x[2]) for x in plain_versions(rows) if x[5] is None}


def test_no_records_give_no_versions(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert history.versions(empty, "film", ["at", "file", "line"], ["title", "budget"]).collect() == []


def test_join_per_key_keeps_every_row_of_common_and_rare_keys(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 'common', cast(id % 500 as string)) name")
    per_key = rows.groupBy("name").count()
    joined = join_per_key(rows, per_key, "name", "count", common_keys=20)
    assert joined.count() == 3000 and {r["count"] for r in joined.where("name = 'common'").collect()} == {1000}
    assert join_per_key(rows.limit(0), per_key.limit(0), "name", "count").count() == 0
