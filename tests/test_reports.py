"""Reports over the list columns, the staging tables they commit, and the merge of landing batches."""

from collections import Counter, defaultdict

import pytest

from brute import LISTS, BruteModel
from cinelake.operators import quality
from cinelake.plans import reports
from cinelake.sinks.publish import TableStore
from compare import diff, norm, rows_of_spark


@pytest.fixture(scope="module")
def brute(sf0001):
    return BruteModel(sf0001)


def check(df, expected):
    got, want = rows_of_spark(df), Counter(tuple(norm(v) for v in r) for r in expected)
    assert got == want, diff(got, want)


def test_film_companies(spark, sf0001, brute):
    check(reports.film_companies(spark, sf0001), brute.sql("""
        SELECT DISTINCT m.movie_id, b.child, (SELECT min(name) FROM dim_production_companies d WHERE d.child = b.child)
        FROM movies m JOIN bridge_production_companies b ON m.production_companies_combinations_id = b.cid"""))


def test_company_combination_film_counts(spark, sf0001, brute):
    check(reports.company_combination_film_counts(spark, sf0001), brute.sql("""
        SELECT l.cid, l.production_companies, count(m.movie_id) FROM lookup_production_companies l
        LEFT JOIN movies m ON m.production_companies_combinations_id = l.cid GROUP BY 1, 2"""))


def test_dimension_name_conflicts(spark, odd):
    brute, expected = BruteModel(odd), []
    for column in LISTS:
        names = defaultdict(set)
        for child, name in brute.sql(f"SELECT child, name FROM dim_{column} WHERE child IS NOT NULL AND name IS NOT NULL"):
            names[child].add(name)
        expected += [(column, child, sorted(x)) for child, x in names.items() if len(x) > 1]
    check(reports.dimension_name_conflicts(spark, odd), expected)


def test_combination_text_variants(spark, sf0001, brute):
    expected = []
    for column in LISTS:
        films = dict(brute.sql(f"SELECT {column}_combinations_id, count(*) FROM movies GROUP BY 1"))
        texts = defaultdict(list)
        for text, cid in brute.lookup[column].items():
            texts[tuple(sorted({i for i, _ in brute.parsed[column][text][1] if i is not None}))].append(cid)
        expected += [(column, list(ids), len(x), sorted(x), sum(films.get(c, 0) for c in x)) for ids, x in texts.items() if len(x) > 1]
    check(reports.combination_text_variants(spark, sf0001), expected)


def test_foreign_key_violation_is_reported(spark):
    bridge = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "combination long, child int")
    parents = spark.createDataFrame([(10,), (11,)], "child_id int")
    found = quality.foreign_key_violations("bridge", bridge, "combination", "child", parents, "child_id").collect()
    assert [tuple(x) for x in found] == [("bridge", 2, 12)]


def test_staging_reports_commit_their_table(spark, sf0001, brute):
    store = TableStore.for_input(spark, sf0001)
    made = {
        "genres_combinations": reports.genre_bridge_staged,
        "production_companies_combinations": reports.company_bridge_staged,
        "list_literal_rejects": reports.list_literal_rejects,
        "quarantine": reports.shifted_row_quarantine,
        "wiki": reports.film_abstract_match,
    }
    for name, report in made.items():
        rows = rows_of_spark(report(spark, sf0001))
        assert rows_of_spark(store.read("staging", name)) == rows
    companies = [(t, i) for t, (_, items) in brute.parsed["production_companies"].items() if items for i, _ in items]
    check(store.read("staging", "production_companies_combinations"), companies)
