"""List normalisation and the films model against a brute-force model."""

from collections import Counter

import pytest

from brute import LISTS, BruteModel
from cinelake.plans import reports
from compare import diff, norm, rows_of_spark


@pytest.fixture(scope="module")
def brute(sf001):
    return BruteModel(sf001)


def counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def check(df, expected):
    got, want = rows_of_spark(df), counter(expected)
    assert got == want, diff(got, want)


def test_list_literal_parse(spark, sf001, brute):
    expected = [
        (col, t, None if items is None else [(i, n) for i, n in items])
        for col in LISTS for t, (_, items) in brute.parsed[col].items()
    ]
    check(reports.list_literal_parse(spark, sf001), expected)


def test_list_literal_rejects(spark, sf001, brute):
    expected = [(col, t, brute.records[col][t]) for col in LISTS for t, (ok, _) in brute.parsed[col].items() if not ok]
    check(reports.list_literal_rejects(spark, sf001), expected)


def test_combination_lookups(spark, sf001, brute):
    check(reports.genre_combination_lookup(spark, sf001), list(brute.lookup["genres"].items()))
    check(reports.company_combination_lookup(spark, sf001), list(brute.lookup["production_companies"].items()))


def test_dimensions_and_bridges(spark, sf001, brute):
    check(reports.genre_dimension(spark, sf001), brute.sql("SELECT child, name FROM dim_genres"))
    check(reports.company_dimension(spark, sf001), brute.sql("SELECT child, name FROM dim_production_companies"))
    check(reports.genre_combinations(spark, sf001), brute.sql("SELECT cid, child FROM bridge_genres"))
    check(reports.company_combinations(spark, sf001), brute.sql("SELECT cid, child FROM bridge_production_companies"))
    staged = [(t, i) for t, (_, items) in brute.parsed["genres"].items() if items for i, _ in items]
    check(reports.genre_bridge_staged(spark, sf001), staged)


def test_movies_table_and_top(spark, sf001, brute):
    check(reports.movies_table(spark, sf001), brute.sql("SELECT * FROM movies"))
    check(reports.movies_top_1000(spark, sf001), brute.sql(
        "SELECT *, NULL, NULL FROM movies ORDER BY budget_revenue_ratio DESC NULLS LAST, movie_id LIMIT 1000"))


def test_navigation_and_counts(spark, sf001, brute):
    film_genres = """
        SELECT DISTINCT m.movie_id, b.child, (SELECT min(name) FROM dim_genres d WHERE d.child = b.child) AS name
        FROM movies m JOIN bridge_genres b ON m.genres_combinations_id = b.cid"""
    check(reports.film_genres(spark, sf001), brute.sql(film_genres))
    check(reports.genre_film_counts(spark, sf001), brute.sql(f"""
        SELECT d.child, min(d.name), count(DISTINCT f.movie_id), count(DISTINCT CASE WHEN m.budget_revenue_ratio IS NOT NULL THEN f.movie_id END),
          (SELECT avg(m2.budget_revenue_ratio) FROM (SELECT DISTINCT movie_id FROM ({film_genres}) x WHERE x.child = d.child) y JOIN movies m2 USING (movie_id))
        FROM dim_genres d LEFT JOIN ({film_genres}) f ON f.child = d.child LEFT JOIN movies m ON m.movie_id = f.movie_id
        WHERE d.child IS NOT NULL GROUP BY d.child"""))
    check(reports.genre_pair_counts(spark, sf001), brute.sql(f"""
        SELECT a.child, b.child, count(DISTINCT a.movie_id) FROM ({film_genres}) a JOIN ({film_genres}) b
        ON a.movie_id = b.movie_id AND a.child < b.child GROUP BY 1, 2"""))
    check(reports.combination_film_counts(spark, sf001), brute.sql("""
        SELECT l.cid, l.genres, count(m.movie_id) FROM lookup_genres l LEFT JOIN movies m ON m.genres_combinations_id = l.cid
        GROUP BY 1, 2"""))
    check(reports.top_ratio_per_genre(spark, sf001), brute.sql(f"""
        SELECT child, rn, movie_id, title, budget_revenue_ratio FROM (
          SELECT f.child, m.movie_id, m.title, m.budget_revenue_ratio,
            row_number() OVER (PARTITION BY f.child ORDER BY m.budget_revenue_ratio DESC, m.movie_id) AS rn
          FROM ({film_genres}) f JOIN movies m USING (movie_id) WHERE m.budget_revenue_ratio IS NOT NULL) WHERE rn <= 10"""))
    check(reports.genre_year_counts(spark, sf001), brute.sql(f"""
        SELECT f.child, m.year, count(DISTINCT m.movie_id) FROM ({film_genres}) f JOIN movies m USING (movie_id)
        WHERE m.year IS NOT NULL GROUP BY 1, 2"""))


def test_company_counts(spark, sf001, brute):
    film_companies = """
        SELECT DISTINCT m.movie_id, b.child FROM movies m JOIN bridge_production_companies b
        ON m.production_companies_combinations_id = b.cid"""
    check(reports.company_film_counts(spark, sf001), brute.sql(f"""
        SELECT d.child, min(d.name), count(DISTINCT f.movie_id),
          CAST((SELECT sum(m.budget) FROM ({film_companies}) x JOIN movies m USING (movie_id) WHERE x.child = d.child) AS DECIMAL(38,2)),
          CAST((SELECT sum(m.revenue) FROM ({film_companies}) x JOIN movies m USING (movie_id) WHERE x.child = d.child) AS DECIMAL(38,2))
        FROM dim_production_companies d LEFT JOIN ({film_companies}) f ON f.child = d.child
        WHERE d.child IS NOT NULL GROUP BY d.child"""))


def test_profiles_and_unused(spark, sf001, brute):
    cols = ["movie_id", "budget", "revenue", "budget_revenue_ratio", "year", "rating",
            "genres_combinations_id", "production_companies_combinations_id"]
    expected = []
    for c in cols:
        expected += brute.sql(f"""SELECT '{c}', count({c}), count(*) - count({c}), count(DISTINCT {c}),
            CAST(min({c}) AS DECIMAL(38,4)), CAST(max({c}) AS DECIMAL(38,4)) FROM movies""")
    check(reports.table_profile(spark, sf001), expected)
    check(reports.unused_combinations(spark, sf001), brute.sql("""
        SELECT 'genres', cid, genres FROM lookup_genres WHERE cid NOT IN (SELECT genres_combinations_id FROM movies WHERE genres_combinations_id IS NOT NULL)
        UNION ALL SELECT 'production_companies', cid, production_companies FROM lookup_production_companies
        WHERE cid NOT IN (SELECT production_companies_combinations_id FROM movies WHERE production_companies_combinations_id IS NOT NULL)"""))


def test_key_checks_report_odd_rows(spark, odd):
    b = BruteModel(odd)
    expected = b.sql("""
        SELECT 'movies', CAST(movie_id AS VARCHAR), count(*) FROM movies GROUP BY movie_id HAVING count(*) > 1
        UNION ALL SELECT 'genres', coalesce(CAST(child AS VARCHAR), 'NULL'), count(*) FROM dim_genres GROUP BY child HAVING count(*) > 1 OR child IS NULL
        UNION ALL SELECT 'production_companies', coalesce(CAST(child AS VARCHAR), 'NULL'), count(*) FROM dim_production_companies GROUP BY child HAVING count(*) > 1 OR child IS NULL
        UNION ALL SELECT 'genres_combinations', CAST(cid AS VARCHAR) || '|' || coalesce(CAST(child AS VARCHAR), 'NULL'), count(*) FROM bridge_genres GROUP BY cid, child HAVING count(*) > 1 OR child IS NULL
        UNION ALL SELECT 'production_companies_combinations', CAST(cid AS VARCHAR) || '|' || coalesce(CAST(child AS VARCHAR), 'NULL'), count(*) FROM bridge_production_companies GROUP BY cid, child HAVING count(*) > 1 OR child IS NULL""")
    assert expected, "the odd copy is expected to break keys"
    check(reports.primary_key_violations(spark, odd), expected)
    with pytest.raises(Exception, match="conflicting versions"):
        reports.movies_table(spark, odd).count()


def test_genre_company_counts(spark, sf001, brute):
    check(reports.genre_company_counts(spark, sf001), brute.sql("""
        SELECT g.child, p.child, count(DISTINCT m.movie_id) FROM movies m
        JOIN bridge_genres g ON m.genres_combinations_id = g.cid
        JOIN bridge_production_companies p ON m.production_companies_combinations_id = p.cid
        WHERE g.child IS NOT NULL AND p.child IS NOT NULL GROUP BY 1, 2"""))


def test_normalise_any_list_column(spark):
    from cinelake.operators.nested import normalise_list_column

    # Made-up cells in a column with another name.
    df = spark.createDataFrame(
        [("[{'id': 3, 'name': 'Noir'}]",), ("[{'id': 1, 'name': 'Art'}, {'id': 3, 'name': 'Noir'}]",), ("[]",), ("NA",), (None,)],
        "styles string",
    )
    lookup, bridge, dim = normalise_list_column(df, "styles")
    assert sorted(tuple(r) for r in lookup.collect()) == [
        ("[{'id': 1, 'name': 'Art'}, {'id': 3, 'name': 'Noir'}]", 1), ("[{'id': 3, 'name': 'Noir'}]", 2)]
    assert sorted(tuple(r) for r in bridge.collect()) == [(1, 1), (1, 3), (2, 3)]
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "Art"), (3, "Noir")]


def test_list_cell_profile(spark, sf001, brute):
    expected = Counter()
    for col in LISTS:
        for t, (ok, items) in brute.parsed[col].items():
            kind = "reject" if not ok else "not_a_list" if items is None else "empty" if not items else "elements"
            expected[(col, kind, "texts")] += 1
            expected[(col, kind, "rows")] += brute.records[col][t]
    rows = [(c, k, expected[(c, k, "texts")], expected[(c, k, "rows")]) for (c, k, m) in expected if m == "texts"]
    check(reports.list_cell_profile(spark, sf001), rows)
