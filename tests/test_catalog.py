"""The search index and the revenue estimates against plain versions of themselves."""

import math
import unicodedata
from collections import Counter

import numpy as np
import pytest

from brute import BruteModel
from cinelake.operators import text_index
from cinelake.plans import catalog
from compare import duck, rows_of_spark


def plain_terms(text):
    kept = [c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text or ""]
    return [t.lower() for t in "".join(kept).split(" ") if t]


def plain_index(items):
    counts = {k: (Counter(plain_terms(title)), Counter(plain_terms(plot))) for k, title, plot in items}
    holders = Counter(t for a, b in counts.values() for t in a | b)
    return {(t, k, a[t], b[t], holders[t]) for k, (a, b) in counts.items() for t in a | b}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_index_equals_a_plain_index(spark, request, folder):
    path = request.getfixturevalue(folder)
    last = duck(path).execute(f"SELECT movie_id, title, overview FROM ({catalog.FILM_HISTORY_SQL}) WHERE valid_to IS NULL").fetchall()
    got = rows_of_spark(catalog.film_search_index(spark, path))
    assert set(got) == plain_index(last) and max(got.values()) == 1


def test_index_terms_and_ranked_search(spark):
    # Texts made up for the test: combining marks, digits of other scripts, apostrophes and nulls.
    items = [(1, "Café Noir", "It's café\nCAFÉ-bar 007"), (2, None, None), (3, "", "हिन्दी ٣٤ _x_"), (4, "Noir noir", "bar bar")]
    table = spark.createDataFrame(items, "movie_id long, title string, overview string")
    index = text_index.build_index(table, "movie_id", ["title", "overview"], "films")
    assert set(map(tuple, index.collect())) == plain_index(items)
    found = text_index.search(index, "Noir, BAR!", 4, "movie_id", {"title": 3.0, "overview": 1.0}, "films").collect()
    assert [r.movie_id for r in found] == [4, 1] and math.isclose(found[1].score, 4 * math.log1p(4 / 2))
    assert text_index.search(index, "?", 4, "movie_id", {"title": 3.0}, "films").count() == 0


def test_revenue_estimates_beat_a_straight_line(spark):
    films = made_up_films(spark)
    rows = {r.movie_id: r for r in catalog.estimate_revenues(films).collect()}
    known = [(math.log(r.budget), math.log(r.revenue), rows[r.movie_id]) for r in films.where("budget > 0 and revenue > 0").collect()]
    x, y = np.array([k[0] for k in known]), np.array([k[1] for k in known])
    line = np.mean((np.polyval(np.polyfit(x, y, 1), x) - y) ** 2)
    assert len(known) >= 500 and all(k[2].known for k in known)
    assert np.mean([(math.log(k[2].estimated_revenue) - k[1]) ** 2 for k in known]) <= 1.1 * line
    assert len(rows) == films.where("budget > 0").count() and sum(r.known for r in rows.values()) == len(known)


def made_up_films(spark):
    """Films made up for the test: revenue grows with budget, a few have huge budgets or lack facts."""
    rng = np.random.default_rng(4)
    budget = np.exp(rng.normal(16, 1.5, 1200)).round(2)
    revenue = (budget**0.7 * np.exp(rng.normal(5, 1.2, 1200))).round(2)
    rows = [(k, float(b), None if k % 9 == 0 else float(r) if k % 7 else 0.0, None if k % 5 == 0 else 6.5)
            for k, (b, r) in enumerate(zip(budget, revenue))]
    rows += [(5000, 9.9e15, 1.0, 1.0), (5001, 0.01, None, None), (5002, 0.0, 5.0, 1.0), (5003, None, 5.0, 1.0), (5004, 100.0, -3.0, 1.0)]
    table = spark.createDataFrame(rows, "movie_id long, budget double, revenue double, rating double")
    return table.selectExpr("movie_id", "cast(budget as decimal(18,2)) budget", "cast(revenue as decimal(18,2)) revenue", "cast(rating as decimal(6,3)) rating")


def test_a_films_own_revenue_leaves_its_estimate_alone(spark):
    films = made_up_films(spark)
    changed = films.selectExpr("movie_id", "budget", "if(movie_id = 1, cast(7 as decimal(18,2)), revenue) revenue", "rating")
    before, after = ({r.movie_id: r.estimated_revenue for r in catalog.estimate_revenues(x).collect()} for x in (films, changed))
    assert math.isclose(before[1], after[1], rel_tol=1e-9)
    assert sum(not math.isclose(before[k], after[k], rel_tol=1e-9) for k in before) > 1000
    assert all(0 < v < math.inf for v in before.values())
    none_known = catalog.estimate_revenues(films.selectExpr("movie_id", "budget", "cast(null as decimal(18,2)) revenue", "rating"))
    assert all(math.isclose(r.estimated_revenue, float(r.budget), rel_tol=1e-9) for r in none_known.join(films.select("movie_id", "budget"), "movie_id").collect())
    assert catalog.estimate_revenues(films.limit(0)).count() == 0


def test_revenue_estimates_of_the_films_table(spark, sf001):
    con = BruteModel(sf001).con
    expected = set(con.execute("SELECT movie_id, coalesce(revenue > 0, false) FROM movies WHERE budget > 0").fetchall())
    got = catalog.revenue_estimates(spark, sf001).collect()
    assert {(r.movie_id, r.known) for r in got} == expected and len(got) == len(expected)
    assert all(0 < r.estimated_revenue < math.inf for r in got)
    pairs = con.execute("SELECT movie_id, ln(budget::DOUBLE), ln(revenue::DOUBLE) FROM movies WHERE budget > 0 AND revenue > 0").fetchall()
    found = {r.movie_id: math.log(r.estimated_revenue) for r in got}
    x, y = (np.array([p[k] for p in pairs]) for k in (1, 2))
    line = np.mean((np.polyval(np.polyfit(x, y, 1), x) - y) ** 2)
    assert np.mean([(found[p[0]] - p[2]) ** 2 for p in pairs]) <= 1.1 * line


def test_outliers_need_a_scale_and_both_amounts(spark):
    # Films made up for the test: quotients around 1, one budget in single units, then films without an amount.
    rows = [(k, 100.0 + k, 100.0) for k in range(9)] + [(50, 1e8, 100.0), (60, None, 5.0), (61, 5.0, 0.0), (62, -5.0, 5.0)]
    films = spark.createDataFrame(rows, "movie_id long, budget double, revenue double")
    assert [(r.movie_id, r.deviation > 0) for r in catalog.outlying_amounts(films).collect()] == [(50, True)]
    alike = films.selectExpr("movie_id", "if(movie_id = 50, 1e8, 1e0) budget", "1e0 revenue")
    assert catalog.outlying_amounts(alike).count() == 0
    assert catalog.outlying_amounts(films.limit(0)).count() == 0


def test_more_text_takes_more_index_tasks(spark):
    films = spark.createDataFrame([(k, f"Film {k}", "a plot" if k % 2 else None) for k in range(100)], "movie_id long, title string, overview string")
    texts = ["title", "overview"]
    tasks = text_index.index_tasks(films, texts, letters=50)
    assert tasks == 20  # 690 letters of titles and 300 of plots
    found = text_index.build_index(films, "movie_id", texts, "films", tasks)
    assert sorted(found.collect()) == sorted(text_index.build_index(films, "movie_id", texts, "films").collect())
    assert text_index.index_tasks(films, texts) == int(spark.conf.get("spark.sql.shuffle.partitions"))
