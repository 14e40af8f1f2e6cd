"""Scalable ranking, forward fill, top-k plans and sketches against exact versions."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinelake.operators import sketches
from cinelake.operators.ranking import forward_fill, ordinal_within, top_k, top_k_per_group
from cinelake.plans import reports
from compare import duck


def test_ordinal_equals_dense_rank(spark):
    rnd = random.Random(7)
    words = {"".join(rnd.choice("abcé光Z ") for _ in range(rnd.randint(0, 6))) for _ in range(600)}
    rows = [(g, w) for w in words for g in ("genres", "production_companies") if rnd.random() < 0.7]
    df = spark.createDataFrame(rows, "list_column string, text string")
    want = df.withColumn("n", F.dense_rank().over(Window.partitionBy("list_column").orderBy("text")))
    want = {(r["list_column"], r["text"]): r["n"] for r in want.collect()}
    scalable = ordinal_within(df, ["list_column"], ["text"], "n", 5)
    got = {(r["list_column"], r["text"]): r["n"] for r in scalable.collect()}
    assert got == want
    # Binary (UTF-8 byte) order.
    for g in ("genres", "production_companies"):
        ordered = sorted((t for (c, t) in got if c == g), key=lambda t: t.encode("utf-8"))
        assert [got[(g, t)] for t in ordered] == list(range(1, len(ordered) + 1))


def test_forward_fill_matches_window(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 else f"f{i % 7}", i, rnd.choice([None, None, 1990 + i % 30])) for i in range(3000)]
    df = spark.createDataFrame(rows, "file string, line bigint, year int")
    w = Window.partitionBy("file").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("filled", F.last("year", ignorenulls=True).over(w))
    want = {(r["file"], r["line"]): r["filled"] for r in want.collect()}
    scalable = forward_fill(df, ["file"], "line", "year", "filled", 6)
    assert {(r["file"], r["line"]): r["filled"] for r in scalable.collect()} == want


def test_top_k_plans_without_global_sort(spark):
    df = spark.range(10000).withColumn("v", F.col("id") % 97)
    plan = top_k(df, 10, [F.desc("v"), F.asc("id")])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    grouped = top_k_per_group(df.withColumn("g", F.col("id") % 5), ["g"], 3, [F.desc("v"), F.asc("id")], "rk")
    assert "WindowGroupLimit" in grouped._jdf.queryExecution().executedPlan().toString()
    assert grouped.count() == 15


def test_quantiles_within_one_percent(spark, sf001):
    got = {r["quantile"]: r["ratio"] for r in reports.approx_ratio_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    values = sorted(float(v) for (v,) in con.execute(
        f"SELECT budget_revenue_ratio FROM ({reports.FILM_ROWS_SQL}) WHERE budget_revenue_ratio IS NOT NULL").fetchall())
    for q in (0.5, 0.9, 0.99):
        exact = values[max(math.ceil(q * len(values)), 1) - 1]
        assert abs(got[q] - exact) <= 0.01 * abs(exact), (q, got[q], exact)


def test_quantile_sketch_bound_on_wide_values(spark):
    rnd = random.Random(11)
    vals = [0.0] * 50 + [10 ** rnd.uniform(-4, 8) for _ in range(5000)] + [-(10 ** rnd.uniform(-2, 3)) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    qs = [0.01, 0.05, 0.5, 0.9, 0.99, 1.0]
    got = {r["quantile"]: r["ratio"] for r in sketches.relative_quantiles(df, "x", qs).collect()}
    s = sorted(vals)
    for q in qs:
        exact = s[max(math.ceil(q * len(s)), 1) - 1]
        assert abs(got[q] - exact) <= 0.01 * abs(exact), (q, got[q], exact)


def test_distinct_estimates_within_two_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute("""
        SELECT c, count(DISTINCT t) FROM (
          SELECT 'genres' AS c, genres AS t FROM film_exports UNION ALL
          SELECT 'production_companies', production_companies FROM film_exports)
        WHERE t IS NOT NULL AND t NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
          '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') GROUP BY c""").fetchall())
    for r in reports.approx_distinct_list_texts(spark, sf001).collect():
        assert abs(r["distinct_texts"] - exact[r["list_column"]]) <= 0.02 * exact[r["list_column"]]
    titles = con.execute(f"SELECT count(DISTINCT title) FROM ({reports.FILM_ROWS_SQL})").fetchone()[0]
    est = reports.approx_distinct_titles(spark, sf001).collect()[0]["distinct_titles"]
    assert abs(est - titles) <= 0.02 * titles
