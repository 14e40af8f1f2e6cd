"""Publishing: all or nothing, failures keep the previous tables, reruns are identical."""

import pytest

from cinelake.operators.quality import KeyViolation
from cinelake.plans import jobs
from cinelake.sinks.publish import TableStore
from compare import rows_of_spark


def test_publish_all_or_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/store")
    first = store.publish("live", {"a": spark.range(3), "b": spark.range(2)})
    assert first["a"].count() == 3

    def fail(_written):
        raise KeyViolation("made-up violation")

    with pytest.raises(KeyViolation):
        store.publish("live", {"a": spark.range(10), "b": spark.range(10)}, check=fail)
    assert store.read("live", "a").count() == 3 and store.read("live", "b").count() == 2
    store.publish("live", {"a": spark.range(5)})
    assert store.read("live", "a").count() == 5 and store.read("live", "b").count() == 2


def test_full_refresh_rerun_is_identical(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir + "/refresh")
    jobs.run_full_refresh(spark, sf0001, store)
    names = ["movies", "genres", "production_companies", "genres_combinations",
             "production_companies_combinations", "movies_top_1000", "wiki"]
    first = {n: rows_of_spark(store.read("live", n)) for n in names}
    jobs.run_full_refresh(spark, sf0001, store)
    second = {n: rows_of_spark(store.read("live", n)) for n in names}
    assert first == second
    top = store.read("live", "movies_top_1000").collect()
    assert any(r["url"] is not None for r in top)
    assert store.has("staging", "wiki") and store.has("staging", "genres_combinations")
    views = store.register_views("live", prefix="live_")
    assert "live_movies" in views
    navigated = spark.sql("""
        SELECT m.movie_id, g.genres_name FROM live_movies m
        JOIN live_genres_combinations b ON m.genres_combinations_id = b.genres_combinations_id
        JOIN live_genres g ON g.genres_id = b.genres_id""")
    assert navigated.count() > 0


def test_failed_model_keeps_previous_tables(spark, sf0001, odd, scratch_dir):
    store = TableStore(spark, scratch_dir + "/fail")
    jobs.run_staging(spark, sf0001, store)
    jobs.run_model(spark, store)
    before = rows_of_spark(store.read("live", "movies"))
    jobs.run_staging(spark, odd, store)
    with pytest.raises(Exception, match="conflicting versions"):
        jobs.run_model(spark, store)
    assert rows_of_spark(store.read("live", "movies")) == before


def test_model_from_staging_equals_direct_model(spark, sf001, scratch_dir):
    from cinelake.plans import reports

    store = TableStore(spark, scratch_dir + "/staged-model")
    jobs.run_staging(spark, sf001, store)
    written = jobs.run_model(spark, store)
    assert rows_of_spark(written["movies"]) == rows_of_spark(reports.movies_table(spark, sf001))
    assert rows_of_spark(written["genres_combinations"]) == rows_of_spark(reports.genre_combinations(spark, sf001))
    assert rows_of_spark(written["production_companies"]) == rows_of_spark(reports.company_dimension(spark, sf001))
    assert rows_of_spark(written["movies_top_1000"]) == rows_of_spark(reports.movies_top_1000(spark, sf001))


def test_staging_with_year_fill(spark, sf001, scratch_dir):
    from collections import Counter

    from cinelake.plans import reports
    from cinelake.plans.model import CLEANED_EXPORTS_SQL
    from compare import duck

    store = TableStore(spark, scratch_dir + "/filled")
    staged = jobs.run_staging(spark, sf001, store, fill_years=True)["movies"]
    got = Counter((r["id"], r["title"], r["year"]) for r in staged.collect())
    want = Counter(duck(sf001).execute(f"""
        SELECT c.id, c.title, f.filled_year FROM ({CLEANED_EXPORTS_SQL}) AS c
        JOIN ({reports.RELEASE_YEAR_FORWARD_FILL_SQL}) AS f USING (export_file, line_no)""").fetchall())
    assert got == want


def test_concurrent_runs_lose_no_commit(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor

    from cinelake.sinks.publish import TableStore

    store = TableStore(spark, f"{scratch_dir}/shared")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda k: store.publish("live", {f"t{k}": spark.range(k)}), range(12)))
    assert store.commits("live").count() == 12
    assert store.read("live", "t7").count() == 7
