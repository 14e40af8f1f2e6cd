"""The JDBC type declarations and the live fetcher with a stub transport (no network)."""

from cinelake.plans import publishing, reports
from cinelake.sinks import jdbc


def test_declared_column_types(spark, sf0001):
    movies = reports.movies_table(spark, sf0001)
    assert jdbc.column_types(movies) == (
        "movie_id BIGINT, budget DECIMAL(18,2), revenue DECIMAL(18,2), budget_revenue_ratio DECIMAL(18,4), "
        "year INT, rating DECIMAL(6,3), genres_combinations_id BIGINT, production_companies_combinations_id BIGINT"
    )


def test_live_fetch_with_stub_transport(spark, sf0001, scratch_dir):
    calls = []

    # A made-up transport: first call per URL fails with 503, then answers 200; one URL never answers.
    def stub(url, timeout):
        calls.append(url)
        if url.endswith("_"):
            raise OSError("made-up transport failure")
        if calls.count(url) == 1:
            return 503, "busy"
        return 200, f"<p>{url}</p>"

    from cinelake.sinks.publish import TableStore

    store = TableStore(spark, scratch_dir + "/fetch")
    rows = publishing.page_fetch_live(spark, sf0001, stub, store=store, retries=2, backoff=0.0, per_task_rate=0).collect()
    assert store.read("fetch", "page_snapshots").count() == len(rows)
    top_urls = {r["url"] for r in reports.title_urls(spark, sf0001).join(
        reports.movies_top_1000(spark, sf0001).select("movie_id"), "movie_id").collect() if r["url"]}
    assert {r["url"] for r in rows} == top_urls
    for r in rows:
        if r["url"].endswith("_"):
            assert r["status"] is None and r["html"] is None
        else:
            assert r["status"] == 200 and r["html"] == f"<p>{r['url']}</p>"


def test_command_line(spark, sf0001, scratch_dir):
    from cinelake import cli

    assert {"full_refresh", "movies_table", "landing_ingest", "genre_film_counts"} <= set(cli.available())
    assert cli.main(["yearly_profile", sf0001, "--output", scratch_dir + "/out"]) == 0
    assert spark.read.parquet(scratch_dir + "/out").count() == reports.yearly_profile(spark, sf0001).count()
