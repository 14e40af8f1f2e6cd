"""Queries against their DuckDB reference SQL over the same tables."""

import pytest

from cinelake.plans import catalog, jobs, landing, reports
from compare import diff, duck, rows_of_duck, rows_of_spark

PAIRS = {
    "film_history": (catalog.film_history, catalog.FILM_HISTORY_SQL),
    "amount_outliers": (catalog.amount_outliers, catalog.AMOUNT_OUTLIERS_SQL),
    "page_fetch_queue": (catalog.page_fetch_queue, catalog.PAGE_FETCH_QUEUE_SQL),
    "staged_films": (jobs.staged_films, jobs.STAGED_FILMS_SQL),
    "yearly_profile": (reports.yearly_profile, reports.YEARLY_PROFILE_SQL),
    "title_urls": (reports.title_urls, reports.TITLE_URLS_SQL),
    "title_url_collisions": (reports.title_url_collisions, reports.TITLE_URL_COLLISIONS_SQL),
    "export_file_profile": (reports.export_file_profile, reports.EXPORT_FILE_PROFILE_SQL),
    "late_export_files": (reports.late_export_files, reports.LATE_EXPORT_FILES_SQL),
    "shifted_row_quarantine": (reports.shifted_row_quarantine, reports.SHIFTED_ROW_QUARANTINE_SQL),
    "release_year_forward_fill": (reports.release_year_forward_fill, reports.RELEASE_YEAR_FORWARD_FILL_SQL),
    "page_latest": (reports.page_latest, reports.PAGE_LATEST_SQL),
    "fetch_status_summary": (reports.fetch_status_summary, reports.FETCH_STATUS_SUMMARY_SQL),
    "dump_by_url": (reports.dump_by_url, reports.DUMP_BY_URL_SQL),
    "dump_duplicate_urls": (reports.dump_duplicate_urls, reports.DUMP_DUPLICATE_URLS_SQL),
    "film_abstracts_from_dump": (reports.film_abstracts_from_dump, reports.FILM_ABSTRACTS_FROM_DUMP_SQL),
    "landing_catalog": (landing.landing_catalog, landing.LANDING_CATALOG_SQL),
}
# Queries that do not go through the films table, so they also run on the odd copy,
# whose films have conflicting versions.
WITHOUT_FILMS = [
    "film_history", "amount_outliers", "page_fetch_queue",
    "staged_films", "export_file_profile", "late_export_files", "shifted_row_quarantine",
    "release_year_forward_fill", "page_latest", "fetch_status_summary", "dump_by_url",
    "dump_duplicate_urls", "landing_catalog",
]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = PAIRS[name]
    got, want = rows_of_spark(query(spark, sf001)), rows_of_duck(duck(sf001), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", WITHOUT_FILMS)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    query, sql = PAIRS[name]
    got, want = rows_of_spark(query(spark, odd)), rows_of_duck(duck(odd), sql)
    assert got == want, diff(got, want)
