"""Physical plans: no large input passes through one partition, scans read only what they need."""

import pytest

from cinelake.plans import reports
from cinelake.sinks.publish import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "movies_table", "film_genres", "genre_film_counts", "genre_combination_lookup", "page_latest",
    "film_pages_all", "release_year_forward_fill", "duplicate_export_records", "export_file_profile",
])
def test_no_single_partition_exchange(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert "SinglePartition" not in _plan(df)


def test_top_k_and_per_group_limits(spark, sf001, monkeypatch):
    written, publish = {}, TableStore.publish

    def watched(store, namespace, tables, *given, **named):
        written.update({name: _plan(table) for name, table in tables.items()})
        return publish(store, namespace, tables, *given, **named)

    monkeypatch.setattr(TableStore, "publish", watched)
    reports.movies_top_1000(spark, sf001)
    assert "TakeOrderedAndProject" in written["movies_top_1000"]
    assert "WindowGroupLimit" in _plan(reports.top_ratio_per_genre(spark, sf001))


def test_scans_are_pruned(spark, sf001):
    plan = _plan(reports.movies_table(spark, sf001))
    assert "overview" not in plan and "landed_at" not in plan
    pages = _plan(reports.dump_by_url(spark, sf001))
    assert "links" not in pages


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from compare import rows_of_spark

    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append([
                rows_of_spark(reports.movies_table(spark, sf001)),
                rows_of_spark(reports.company_combination_lookup(spark, sf001)),
                rows_of_spark(reports.release_year_forward_fill(spark, sf001)),
            ])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_results_follow_replaced_input_files(spark, sf001, sf0001, scratch_dir):
    from compare import rows_of_spark

    folder = f"{scratch_dir}/replaced"
    for source in (sf0001, sf001):
        spark.read.parquet(f"{source}/film_exports.parquet").write.mode("overwrite").parquet(f"{folder}/film_exports.parquet")
        for report in (reports.genre_combination_lookup, reports.movies_table, reports.film_genres):
            assert rows_of_spark(report(spark, folder)) == rows_of_spark(report(spark, source))
