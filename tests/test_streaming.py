"""Streams over many small files: few micro-batches, and the same result as one file at a time."""

import os

import pytest
from cinelake.session import settings
from cinelake.streaming import landing, pages

FILES = 6


def _stamp(folder):
    """Give the files of ``folder`` times of landing in the order of their names."""
    for place, (at, name) in enumerate(sorted((at, x) for at, _, names in os.walk(folder) for x in names)):
        os.utime(f"{at}/{name}", (1_600_000_000 + place, 1_600_000_000 + place))


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Made-up export files of two films each; every second film is in the next file too."""
    folder = str(tmp_path_factory.mktemp("exports"))
    genres = "[{'id': 1, 'name': 'Drama'}]"
    for k in range(FILES):
        rows = [(f"f{k}", n, str(k + n), f"Film {k + n}", "2001-01-01", "10", "20", "5.0", genres, "[]") for n in (0, 1)]
        columns = "export_file string, line_no bigint, id string, title string, release_date string, budget string, revenue string, vote_average string, genres string, production_companies string"
        table = spark.createDataFrame(rows, columns).selectExpr("*", "timestamp'2020-01-01' AS exported_at", "timestamp'2020-01-02' AS landed_at", "'' AS overview")
        table.coalesce(1).write.parquet(f"{folder}/{k}")
    _stamp(folder)
    return folder


def _batches(query):
    query.awaitTermination()
    return sum(x.numInputRows > 0 for x in query.recentProgress)


# One byte is less than any file, so each micro-batch takes one.
WAYS = [({}, 1), ({"batch_bytes": 1}, FILES)]


@pytest.mark.parametrize("limit, batches", WAYS)
def test_landing_files(spark, scratch_dir, limit, batches):
    for k in range(FILES):  # made-up film rows
        os.makedirs(f"{scratch_dir}/feed/{k}")
        with open(f"{scratch_dir}/feed/{k}/movies_metadata.csv", "w") as out:
            out.write(f"id,title\n{k},Film\n")
    _stamp(f"{scratch_dir}/feed")
    query = landing.start_landing_stream(landing.read_landing_stream(spark, f"{scratch_dir}/feed", **limit), f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/sink").select("_batch_id").distinct().count() == batches
    assert sorted(x.id for x in landing.read_landing_rows(spark, f"{scratch_dir}/sink").collect()) == [str(k) for k in range(FILES)]


@pytest.mark.parametrize("limit, batches", WAYS)
def test_latest_pages(spark, scratch_dir, limit, batches):
    for k in range(FILES):  # made-up fetches of one page, the newest first
        row = f"SELECT 'u' AS url, 200 AS status, 'page {k}' AS html, timestamp'2020-01-0{FILES - k}' AS fetched_at"
        spark.sql(row).write.parquet(f"{scratch_dir}/feed/{k}")
    _stamp(f"{scratch_dir}/feed")
    stream = pages.read_snapshot_stream(spark, f"{scratch_dir}/feed", **limit)
    assert _batches(pages.start_latest_pages(stream, f"{scratch_dir}/log", f"{scratch_dir}/ckpt")) == batches
    assert [x.html for x in pages.read_latest_pages(spark, f"{scratch_dir}/log").collect()] == ["page 0"]
