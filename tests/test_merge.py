"""Merging film records batch by batch against building the films table from all of them."""

import pytest

from cinelake.plans import merge
from cinelake.plans.model import STAGED_COLUMNS, FilmModel, clean_exports
from cinelake.sinks.publish import TableStore
from cinelake.sources import tables
from compare import diff, rows_of_spark


def film(movie_id, title, genres="[{'id': 5, 'name': 'Art'}]", companies="[]"):
    """A staged film record made up for the test."""
    return movie_id, title, None, None, 2001, None, genres, companies


def staged(spark, *rows):
    return spark.createDataFrame(rows, "id long, title string, budget decimal(18,2), revenue decimal(18,2), year int, "
                                       "vote_average decimal(6,3), genres string, production_companies string")


def test_batches_give_the_table_of_all_records_so_far(spark, sf0001, scratch_dir):
    raw = tables.film_exports(spark, sf0001)
    cleaned = clean_exports(raw, ("line_no",)).checkpoint()
    store = TableStore(spark, scratch_dir)
    for last in range(3):
        merge.merge_films(store, cleaned.where(f"line_no % 3 = {last}").select(*STAGED_COLUMNS).distinct(), buckets=8)
        got = rows_of_spark(merge.read_films(store))
        want = rows_of_spark(FilmModel(spark, cleaned.where(f"line_no % 3 <= {last}")).movies)
        assert got == want, diff(got, want)


def test_a_batch_rewrites_only_the_buckets_of_its_films(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    merge.merge_films(store, staged(spark, *(film(k, f"Film {k}") for k in range(50))), buckets=16)
    before = store.current_paths(merge.MERGED)
    # A new text that sorts first moves the combination id of every film, but only one film's bucket is rewritten.
    merge.merge_films(store, staged(spark, film(100, "New", "[{'id': 4, 'name': 'War'}]")), buckets=16)
    after = store.current_paths(merge.MERGED)
    assert sum(after[x] != before.get(x) for x in after if x.startswith("films/")) == 1
    ids = {r.movie_id: r.genres_combinations_id for r in merge.read_films(store).collect()}
    assert ids == {**dict.fromkeys(range(50), 2), 100: 1}
    # Records seen before leave the texts alone.
    merge.merge_films(store, staged(spark, film(100, "New", "[{'id': 4, 'name': 'War'}]")), buckets=16)
    assert store.current_paths(merge.MERGED)["list_texts"] == after["list_texts"]
    assert merge.read_films(store).count() == 51


def test_key_violations_leave_the_table_alone(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert merge.read_films(store).count() == 0
    merge.merge_films(store, staged(spark, film(None, "No id", None, None)))
    assert merge.read_films(store).count() == 0
    merge.merge_films(store, staged(spark, film(1, "One")))
    bad = [film(1, "Other"), film(2, "Two", "[{'id': 5, 'name': 'Another name'}]"),
           film(2, "Two", "[{'id': 7, 'name': 'Twice'}, {'id': 7, 'name': 'Twice'}]"), film(2, "Two", "[{'id': None, 'name': 'No id'}]")]
    for row in bad:
        with pytest.raises(Exception, match="conflicting versions|primary key check"):
            merge.merge_films(store, staged(spark, row, film(3, "Three")))
        assert [r.title for r in merge.read_films(store).collect()] == ["One"]
