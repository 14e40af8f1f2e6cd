"""Jobs on the downloaded article dump: load it from compressed XML files and give films their articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import pages as P
from cinelake.operators.articles import link_articles
from cinelake.plans import enrichment as E
from cinelake.plans.jobs import LIVE, STAGING
from cinelake.plans.model import FilmModel
from cinelake.sinks.publish import TableStore
from cinelake.sources import landing, tables


def run_dump_load(files: DataFrame, store: TableStore) -> DataFrame:
    """Read every doc of the dump files into the staging table ``dump_docs``; returns the committed rows.

    One unreadable file fails the load before its commit, so the previous tables stay.
    """
    return store.publish(STAGING, {"dump_docs": landing.dump_docs(files)})["dump_docs"]


def run_dump_refresh(films: DataFrame, files: DataFrame, store: TableStore) -> DataFrame:
    """Load the dump and publish ``film_dump_abstracts``, the abstract of each film whose URL has a doc.

    ``films`` has ``movie_id`` and ``title``. Disambiguation docs give their films no row.
    """
    docs = P.file_docs_by_url(run_dump_load(files, store))
    return store.publish(LIVE, {"film_dump_abstracts": E.doc_abstracts(films, docs)})["film_dump_abstracts"]


def dump_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the downloaded article dump and publish an abstract for every film that has one in it."""
    films = FilmModel.from_folder(spark, folder).movies.select("movie_id", "title")
    return run_dump_refresh(films, tables.dump_files(spark, folder), TableStore.for_input(spark, folder))


def film_article_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each film's own article, found by its title with a year, with ``film`` or alone."""
    films = FilmModel.from_folder(spark, folder).movies.select("movie_id", "title", "year")
    docs = P.file_docs_by_url(landing.dump_docs(tables.dump_files(spark, folder)))
    return link_articles(films, docs)
