"""Publishing the model over JDBC and fetching the top films' pages live.

Both reach outside the cluster (a database, a web server), so they take the
connection details or the HTTP transport as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import quality
from cinelake.plans import enrichment as E
from cinelake.plans.model import FilmModel
from cinelake.sinks import jdbc
from cinelake.sinks.publish import TableStore
from cinelake.sources import fetch, tables


def relational_publish(spark: SparkSession, folder: str, url: str, properties: dict | None = None) -> DataFrame:
    """Write the seven model tables over JDBC with declared types; returns movies read back."""
    model = FilmModel.from_folder(spark, folder)
    quality.require_empty(model.primary_key_violations(), "primary key check")
    quality.require_empty(model.foreign_key_violations(), "foreign key check")
    top = model.top
    matched = E.match_films(F.broadcast(top.select("movie_id", "title")), tables.page_snapshots(spark, folder))
    wiki = E.wiki_rows(matched)
    jdbc.publish_tables(
        {**model.model_tables(), "movies_top_1000": E.fill_top(top, wiki), "wiki": wiki}, url, properties
    )
    return jdbc.read_table(spark, url, "movies", properties)


def page_fetch_live(spark: SparkSession, folder: str, transport: fetch.Transport = fetch.urllib_transport,
                    store: TableStore | None = None, **options) -> DataFrame:
    """Fetch the article page of every top film over HTTP and store the responses.

    The responses are written and committed as a new fetch log (namespace
    ``fetch``) before anything reads them, because task retries repeat
    requests; the committed rows are returned.
    """
    top = FilmModel.from_folder(spark, folder).top
    fetched = fetch.fetch_pages(E.film_urls(top), transport, **options)
    store = store or TableStore.for_input(spark, folder)
    return store.publish("fetch", {"page_snapshots": fetched})["page_snapshots"]
