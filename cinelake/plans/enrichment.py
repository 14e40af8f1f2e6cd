"""Attaching article URLs and abstracts to films from the stored fetch log or the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.urls import DEFAULT_PREFIX, title_url
from cinelake.operators import pages as P


def film_urls(films: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """(movie_id, title, url) for every film; a null title gives a null URL."""
    return films.select("movie_id", "title", title_url(F.col("title"), prefix).alias("url"))


def match_films(films: DataFrame, snapshots: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per film: url, whether its page is valid, and the abstract chosen from it.

    ``snapshots`` is the raw fetch log; each URL's current page is its latest fetch.

    The page work runs once per distinct title (films with equal titles share
    a page), and only on pages that some film needs; the result is joined
    back to the films by title.
    """
    urls = film_urls(films, prefix)
    titles = urls.where(F.col("url").isNotNull()).select("title", "url").distinct()
    judged = P.match_titles(titles, snapshots)
    return urls.join(judged.drop("url"), "title", "left").select(
        "movie_id", "title", "url",
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
        "status",
        F.coalesce(F.col("url_valid"), F.lit(False)).alias("url_valid"),
        "abstract",
        F.coalesce(F.col("disambiguation"), F.lit(False)).alias("disambiguation"),
    )


def staging_wiki(matched: DataFrame) -> DataFrame:
    """The staging wiki table: every film with url, url_valid and the chosen abstract."""
    return matched.select("movie_id", "url", "url_valid", "abstract")


def wiki_rows(matched: DataFrame) -> DataFrame:
    """The published wiki table: films whose page is valid."""
    return matched.where(F.col("url_valid")).select("movie_id", "url", "abstract")


def fill_top(top: DataFrame, wiki: DataFrame) -> DataFrame:
    """The top table with url and abstract taken from the wiki rows (k rows, broadcast-safe)."""
    cols = [c for c in top.columns if c not in ("url", "abstract")]
    return top.select(*cols).join(wiki, "movie_id", "left").select(*cols, "url", "abstract")


def failure_reasons(matched: DataFrame) -> DataFrame:
    """Why each film without an abstract got none: the first reason that applies."""
    rows = matched.where(~F.col("url_valid") | F.col("abstract").isNull())
    reason = (
        F.when(F.col("title").isNull(), "no_title")
        .when(~F.col("fetched"), "not_fetched")
        .when(F.col("status").isNull(), "transport_error")
        .when(F.col("status") >= 400, "http_error")
        .when(F.col("disambiguation"), "disambiguation")
        .otherwise("no_matching_paragraph")
    )
    return rows.select("movie_id", "url", "status", reason.alias("reason"))


def doc_abstracts(films: DataFrame, docs: DataFrame, prefix: str = DEFAULT_PREFIX,
                  marker: str = P.DISAMBIGUATION_MARKER) -> DataFrame:
    """Every film's abstract from docs with one row per URL, disambiguation docs left out."""
    kept = docs.select("url", "abstract").where(~F.coalesce(F.col("abstract").contains(marker), F.lit(False)))
    return film_urls(films, prefix).join(kept, "url").select("movie_id", "url", "abstract")


def dump_abstracts(films: DataFrame, dump: DataFrame, prefix: str = DEFAULT_PREFIX,
                   marker: str = P.DISAMBIGUATION_MARKER) -> DataFrame:
    """Every film's abstract from the article dump, disambiguation docs left out."""
    return doc_abstracts(films, P.dump_by_url(dump), prefix, marker)
