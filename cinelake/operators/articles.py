"""Matching films to articles by ranked forms of their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.pages import DISAMBIGUATION_MARKER


def comparable_title(title: Column) -> Column:
    """The title in lower case, without outer white space and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(title, r"(?U)\s+", " ")))


def link_articles(films: DataFrame, docs: DataFrame, marker: str = DISAMBIGUATION_MARKER) -> DataFrame:
    """The article of each film: ``movie_id, match_kind, url, abstract``.

    ``films`` has ``movie_id, title, year``, ``docs`` has ``url, article_title, abstract`` with one row per
    URL. An article titled ``T (Y film)`` is preferred to ``T (film)`` and that to ``T``; ``match_kind`` is
    ``year``, ``film`` or ``plain``. Of several articles with the same title the smallest URL is taken. Docs
    without a title and disambiguation pages are no articles; films without a title or match are left out.

    Articles are reduced to one per title and films to distinct (title, year) pairs first, so the join meets
    each title form once, however many films or articles share it.
    """
    article = docs.where(F.col("article_title").isNotNull() & ~F.coalesce(F.col("abstract").contains(marker), F.lit(False)))
    article = article.groupBy(comparable_title(F.col("article_title")).alias("form")).agg(
        F.min_by(F.struct("url", "abstract"), "url").alias("article")
    )
    named = films.where(F.col("title").isNotNull()).select(
        "movie_id", comparable_title(F.col("title")).alias("name"), F.coalesce(F.col("year").cast("string"), F.lit("")).alias("made")
    )

    def form(place: int, kind: str, *qualifier: Column) -> Column:
        text = F.trim(F.concat("name", *qualifier))
        return F.struct(F.lit(place).alias("place"), F.lit(kind).alias("match_kind"), text.alias("form"))

    dated = F.when(F.col("made") != "", form(0, "year", F.lit(" ("), F.col("made"), F.lit(" film)")))
    forms = F.array_compact(F.array(dated, form(1, "film", F.lit(" (film)")), form(2, "plain")))
    tried = named.select("name", "made").distinct().select("name", "made", F.inline(forms))
    best = tried.join(article, "form").groupBy("name", "made").agg(
        F.min_by(F.struct("match_kind", "article"), "place").alias("best")
    )
    return named.join(best, ["name", "made"]).select("movie_id", "best.match_kind", "best.article.url", "best.article.abstract")
