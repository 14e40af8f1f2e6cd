"""Page fetch log and abstract dump operators: current page per URL, paragraphs, abstract choice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import html as H

# A page whose chosen paragraph holds this text is a disambiguation page.
DISAMBIGUATION_MARKER = "may refer to:"
# Dump titles start with this label before the article title.
DUMP_TITLE_LABEL = "Wikipedia: "


def latest_pages(snapshots: DataFrame) -> DataFrame:
    """The current page of each URL: its latest fetch, and whether it succeeded.

    ``max_by`` keeps one fetch per URL per map task before the shuffle, so a
    URL fetched very often never reaches one task whole.
    """
    latest = snapshots.groupBy("url").agg(
        F.max_by(F.struct("status", "html", "fetched_at"), "fetched_at").alias("p")
    )
    return latest.select(
        "url", "p.status", "p.html", "p.fetched_at",
        F.coalesce(F.col("p.status") < 400, F.lit(False)).alias("url_valid"),
    )


def page_paragraphs(pages: DataFrame) -> DataFrame:
    """(url, paragraphs) for pages with a valid status and a body, paragraphs in document order."""
    return (
        pages.where(F.col("url_valid") & F.col("html").isNotNull())
        .select("url", "html")
        .mapInArrow(H.paragraph_batches, "url string, paragraphs array<string>")
    )


def explode_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """One row per paragraph: (url, paragraph_no from 1, text)."""
    return paragraphs.select("url", F.posexplode("paragraphs").alias("pos", "text")).select(
        "url", (F.col("pos") + 1).cast("int").alias("paragraph_no"), "text"
    )


def match_titles(titles: DataFrame, snapshots: DataFrame, marker: str = DISAMBIGUATION_MARKER) -> DataFrame:
    """Judge the page of each (title, url) pair and pick its abstract.

    ``titles`` holds distinct (title, url). The result has one row per input
    pair: ``fetched`` (the URL has a fetch), ``status``, ``url_valid`` and
    ``abstract`` (first paragraph containing the title, case-sensitive). A
    valid page whose abstract contains ``marker`` becomes invalid; invalid
    pages get a null abstract unless the marker made them invalid.
    ``snapshots`` is the raw fetch log. It is first cut to the URLs some
    title needs, then reduced to the current page per URL, once; only the
    valid pages are parsed.
    """
    needed = latest_pages(snapshots.join(titles.select("url").distinct(), "url", "left_semi"))
    parsed = needed.select("url", "status", "url_valid", "html").mapInArrow(
        H.paragraph_batches, "url string, status int, url_valid boolean, paragraphs array<string>"
    )
    judged = (
        titles.join(parsed, "url", "left")
        .withColumn(
            "chosen",
            F.when(
                F.col("url_valid"),
                F.get(F.filter("paragraphs", lambda p: p.contains(F.col("title"))), 0),
            ),
        )
        .withColumn("disambiguation", F.coalesce(F.col("chosen").contains(marker), F.lit(False)))
    )
    return judged.select(
        "title", "url",
        "status",
        (F.coalesce(F.col("url_valid"), F.lit(False)) & ~F.col("disambiguation")).alias("url_valid"),
        F.col("chosen").alias("abstract"),
        "disambiguation",
        F.col("url_valid").isNotNull().alias("fetched"),
    )


def article_title(title: Column) -> Column:
    """The title of a dump doc without the label in front of it."""
    bare = F.substring(title, len(DUMP_TITLE_LABEL) + 1, 1 << 30)
    return F.when(title.startswith(DUMP_TITLE_LABEL), bare).otherwise(title)


def dump_by_url(dump: DataFrame) -> DataFrame:
    """One doc per article URL: the first in the dump (smallest doc_pos)."""
    first = dump.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min_by(F.struct("doc_pos", "title", "abstract"), "doc_pos").alias("d")
    )
    return first.select(
        "url", F.col("d.doc_pos").alias("doc_pos"),
        article_title(F.col("d.title")).alias("article_title"),
        F.col("d.abstract").alias("abstract"),
    )


def file_docs_by_url(docs: DataFrame) -> DataFrame:
    """One doc per article URL over many dump files: smallest path in binary order, then first in the file.

    ``docs`` has ``source_path, doc_no, title, url, abstract``. Each map task keeps one doc for each URL
    before the shuffle, and the order in which files arrive does not matter.
    """
    first = docs.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min_by(F.struct("title", "abstract"), F.struct("source_path", "doc_no")).alias("d")
    )
    return first.select("url", article_title(F.col("d.title")).alias("article_title"), "d.abstract")
