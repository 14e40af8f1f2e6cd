"""Loading the compressed article dump, and linking films to articles."""

import gzip
import re
from xml.etree import ElementTree

import pytest

from brute import BruteModel
from cinelake.functions.urls import DEFAULT_PREFIX
from cinelake.operators import pages
from cinelake.operators.articles import link_articles
from cinelake.plans import dump
from cinelake.sinks.publish import TableStore
from cinelake.sources import landing
from compare import rows_of_spark

FILES = "path string, content binary"


def xml(*docs: str) -> bytes:
    return gzip.compress(("<feed>" + "".join(f"<doc>{d}</doc>" for d in docs) + "</feed>").encode())


def first_docs(con) -> dict[str, tuple]:
    """url -> (title, abstract) of its first doc, by parsing every file whole."""
    found = {}
    files = con.execute("SELECT path, content FROM dump_files").fetchall()
    for _, content in sorted(files, key=lambda f: f[0].encode()):
        for doc in ElementTree.fromstring(gzip.decompress(content)).iter("doc"):
            title, url, abstract = (doc.findtext(x) or None for x in ("title", "url", "abstract"))
            if url is not None:
                found.setdefault(url, (title, abstract))
    return found


@pytest.fixture(scope="module")
def brute(sf001):
    return BruteModel(sf001)


def test_dump_refresh_equals_a_plain_load(spark, sf001, brute):
    docs, expected = first_docs(brute.con), set()
    for movie_id, title in brute.sql("SELECT movie_id, title FROM movies WHERE title IS NOT NULL"):
        url = DEFAULT_PREFIX + title.replace(" ", "_")
        if url in docs and "may refer to:" not in (docs[url][1] or ""):
            expected.add((movie_id, url, docs[url][1]))
    got = rows_of_spark(dump.dump_refresh(spark, sf001))
    assert set(got) == expected and max(got.values()) == 1


def test_film_article_links_equal_a_plain_search(spark, sf001, brute):
    def form(text):
        return " ".join(text.lower().split())

    articles = {}
    for url, (title, abstract) in first_docs(brute.con).items():
        if title is not None and "may refer to:" not in (abstract or ""):
            articles.setdefault(form(re.sub("^Wikipedia: ", "", title)), []).append((url.encode(), url, abstract))
    expected = set()
    for movie_id, title, year in brute.sql("SELECT movie_id, title, year FROM movies WHERE title IS NOT NULL"):
        forms = [("year", f"{title} ({year} film)")] * (year is not None) + [("film", f"{title} (film)"), ("plain", title)]
        for kind, text in forms:
            if form(text) in articles:
                expected.add((movie_id, kind, *min(articles[form(text)])[1:]))
                break
    got = rows_of_spark(dump.film_article_links(spark, sf001))
    assert set(got) == expected and {x[1] for x in expected} == {"year", "film", "plain"}


def test_first_doc_wins_in_any_arrival_order_and_a_broken_file_publishes_nothing(spark, scratch_dir):
    # Files made up for the test: two docs share a URL within a file and across files.
    files = [
        ("b.xml.gz", xml("<title>Wikipedia: A</title><url>u/A</url><abstract>late</abstract>")),
        ("a.xml.gz", xml("<title>Wikipedia: A</title><url>u/A</url><abstract> R&amp;B &#233; </abstract><links><l>x</l></links>",
                         "<url>u/A</url><abstract>second</abstract>", "<title>No url</title>", "<url>u/B</url><abstract></abstract>",
                         "<url>u/C</url><abstract>C may refer to:</abstract>")),
        ("c.xml.gz", xml()),
    ]
    films = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, None), (5, "A")], "movie_id long, title string")
    films = films.selectExpr("movie_id", "title")
    store = TableStore(spark, f"{scratch_dir}/store")
    tables = []
    for order in (files, files[::-1]):
        docs = pages.file_docs_by_url(landing.dump_docs(spark.createDataFrame(order, FILES)))
        tables.append(sorted(map(tuple, docs.collect())))
    assert tables[0] == tables[1] == [("u/A", "A", " R&B é "), ("u/B", None, None), ("u/C", None, "C may refer to:")]

    dump.run_dump_refresh(films, spark.createDataFrame(files, FILES), store)
    before = {space: store.current_paths(space) for space in ("staging", "live")}
    for content in (b"no gzip", gzip.compress(b"<feed><doc>"), files[1][1][:-9], gzip.compress(b"")):
        with pytest.raises(Exception):
            dump.run_dump_refresh(films, spark.createDataFrame([*files, ("d.xml.gz", content)], FILES), store)
    assert before == {space: store.current_paths(space) for space in ("staging", "live")}
    assert store.read("staging", "dump_docs").count() == 6


def test_article_links_prefer_forms_and_break_ties_by_url(spark):
    docs = spark.createDataFrame(
        [("u/2", "heat (1995 FILM)", "b"), ("u/1", "Heat  (1995 film)", "a"), ("u/3", "Heat (film)", None), ("u/4", "HEAT", "d"),
         ("u/5", "Up (film)", "Up may refer to: x"), ("u/6", " up ", None), ("u/7", None, "x"), ("u/8", "Café", "c")],
        "url string, article_title string, abstract string")
    films = spark.createDataFrame(
        [(1, "Heat", 1995), (2, "heat", None), (3, "Heat ", 1986), (4, "Up", 2009), (5, None, 2000), (6, "Cafe", 2001), (7, "Heat", 1995)],
        "movie_id long, title string, year int")
    found = {r.movie_id: (r.match_kind, r.url, r.abstract) for r in link_articles(films, docs).collect()}
    assert found == {1: ("year", "u/1", "a"), 7: ("year", "u/1", "a"), 2: ("film", "u/3", None), 3: ("film", "u/3", None), 4: ("plain", "u/6", None)}
