"""Page matching and enrichment on made-up pages, and against a brute-force pass over the fetch log."""

import datetime as dt

from cinelake.functions.html import paragraphs
from cinelake.functions.urls import DEFAULT_PREFIX
from cinelake.operators import pages as P
from cinelake.plans import enrichment as E
from cinelake.plans import reports
from compare import duck

T0 = dt.datetime(2026, 1, 1)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, status int, html string, fetched_at timestamp")


def test_golden_pages(spark):
    # Made-up films and pages covering each outcome of the abstract choice.
    films = spark.createDataFrame(
        [(1, "Blue Harbor"), (2, "Salt, Stone"), (3, "Echo"), (4, "Who Knew?"), (5, "Night Bus"),
         (6, "Twin"), (7, "Short Row"), (8, None)],
        "movie_id bigint, title string",
    )

    def u(suffix):
        return DEFAULT_PREFIX + suffix

    snaps = _pages(spark, [
        (u("Blue_Harbor"), 503, None, T0),
        (u("Blue_Harbor"), 200, "<p>Intro.</p><p><i>Blue Harbor</i> is a film &amp; a play.</p><p>Blue Harbor again.</p>", T0 + dt.timedelta(1)),
        (u("Salt,_Stone"), 200, "<p>salt, stone in lower case.</p>", T0),
        (u("Echo"), 200, "<p><b>Echo</b> may refer to:</p>", T0),
        (u("Who_Knew?"), 404, "<p>Who Knew? is missing.</p>", T0),
        (u("Night_Bus"), 200, '<script>var t="<p>Night Bus</p>";</script><p>Night Bus runs.<br><p>Next.</p>', T0),
        (u("Twin"), 200, "<p>Twin may also refer to:</p>", T0 + dt.timedelta(2)),
        (u("Twin"), None, None, T0),
    ])
    matched = E.match_films(films, snaps)
    staged = {r["movie_id"]: (r["url_valid"], r["abstract"]) for r in E.staging_wiki(matched).collect()}
    assert staged == {
        1: (True, "Blue Harbor is a film & a play."), 2: (True, None), 3: (False, "Echo may refer to:"),
        4: (False, None), 5: (True, "Night Bus runs."), 6: (True, "Twin may also refer to:"),
        7: (False, None), 8: (False, None),
    }
    wiki = {r["movie_id"] for r in E.wiki_rows(matched).collect()}
    assert wiki == {1, 2, 5, 6}
    reasons = {r["movie_id"]: r["reason"] for r in E.failure_reasons(matched).collect()}
    assert reasons == {2: "no_matching_paragraph", 3: "disambiguation", 4: "http_error",
                       7: "not_fetched", 8: "no_title"}


def test_page_paragraphs_match_helper(spark, sf001):
    got = {(r["url"], r["paragraph_no"]): r["text"] for r in reports.page_paragraphs(spark, sf001).collect()}
    con = duck(sf001)
    latest = con.execute(reports.PAGE_LATEST_SQL).fetchall()
    want = {}
    for url, status, html, _, valid in latest:
        if valid and html is not None:
            for i, text in enumerate(paragraphs(html), 1):
                want[(url, i)] = text
    assert got == want


def test_film_pages_all_brute_force(spark, sf001):
    con = duck(sf001)
    latest = {r[0]: r for r in con.execute(reports.PAGE_LATEST_SQL).fetchall()}
    films = con.execute(reports.TITLE_URLS_SQL).fetchall()
    want = {}
    for movie_id, title, url in films:
        page = latest.get(url)
        if title is None or page is None or not page[4]:
            continue
        chosen = next((p for p in paragraphs(page[2]) or [] if title in p), None)
        if chosen is not None and "may refer to:" in chosen:
            continue
        want[movie_id] = (url, chosen)
    got = {r["movie_id"]: (r["url"], r["abstract"]) for r in reports.film_pages_all(spark, sf001).collect()}
    assert got == want


def test_enriched_top_is_filled_from_wiki(spark, sf001):
    top = reports.movies_top_1000_enriched(spark, sf001)
    wiki = {r["movie_id"]: (r["url"], r["abstract"]) for r in reports.wiki_table(spark, sf001).collect()}
    rows = top.collect()
    assert len(rows) == 1000
    for r in rows:
        assert (r["url"], r["abstract"]) == wiki.get(r["movie_id"], (None, None))


def test_dump_title_label_removed(spark):
    dump = spark.createDataFrame(
        [(1, "Wikipedia: Echo", "u1", "First."), (2, "Wikipedia: Echo", "u1", "Second."), (3, "Plain", "u2", "")],
        "doc_pos bigint, title string, url string, abstract string",
    )
    got = sorted(tuple(r) for r in P.dump_by_url(dump).collect())
    assert got == [("u1", 1, "Echo", "First."), ("u2", 3, "Plain", "")]


def test_abstract_source_agreement(spark, sf001):
    pages = {r["movie_id"]: r for r in reports.film_pages_all(spark, sf001).collect() if r["abstract"] is not None}
    dump = {r["movie_id"]: r["abstract"] for r in reports.film_abstracts_from_dump(spark, sf001).collect() if r["abstract"]}
    want = {m: (pages[m]["url"], pages[m]["abstract"], dump[m], pages[m]["abstract"] == dump[m]) for m in pages.keys() & dump.keys()}
    got = {r["movie_id"]: (r["url"], r["page_abstract"], r["dump_abstract"], r["same_text"])
           for r in reports.abstract_source_agreement(spark, sf001).collect()}
    assert got == want
