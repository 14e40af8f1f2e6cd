"""Cleaning, literal-list, HTML and URL helpers on small made-up rows, odd values included."""

import ast
import urllib.parse
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.functions import cleaning as C
from cinelake.functions import literals
from cinelake.functions.html import PAGES_AT_ONCE, paragraph_batches, paragraphs
from cinelake.functions.urls import DEFAULT_PREFIX, percent_encoded_url, title_url


def test_cleaning_expressions(spark):
    rows = [
        ("862", "862", "1995-10-30", "862"), ("862.0", "862.0", "1", "0.0"), ("862.5", "862.5", "0.5", "abc"),
        ("6e2", "6e2", "-x", "7.25"), ("1997-08-20", "/poster.jpg", None, "NA"), ("NA", "0.125", "2010", ""),
        ("99999999999999999999", "1e400", "2020-01-01", "10.0005"), (" 5", "-0.015", "+1999-1", "nan"),
    ]
    df = spark.createDataFrame(rows, "id string, amount string, date string, rating string")
    cell = {c: C.null_missing(F.col(c)) for c in df.columns}
    out = df.select(
        C.integral_id(cell["id"]).alias("id"),
        C.lenient_decimal(cell["amount"], C.AMOUNT_TYPE).alias("amount"),
        C.release_year(cell["date"]).alias("year"),
        C.lenient_decimal(cell["rating"], C.RATING_TYPE).alias("rating"),
    ).collect()
    assert [r["id"] for r in out] == [862, 862, None, 600, None, None, None, None]
    assert [r["amount"] for r in out] == [
        Decimal("862.00"), Decimal("862.00"), Decimal("862.50"), Decimal("600.00"), None,
        Decimal("0.13"), None, Decimal("-0.02"),
    ]
    assert [r["year"] for r in out] == [1995, 1, None, None, None, 2010, 2020, 1999]
    assert [r["rating"] for r in out] == [
        Decimal("862.000"), Decimal("0.000"), None, Decimal("7.250"), None, None, Decimal("10.001"), None,
    ]


def _exact_ratio(b: Decimal, r: Decimal):
    if r == 0:
        return None
    q = (b / r).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP")
    return q


def test_ratio_rounding_is_exact(spark):
    cases = [("300", "100"), ("1", "32"), ("499999", "10000000000"), ("3", "20000"), ("0", "50"),
             ("500", "0"), ("-1", "3"), ("2", "-3"), ("1", "7"), ("123456789.99", "0.07")]
    df = spark.createDataFrame(cases, "b string, r string").select(
        F.col("b").cast("decimal(18,2)").alias("b"), F.col("r").cast("decimal(18,2)").alias("r")
    )
    got = df.select("b", "r", C.budget_revenue_ratio(F.col("b"), F.col("r")).alias("x")).collect()
    from decimal import localcontext
    with localcontext() as ctx:
        ctx.prec = 60
        for row in got:
            assert row["x"] == _exact_ratio(row["b"], row["r"]), row


def test_ratio_overflow_fails(spark):
    import pytest

    df = spark.createDataFrame([("1000000000000000", "1")], "b string, r string").select(
        C.budget_revenue_ratio(F.col("b").cast("decimal(18,2)"), F.col("r").cast("decimal(18,2)")).alias("x")
    )
    with pytest.raises(Exception, match="overflow"):
        df.collect()


# Made-up list cells covering the exporter's shapes and broken ones.
CELLS = [
    "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'Comedy'}]",
    "[{'name': \"O'Hara Films\", 'id': 11}, {'name': 'North Reel', 'id': 10}]",
    "[{'name': 'Caf\\xe9 Films', 'id': 12}]",
    "[{'id':101,'name':'Drama'}]",
    "[]", "False", "0.0", "{'name': 'Lone', 'id': 13}",
    "[{'id': 101, 'name': 'Drama'},",
    "__import__('os').getcwd()",
    "[None, {'id': 1, 'name': 'x',},]",
    "[{'name': 'x'}]", "[{'id': '7', 'name': 'Seven'}]", "[{'id': 3.0, 'name': 'Float'}]",
    "[{'id': 99999999999, 'name': 'Big'}]", "[{'id': 1, 'name': 'A'}, {'id': 1, 'name': 'A'}]",
    "[{'id': 007, 'name': 'Zero'}]", "[{'id': 5, 'name': '\\u5149'}]", "[(1, 2)]", "[1 + 2]",
    "[{'id': -4, 'name': 'Neg'}]", "[{'id': True, 'name': 'Bool'}]",
]


def _brute(text):
    try:
        tree = ast.parse(text.lstrip(" \t"), mode="eval")
    except SyntaxError:
        return False, None
    for node in ast.walk(tree):
        if isinstance(node, (ast.Tuple, ast.Set, ast.BinOp, ast.Call, ast.Name, ast.Attribute)):
            return False, None
    value = ast.literal_eval(tree)
    if not isinstance(value, list):
        return True, None
    out = []
    for e in value:
        if isinstance(e, dict):
            i = e.get("id")
            i = i if type(i) is int and -(2**31) <= i < 2**31 else None
            n = e.get("name") if isinstance(e.get("name"), str) else None
            out.append((i, n))
    return True, out


def test_literal_parser_matches_brute_force():
    for text in CELLS:
        ok, items = literals.parse_list_literal(text)
        want_ok, want = _brute(text)
        assert ok == want_ok, text
        assert (None if items is None else [(i["id"], i["name"]) for i in items]) == want, text


def test_fast_path_agrees_with_parser(spark):
    df = spark.createDataFrame([(t,) for t in CELLS], "text string")
    got = df.select(
        "text", literals.is_strict_list(F.col("text")).alias("strict"), literals.strict_items(F.col("text")).alias("items")
    ).collect()
    strict_texts = 0
    for row in got:
        if not row["strict"]:
            continue
        strict_texts += 1
        _, items = literals.parse_list_literal(row["text"])
        assert [(i["id"], i["name"]) for i in row["items"]] == [(i["id"], i["name"]) for i in items], row["text"]
    assert strict_texts >= 4


name_chars = st.text(alphabet=st.characters(blacklist_characters="'\\\"", blacklist_categories=("Cs", "Cc")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**9) + 1, 10**9 - 1), name_chars), max_size=6), st.booleans())
def test_fast_path_property(elements, name_first):
    parts = []
    for i, n in elements:
        parts.append(f"{{'name': '{n}', 'id': {i}}}" if name_first else f"{{'id': {i}, 'name': '{n}'}}")
    text = "[" + ", ".join(parts) + "]"
    ok, items = literals.parse_list_literal(text)
    assert ok and [(x["id"], x["name"]) for x in items] == elements


def test_html_paragraphs():
    assert paragraphs("<p>Intro.</p><p><i>Blue Harbor</i> is a film &amp; a play.</p>") == [
        "Intro.", "Blue Harbor is a film & a play."]
    assert paragraphs('<script>var t="<p>Night Bus</p>";</script><p>Night Bus runs.<br><p>Next.</p>') == [
        "Night Bus runs.", "Next."]
    assert paragraphs("<div><p>a<ul><li>x</li></ul><p>b&#160;c</div><p>d") == ["a", "b\xa0c", "d"]
    assert paragraphs("<p>one<!-- <p>hidden</p> --> two</p><style>p{}</style>") == ["one two"]
    assert paragraphs("<p>x</p></p>") == ["x", ""]
    assert paragraphs("<p>  keep  spaces </p>") == ["  keep  spaces "]
    assert paragraphs("<noscript><p>no</p></noscript><template><p>t</p></template><p>yes</p>") == ["no", "yes"]
    assert paragraphs("<ul><li><p>in item</li></ul><p>after") == ["in item", "after"]
    assert paragraphs(None) is None


@pytest.mark.parametrize("page, expected", [
    ("<span><p>a</span> b</p>", ["a b"]),
    ("<b><p>one</b> <span>x</span> two</p>", ["one x two"]),
    ("<table><tr><td><p>a<td>b</table>", ["a"]),
    ("<title><p>x</title>", []),
    ("<textarea><p>x</p></textarea>", []),
    ("<p>a<p/>b", ["a", "b"]),
    ("<p>a<button><p>b</p></button>c</p>", ["abc", "b"]),
    ("<noscript><p>n</p></noscript>", ["n"]),
    ("<div><p>a</div>b", ["a"]),
    ("<h2><p>a</h3>b", ["a"]),
    ("<p>a<h1>b<h2>c<p>d", ["a", "d"]),
    ("<table><tr><td><p>x</p></td></tr><p>y</p></table>", ["y", "x"]),
    ("<table><div><p>a</p></div><tr><td><p>b</table>", ["a", "b"]),
    ("<table><tr><td><table><p>i</p></table><p>j</table><p>k", ["i", "j", "k"]),
    ("<table></p><tr><td><p>q</table>", ["", "q"]),
    ("<p>a<plaintext><p>b", ["a"]),
    ("<!DOCTYPE html><p>a<table><tr><td>b</table>c", ["a"]),
    ("<p>a<table>z<tr><td>b</table>c", ["azbc"]),
    ("<p>a</body>b", ["ab"]),
    ("<b><p>x</b>y</p>z", ["xy"]),
    ("<select><p>x</select><p>y", ["y"]),
    ("<ul><li><p>a<li><p>b</ul>", ["a", "b"]),
    ("<div><p>a</section>b</div>c", ["ab"]),
    ("<table>" + "<p>x" * 20_000, ["x"] * 20_000),
    ("<div>" * 20_000 + "<p>x", ["x"]),
])
def test_paragraphs_of_unusual_pages(page, expected):
    assert paragraphs(page) == expected


def test_urls_match_standard_encoding(spark):
    titles = ["Blue Harbor", "Who Knew?", " Outer ", "Café #1 & Co", "光 Light", "a~b-c.d_e", None, "Double  space"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = df.select(title_url(F.col("title")).alias("u"), percent_encoded_url(F.col("title")).alias("p")).collect()
    for t, row in zip(titles, got):
        if t is None:
            assert row["u"] is None and row["p"] is None
            continue
        assert row["u"] == DEFAULT_PREFIX + t.replace(" ", "_")
        assert row["p"] == DEFAULT_PREFIX + urllib.parse.quote(t.replace(" ", "_"), safe="-._~")


def test_large_batches_are_parsed_a_few_rows_at_a_time():
    pages = pa.RecordBatch.from_pydict({"url": [str(k) for k in range(1000)], "html": [f"<p>Page {k}" for k in range(1000)]})
    found = list(paragraph_batches([pages]))
    assert max(x.num_rows for x in found) == PAGES_AT_ONCE
    assert [x for part in found for x in part.column("paragraphs").to_pylist()] == [[f"Page {k}"] for k in range(1000)]
    cells = pa.RecordBatch.from_pydict({"text": [f"[{{'id': {k}}}]" for k in range(2500)]})
    found = list(literals.parse_batches([cells]))
    assert max(x.num_rows for x in found) == literals.CELLS_AT_ONCE
    assert [x[0]["id"] for part in found for x in part.column("items").to_pylist()] == list(range(2500))
