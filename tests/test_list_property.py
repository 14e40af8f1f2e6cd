"""Random Python list literals through the whole Spark parse path (JVM fast path and fallback)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelake.operators import nested

ids = st.one_of(
    st.integers(-(2**31), 2**31 - 1), st.integers(2**31, 2**40), st.booleans(), st.none(),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=3),
)
names = st.one_of(st.text(max_size=10), st.none(), st.integers(0, 9))
element = st.one_of(
    st.fixed_dictionaries({"id": ids, "name": names}),
    st.fixed_dictionaries({"name": names, "id": ids}),
    st.fixed_dictionaries({"name": names}),
    st.fixed_dictionaries({"id": ids, "name": names, "extra": st.lists(st.integers(), max_size=2)}),
    st.none(), st.integers(), st.text(max_size=4),
)
cell = st.one_of(st.lists(element, max_size=5), st.booleans(), st.fixed_dictionaries({"id": ids}))


def expected(value):
    if not isinstance(value, list):
        return None
    out = []
    for e in value:
        if isinstance(e, dict):
            i = e.get("id")
            i = i if type(i) is int and -(2**31) <= i < 2**31 else None
            n = e.get("name") if isinstance(e.get("name"), str) else None
            out.append((i, n))
    return tuple(out)


def _utf8_safe(value) -> bool:
    try:
        repr(value).encode("utf-8")
        return True
    except UnicodeEncodeError:
        return False


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(cell, min_size=20, max_size=60))
def test_generated_literals(spark, values):
    values = [v for v in values if _utf8_safe(v)]
    texts = {repr(v): expected(v) for v in values}
    df = spark.createDataFrame([(t,) for t in texts], "genres string")
    cells = nested.stack_list_cells(df, ("genres",))
    parsed = nested.parse_texts(nested.distinct_texts(cells)).collect()
    got = {r["text"]: (None if r["items"] is None else tuple((x["id"], x["name"]) for x in r["items"])) for r in parsed}
    assert all(r["is_literal"] for r in parsed)
    for text, want in texts.items():
        if text in ("", "NA", "None"):
            continue
        assert got[text] == want, text
