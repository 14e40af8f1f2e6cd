"""Film identities against a comparison of all pairs of titles."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cinelake.operators import components
from cinelake.operators.identity import _spellings, same_films
from cinelake.plans import catalog
from compare import rows_of_spark
from test_catalog import plain_terms

COLUMNS = "source string, movie_id long, title string, year int"


def one_letter_apart(a, b):
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        other = [(x, y) for x, y in zip(a, b) if x != y]
        return len(other) == 1 and all(x.isalpha() for x in other[0])
    short, long = sorted((a, b), key=len)
    return any(c.isalpha() and long[:k] + long[k + 1 :] == short for k, c in enumerate(long))


def plain_groups(rows):
    group = {(source, k): {(source, k)} for source, k, _, _ in rows if k is not None}

    def join(a, b):
        if group[a] is not group[b]:
            group[a] |= group[b]
            for film in group[b]:
                group[film] = group[a]

    holders = defaultdict(lambda: defaultdict(list))
    for source, k, title, year in rows:
        name = " ".join(plain_terms(title))
        if k is not None and name and year is not None:
            holders[year][name].append((source, k))
    for names in holders.values():
        for films in names.values():
            for film in films:
                join(films[0], film)
        for a, b in combinations(names, 2):
            if one_letter_apart(a, b):
                join(names[a][0], names[b][0])
    return Counter((*film, *min(found), len(found)) for film, found in group.items())


def test_spellings_made_up_for_the_test(spark):
    titles = [
        ("The Harbour", 2000), ("the harbor!", 2000), ("The  Harbor", 2001), ("The Herbor", 2000), ("Rocket 2", 2000), ("Rocket 3", 2000),
        ("Rockets 2", 2000), ("Seventh", 1990), ("Seventh", 1990), ("Sevenths", 1990), ("abcdefgh", 1), ("abcdefghi", 1), ("xabcdefgh", 1),
        ("abcdXefgh1", 2), ("abcdYefgh1", 2), ("abcdefXgh1", 2), ("???", 5), ("!", 5), (None, 5), ("No year here", None), ("No year here", None),
        ("Café del Mar", 7), ("CAFÉ-DEL-MAR", 7), ("Cafe del Mar", 7), ("x a bcdefgh", 8), ("x bcdefgh", 8), ("漢字漢字漢字漢字", 9), ("漢字漢字漢字漢漢", 9),
    ]
    rows = [("exports" if k % 3 else "landing", k // 2 * 2 if k > 24 else k, *x) for k, x in enumerate(titles)]
    rows += [("exports", 100, "The Harbour", 2000), ("exports", 100, "Rocket 2", 2000), ("landing", None, "Rocket 2", 2000), ("landing", -5, "Another one", 3)]
    rows += [("exports", k, "Everywhere", 4) for k in range(200, 500)] + rows[:3]
    assert rows_of_spark(same_films(spark.createDataFrame(rows, COLUMNS).repartition(5))) == plain_groups(rows)
    assert same_films(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identities_of_the_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in catalog.film_names(spark, path).distinct().collect()]
    expected = plain_groups(rows)
    assert rows_of_spark(catalog.film_identities(spark, path)) == expected
    assert any(films > 1 for *_, films in expected)


def test_components_of_a_long_path_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 99), (99, 98), (7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert dict(found) == {k: 0 for k in range(41)} | {98: 98, 99: 98, 100: 98} and len(found) == 44


def test_each_title_has_one_short_form_for_each_letter(spark):
    forms = spark.range(1).select(F.inline(_spellings(F.lit(1999), F.lit("rocket 2 moon")))).collect()
    assert sorted(x.place for x in forms) == [0, 1, 2, 3, 4, 5, 6, 10, 11, 12, 13]
    assert {len(x.form) for x in forms} == {16}
