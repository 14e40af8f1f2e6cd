"""Landing files: catalog, members, CSV and XML reading, on made-up archives and the stored table."""

import csv
import datetime as dt
import gzip
import io
import zipfile

import pytest

from cinelake.plans import landing as L
from cinelake.sources import landing
from compare import duck

# A made-up film CSV with quoted newlines, doubled quotes, a short row, NA tokens and junk.
FILM_CSV = (
    'adult,budget,genres,id,original_language,overview,production_companies,release_date,revenue,title,vote_average\n'
    'False,300,"[{\'id\': 1, \'name\': \'Drama\'}]",1,en,"two\nlines","[{\'name\': \'North Reel\', \'id\': 10}]",1995-10-30,100,Blue Harbor,7.5\n'
    'False,1,"[{\'id\': 2, \'name\': \'Comedy\'}]",2,en,"say ""hi""","[{\'name\': ""O\'Hara Films"", \'id\': 11}]",2001-01-05,32,"Salt, Stone",6.0\n'
    'False,abc,[],3,en,,[],,0, Spaced ,NA\n'
    '7,Short Row\n'
)


def _files(spark, entries):
    rows = [(p, dt.datetime(2026, 1, i + 1), len(c), bytearray(c)) for i, (p, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _rows(df):
    return sorted((tuple(r)[2:] for r in df.collect()), key=lambda t: t[0])


def test_packaging_gives_identical_rows(spark):
    data = FILM_CSV.encode()
    plain = _files(spark, [("a/movies_metadata.csv", data)])
    gz = _files(spark, [("b/movies_metadata.csv.gz", gzip.compress(data))])
    zipped = _files(spark, [("c/export.zip", _zip([("movies_metadata.csv", data), ("credits.csv", b"x\n")]))])
    nested = _files(spark, [("d/export.zip", _zip([("movies/movies_metadata.csv", data), ("notes.txt", b"n")]))])
    outputs = [_rows(landing.film_rows(f)) for f in (plain, gz, zipped, nested)]
    assert outputs[0] == outputs[1] == outputs[2] == outputs[3]
    rows = outputs[0]
    assert len(rows) == 4
    assert rows[0][1:3] == ("1", "Blue Harbor") and rows[1][2] == "Salt, Stone"
    assert rows[2][2] == " Spaced " and rows[2][6] == "NA" and rows[2][3] is None and rows[2][4] == "abc"
    # The header is alphabetical, so the two fields of the short row are adult and budget.
    assert rows[3][1:] == (None, None, None, "Short Row", None, None, None, None)


def test_members_and_catalog(spark):
    data = FILM_CSV.encode()
    files = _files(spark, [
        ("x/movies_metadata.csv.gz", gzip.compress(data)),
        ("x/export.zip", _zip([("movies/movies_metadata.csv", data), ("dir/", b""), ("notes.txt", b"n")])),
        ("x/README.txt", b"readme"), ("x/plain.csv", b"a,b\n"), ("x/noext", b""),
    ])
    cat = {r["path"]: (r["name"], r["extension"], r["action"]) for r in landing.catalog(files).collect()}
    assert cat["x/movies_metadata.csv.gz"] == ("movies_metadata.csv.gz", "gz", "gunzip")
    assert cat["x/README.txt"][2] == "skip" and cat["x/noext"] == ("noext", "", "reject")
    with pytest.raises(landing.LandingRejected):
        landing.checked_catalog(files)
    for reader in (landing.members, landing.film_rows, landing.abstract_docs):
        with pytest.raises(Exception, match="unknown suffix: x/noext"):
            reader(files).collect()
    files = files.where("path != 'x/noext'")
    members = {(r["source_path"], r["member_name"]): (r["base_name"], r["member_length"]) for r in landing.members(files).collect()}
    assert members == {
        ("x/movies_metadata.csv.gz", "movies_metadata.csv"): ("movies_metadata.csv", len(data)),
        ("x/export.zip", "movies/movies_metadata.csv"): ("movies_metadata.csv", len(data)),
        ("x/export.zip", "notes.txt"): ("notes.txt", 1),
        ("x/plain.csv", "plain.csv"): ("plain.csv", 4),
    }


def test_upper_case_suffix_is_rejected(spark):
    files = _files(spark, [("x/EXPORT.ZIP", _zip([("movies_metadata.csv", b"id\n1\n")]))])
    with pytest.raises(landing.LandingRejected):
        L.run_landing_ingest(spark, files, None)


def test_xml_docs(spark):
    # Made-up abstract dump with entities, an empty child and a missing child.
    xml = (
        "<feed><doc><title>Wikipedia: Echo</title><url>https://wiki.example.org/wiki/Echo</url>"
        "<abstract>Echo &amp; more</abstract><links><sublink><anchor>a</anchor></sublink></links></doc>"
        "<doc><title>Wikipedia: Twin</title><url>u2</url><abstract></abstract></doc>"
        "<doc><title> Spaced </title></doc></feed>"
    ).encode()
    files = _files(spark, [("d/abstracts.xml.gz", gzip.compress(xml)), ("d/other.xml", xml)])
    got = sorted(tuple(r) for r in landing.abstract_docs(files).collect())
    assert got == sorted([
        (p, 1, "Wikipedia: Echo", "https://wiki.example.org/wiki/Echo", "Echo & more") for p in ("d/abstracts.xml.gz", "d/other.xml")
    ] + [(p, 2, "Wikipedia: Twin", "u2", None) for p in ("d/abstracts.xml.gz", "d/other.xml")]
      + [(p, 3, " Spaced ", None, None) for p in ("d/abstracts.xml.gz", "d/other.xml")])


def test_very_long_fields(spark):
    # Made-up CSV whose overview field is longer than the csv module's default limit.
    long_text = "x" * 300_000
    data = f'id,title,overview\n1,"Long","{long_text}"\n2,Short,y\n'.encode()
    rows = sorted(tuple(r)[2:5] for r in landing.film_rows(_files(spark, [("l/movies_metadata.csv", data)])).collect())
    assert rows == [(1, "1", "Long"), (2, "2", "Short")]


def test_doc_numbers_run_across_members(spark):
    # Made-up archive with two XML members.
    one = b"<feed><doc><title>A</title></doc></feed>"
    two = b"<feed><doc><title>B</title></doc><doc><title>C</title></doc></feed>"
    files = _files(spark, [("z/abstracts.zip", _zip([("a.xml", one), ("b.xml", two)]))])
    got = sorted((r["doc_no"], r["title"]) for r in landing.abstract_docs(files).collect())
    assert got == [(1, "A"), (2, "B"), (3, "C")]


def test_film_rows_match_python_csv(spark, sf001):
    con = duck(sf001)
    stored = con.execute("SELECT path, content FROM landing_files").fetchall()
    want = []
    for path, content in stored:
        members = []
        if path.endswith(".zip"):
            z = zipfile.ZipFile(io.BytesIO(content))
            members = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        elif path.endswith(".gz"):
            members = [(path.rsplit("/", 1)[-1][:-3], gzip.decompress(content))]
        elif path.endswith(".csv"):
            members = [(path.rsplit("/", 1)[-1], content)]
        for name, data in members:
            if name.rsplit("/", 1)[-1] != "movies_metadata.csv":
                continue
            records = list(csv.reader(io.StringIO(data.decode("utf-8"), newline="")))
            header = records[0]
            for n, rec in enumerate([r for r in records[1:] if r], 1):
                cells = dict(zip(header, rec))
                want.append((path, name, n) + tuple(cells.get(f) or None for f in landing.FILM_FIELDS))
    got = [tuple(r) for r in L.landing_film_rows(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_read_landing_folder_matches_table(spark, sf001, scratch_dir):
    import os

    con = duck(sf001)
    for path, content in con.execute("SELECT path, content FROM landing_files").fetchall():
        target = os.path.join(scratch_dir, "landing", path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(content)
    files = landing.read_landing_folder(spark, os.path.join(scratch_dir, "landing"))
    got = sorted(tuple(r) for r in landing.film_rows(files).collect())
    want = sorted(tuple(r) for r in L.landing_film_rows(spark, sf001).collect())
    assert got == want


def test_landing_refresh_publishes_enriched_top(spark, sf001):
    rows = L.landing_refresh(spark, sf001).collect()
    assert 0 < len(rows) <= 1000
    assert {"url", "abstract", "budget_revenue_ratio"} <= set(rows[0].asDict())


def test_members_of_one_archive_are_read_by_several_tasks(spark):
    from pyspark.sql import functions as F

    data = FILM_CSV.encode()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for k in range(12):
            method = (zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED, zipfile.ZIP_BZIP2)[k % 3]
            z.writestr(f"part {k}/movies_metadata.csv", data, compress_type=method)
        z.writestr("credits.csv", b"x")
    files = _files(spark, [("a.zip", buffer.getvalue())])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = landing.film_rows(files).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    plain = _rows(landing.film_rows(_files(spark, [("movies_metadata.csv", data)])))
    assert len({r.task for r in found}) > 2 and len({r.member_name for r in found}) == 12
    for name in {r.member_name for r in found}:
        assert sorted(tuple(r)[2:-1] for r in found if r.member_name == name) == plain


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
def test_a_damaged_member_fails_the_read(spark, method):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("movies_metadata.csv", FILM_CSV.encode(), compress_type=method)
    content = bytearray(buffer.getvalue())
    content[80:84] = b"\0\1\2\3"
    with pytest.raises(Exception):
        landing.film_rows(_files(spark, [("a.zip", bytes(content))])).collect()
