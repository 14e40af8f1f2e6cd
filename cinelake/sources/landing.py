"""The landing folder: classify files, list archive members, read film CSVs and XML dumps.

Input is a DataFrame of files (``path``, ``content`` and so on) such as
``spark.read.format("binaryFile")`` gives, or a stored table of the same
shape. Classification reads no bytes. Archives are opened inside the tasks
that hold them (zip members and gzip payloads are streamed, never written
out), one Arrow batch at a time, so the work spreads over the scan's
partitions.
"""

from __future__ import annotations

import csv
import gzip
import io
import zipfile
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILM_CSV_NAME = "movies_metadata.csv"
FILM_FIELDS = (
    "id", "title", "release_date", "budget", "revenue", "vote_average", "genres", "production_companies",
)
DOC_FIELDS = ("title", "url", "abstract")

MEMBER_SCHEMA = "source_path string, member_name string, base_name string, member_length bigint"
FILM_ROW_SCHEMA = (
    "source_path string, member_name string, record_no bigint, "
    + ", ".join(f"{c} string" for c in FILM_FIELDS)
)
DOC_SCHEMA = "source_path string, doc_no bigint, title string, url string, abstract string"
BATCH_ROWS = 8192
CSV_FIELD_LIMIT = 2**31 - 1


class LandingRejected(RuntimeError):
    """A landing file has a suffix the ingest does not know; nothing is read."""


def _name(path):
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _extension(path):
    name = _name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(F.lit(""))


def _action(path):
    extension = _extension(path)
    return (
        F.when(extension == "zip", "unzip")
        .when(extension == "gz", "gunzip")
        .when(extension.isin("csv", "xml"), "read")
        .when(extension == "txt", "skip")
        .otherwise("reject")
    )


def catalog(files: DataFrame) -> DataFrame:
    """(path, name, extension, action) per landing file, from the path alone.

    ``action`` is unzip (zip), gunzip (gz), read (csv, xml), skip (txt) or
    reject; suffixes are compared case-sensitively.
    """
    path = F.col("path")
    return files.select(
        "path", _name(path).alias("name"), _extension(path).alias("extension"), _action(path).alias("action")
    )


def require_no_rejects(cat: DataFrame) -> None:
    """Raise :class:`LandingRejected` listing the rejected files, if any."""
    rejected = cat.where(F.col("action") == "reject").select("path").limit(50).collect()
    if rejected:
        listed = ", ".join(r["path"] for r in rejected)
        raise LandingRejected(f"landing files with unknown suffix: {listed}")


def checked_catalog(files: DataFrame) -> DataFrame:
    """The catalog, after failing the job when any file is rejected."""
    cat = catalog(files)
    require_no_rejects(cat)
    return cat


def _with_actions(files: DataFrame) -> DataFrame:
    """Files to open, with their action; a row-local step, so file bytes never shuffle.

    A rejected file fails the query.
    """
    rejected = F.raise_error(F.concat(F.lit("landing files with unknown suffix: "), F.col("path"))).cast("boolean")
    return files.select("path", "content", _action(F.col("path")).alias("action")).where(
        F.when(F.col("action") == "reject", rejected).otherwise(F.col("action").isin("unzip", "gunzip", "read"))
    )


def _base(name: str) -> str:
    return name.rsplit("/", 1)[-1]


def _open_members(path: str, action: str, content: bytes):
    """Yield (member_name, binary stream factory, known length or None) for one landing file."""
    if action == "unzip":
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            if not info.is_dir():
                yield info.filename, (lambda a=archive, i=info: a.open(i)), info.file_size
    elif action == "gunzip":
        member = _base(path)[: -len(".gz")]
        yield member, (lambda: gzip.GzipFile(fileobj=io.BytesIO(content))), None
    else:
        yield _base(path), (lambda: io.BytesIO(content)), len(content)


def _stream_length(stream) -> int:
    total = 0
    with stream as s:
        while True:
            chunk = s.read(1 << 20)
            if not chunk:
                return total
            total += len(chunk)


def member_batches(batches):
    """``mapInArrow`` body: one row per logical file inside each landing file."""
    for batch in batches:
        cols = batch.to_pydict()
        out = {"source_path": [], "member_name": [], "base_name": [], "member_length": []}
        for path, action, content in zip(cols["path"], cols["action"], cols["content"]):
            for name, opener, length in _open_members(path, action, content):
                out["source_path"].append(path)
                out["member_name"].append(name)
                out["base_name"].append(_base(name))
                out["member_length"].append(length if length is not None else _stream_length(opener()))
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema([("source_path", pa.string()), ("member_name", pa.string()),
                              ("base_name", pa.string()), ("member_length", pa.int64())]),
        )


def members(files: DataFrame) -> DataFrame:
    """Logical files: zip members (any depth), gzip payloads and plain files with unpacked sizes."""
    return _with_actions(files).mapInArrow(member_batches, MEMBER_SCHEMA)


def read_film_csv(text_stream):
    """Yield (record_no, {field: value}) for a film metadata CSV, columns picked by header name.

    Quoted fields may span lines and a doubled quote is one quote; a short
    record gets None for missing fields and an empty unquoted field is None.
    """
    # Long free-text fields (plot overviews) can exceed the csv module's default field limit.
    csv.field_size_limit(CSV_FIELD_LIMIT)
    reader = csv.reader(text_stream, quoting=csv.QUOTE_NOTNULL, strict=False)
    header = next(reader, None)
    if header is None:
        return
    index = {name: i for i, name in enumerate(header) if name is not None}
    positions = [index.get(f) for f in FILM_FIELDS]
    record_no = 0
    for record in reader:
        if not record:
            continue
        record_no += 1
        yield record_no, [record[p] if p is not None and p < len(record) else None for p in positions]


_FILM_ROW_ARROW = pa.schema(
    [("source_path", pa.string()), ("member_name", pa.string()), ("record_no", pa.int64())]
    + [(f, pa.string()) for f in FILM_FIELDS]
)


def film_batch(rows) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in _FILM_ROW_ARROW]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=f.type) for c, f in zip(columns, _FILM_ROW_ARROW)], schema=_FILM_ROW_ARROW
    )


# What turns a deflated zip member into a gzip file of its own, without unpacking it: this header, then checksum and size.
GZIP_HEADER = b"\x1f\x8b\x08\0\0\0\0\0\0\xff"
PACKED_SCHEMA = "source_path string, member_name string, gzipped boolean, content binary"
_PACKED_ARROW = pa.schema([("source_path", pa.string()), ("member_name", pa.string()), ("gzipped", pa.bool_()), ("content", pa.binary())])


def _packed_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo, content: bytes) -> tuple[bool, bytes]:
    """One zip member as it is stored, as a gzip file if it is deflated; other methods are unpacked."""
    if info.compress_type != zipfile.ZIP_DEFLATED or info.flag_bits & 1:
        return False, archive.read(info)
    header = content[info.header_offset : info.header_offset + 30]
    if header[:4] != b"PK\x03\x04":
        raise zipfile.BadZipFile(f"no member at the place listed for {info.filename}")
    start = info.header_offset + 30 + int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little")
    ending = info.CRC.to_bytes(4, "little") + (info.file_size & 0xFFFFFFFF).to_bytes(4, "little")
    return True, GZIP_HEADER + content[start : start + info.compress_size] + ending


def packed_member_batches(batches, wanted: str = FILM_CSV_NAME):
    """``mapInArrow`` body: every logical file named ``wanted``, still packed, one to a batch."""
    for batch in batches:
        for path, action, cell in zip(batch.column("path").to_pylist(), batch.column("action").to_pylist(), batch.column("content")):
            content = cell.as_py()
            if action == "unzip":
                archive = zipfile.ZipFile(io.BytesIO(content))
                found = ((x.filename, *_packed_member(archive, x, content)) for x in archive.infolist() if _base(x.filename) == wanted)
            else:
                name = _base(path)[: -len(".gz")] if action == "gunzip" else _base(path)
                found = [(name, action == "gunzip", content)] if name == wanted else []
            for name, gzipped, body in found:
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((path, name, gzipped, body), _PACKED_ARROW)], schema=_PACKED_ARROW)


def film_row_batches(batches):
    """``mapInArrow`` body: raw text rows of packed film CSVs."""
    for batch in batches:
        for path, name, gzipped, content in zip(*(batch.column(x) for x in _PACKED_ARROW.names)):
            raw = io.BytesIO(content.as_py())
            path, name = path.as_py(), name.as_py()
            with gzip.GzipFile(fileobj=raw) if gzipped.as_py() else raw as stream:
                text = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="")
                rows = []
                for record_no, values in read_film_csv(text):
                    rows.append((path, name, record_no, *values))
                    if len(rows) >= BATCH_ROWS:
                        yield film_batch(rows)
                        rows = []
                if rows:
                    yield film_batch(rows)


def film_rows(files: DataFrame) -> DataFrame:
    """Raw text rows of every film metadata CSV in the landing folder, plain, gzipped or zipped.

    The task that holds an archive only cuts out its film CSVs, still compressed. They are then dealt over tasks, so that
    the members of one archive are unpacked and read side by side.
    """
    packed = _with_actions(files).mapInArrow(packed_member_batches, PACKED_SCHEMA)
    return packed.repartition("source_path", "member_name").mapInArrow(film_row_batches, FILM_ROW_SCHEMA)


def _child_text(doc, tag: str):
    child = doc.find(tag)
    if child is None:
        return None
    text = "".join(child.itertext())
    return text or None


_DOC_ARROW = pa.schema(
    [("source_path", pa.string()), ("doc_no", pa.int64())] + [(f, pa.string()) for f in DOC_FIELDS]
)


def _doc_batch(rows) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in _DOC_ARROW]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=f.type) for c, f in zip(columns, _DOC_ARROW)], schema=_DOC_ARROW
    )


def _read_docs(raw, row_tag: str = "doc"):
    """Yield the ``DOC_FIELDS`` of every ``doc`` element of one XML stream, reading it to its end."""
    root = None
    for event, elem in ElementTree.iterparse(raw, events=("start", "end")):
        if root is None:
            root = elem
        if event != "end" or elem.tag != row_tag:
            continue
        yield [_child_text(elem, t) for t in DOC_FIELDS]
        # Drop finished docs so memory stays flat over a large dump.
        elem.clear()
        root.clear()


def _doc_rows(path: str, streams):
    """Batches of doc rows of one landing file; docs are counted across its XML streams."""
    rows, doc_no = [], 0
    for opener in streams:
        with opener() as raw:
            for fields in _read_docs(raw):
                doc_no += 1
                rows.append((path, doc_no, *fields))
                if len(rows) >= BATCH_ROWS:
                    yield _doc_batch(rows)
                    rows = []
    if rows:
        yield _doc_batch(rows)


def doc_batches(batches):
    """``mapInArrow`` body: one row per ``doc`` element of every XML member, streamed."""
    for batch in batches:
        cols = batch.to_pydict()
        for path, action, content in zip(cols["path"], cols["action"], cols["content"]):
            members = _open_members(path, action, content)
            yield from _doc_rows(path, (opener for name, opener, _ in members if name.endswith(".xml")))


def dump_doc_batches(batches):
    """``mapInArrow`` body: one row per ``doc`` element of gzipped XML files, whatever their names."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            yield from _doc_rows(path, [lambda: gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))])


def dump_docs(files: DataFrame) -> DataFrame:
    """Every doc of an article dump kept in gzipped XML files: ``source_path, doc_no, title, url, abstract``.

    A missing or empty field is null. A file that is not gzip, is cut short or is not well-formed XML
    fails the query. Files are dealt over tasks first, as a stored table may hold many in one piece.
    """
    spread = files.select("path", "content").repartition("path")
    return spread.mapInArrow(dump_doc_batches, DOC_SCHEMA)


def abstract_docs(files: DataFrame) -> DataFrame:
    """One row per doc element of the XML abstract files (gzipped or plain) in the landing folder."""
    return _with_actions(files).mapInArrow(doc_batches, DOC_SCHEMA)


def relative_path(path_col, folder: str):
    """``path_col`` (a URI such as ``file:/a/b/x.zip``) relative to ``folder``."""
    base = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    quoted = "".join(ch if ch.isalnum() or ch in "/_-" else "\\" + ch for ch in base)
    return F.regexp_extract(path_col, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + quoted + "(.*)$", 1)


def read_landing_folder(spark, folder: str, names: str = "*") -> DataFrame:
    """The files under ``folder`` (any depth) as landing rows: relative path, time, length, bytes.

    Uses Spark's binaryFile source, which lists and splits the files over
    tasks; ``content`` is read only by the steps that select it. ``names`` is a
    pattern that file names must match.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(folder)
    return files.select(
        relative_path(F.col("path"), folder).alias("path"),
        F.col("modificationTime").alias("modification_time"), "length", "content",
    )
