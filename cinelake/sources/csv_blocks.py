"""Reading large film CSVs on storage by blocks, several tasks to a file, although quoted fields may hold line breaks.

Whether a block begins inside a quoted field depends on all text before it. Each task therefore outlines its block for both
cases: whether it would end inside a field, how many records would begin in it, and which bytes at its ends belong to records
of other blocks. One small row for each block then settles which case holds, and the blocks are parsed side by side.
"""

from __future__ import annotations

import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir
from cinelake.sources import landing

BLOCK_BYTES = 4 << 20
_CASE = pa.struct([("open", pa.bool_()), ("records", pa.int64()), ("head", pa.int64()), ("tail", pa.int64()), ("before", pa.binary()), ("after", pa.binary())])
_BLOCK_ARROW = pa.schema([
    ("path", pa.string()), ("start", pa.int64()), ("place", pa.int64()), ("body", pa.binary()), ("header", pa.binary()), ("cases", pa.list_(_CASE)),
])
BLOCK_SCHEMA = (
    "path string, start long, place long, body binary, header binary, "
    "cases array<struct<open: boolean, records: long, head: long, tail: long, before: binary, after: binary>>"
)


def _ends_open(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``; a quote opens one only where a field begins, and a doubled one is text."""
    at = 0
    while True:
        if inside or line[at : at + 1] == b'"':
            at = line.find(b'"', at if inside else at + 1)
            while at >= 0 and line[at + 1 : at + 2] == b'"':
                at = line.find(b'"', at + 2)
            if at < 0:
                return True
            inside = False
        at = line.find(b",", at) + 1
        if not at:
            return False


def outline(body: bytes, inside: bool) -> dict:
    """What a block holds if it begins ``inside`` a quoted field or not.

    Its records lie between ``head`` and ``tail``; ``before`` ends a record of an earlier block and ``after`` begins one that
    the next block goes on with.
    """
    state, waiting, records, at, head, tail = inside, inside, 0, 0, 0, 0
    for line in body.splitlines(keepends=True):
        if not state and line.strip(b"\r\n"):
            records, tail = records + 1, at
        if state or b'"' in line:
            state = _ends_open(line, state)
        at += len(line)
        if waiting and not state:
            waiting, head = False, at
    head = at if waiting else head
    tail = tail if state and not waiting else at
    return {"open": state, "records": records, "head": head, "tail": tail, "before": body[:head], "after": body[tail:]}


def _first_record(body: bytes) -> bytes:
    at, state = 0, False
    for line in body.splitlines(keepends=True):
        at, blank = at + len(line), not state and not line.strip(b"\r\n")
        state = _ends_open(line, state)
        if not state and not blank:
            break
    return body[:at]


def block_batches(batches):
    """``mapInArrow`` body: lines of text files, in file order, gathered into outlined blocks."""
    where, place, held, size = None, 0, [], 0

    def block():
        body = b"".join(held)
        header = _first_record(body) if where[1] == 0 and place == 0 else None
        row = (*where, place, body, header, [outline(body, inside) for inside in (False, True)])
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _BLOCK_ARROW)], schema=_BLOCK_ARROW)

    for batch in batches:
        for path, start, line in zip(*(x.to_pylist() for x in batch.columns)):
            if held and ((path, start) != where or size >= BLOCK_BYTES):
                yield block()
                place, held, size = place + 1 if (path, start) == where else 0, [], 0
            where = (path, start)
            held.append(line + b"\n")
            size += len(line) + 1
    if held:
        yield block()


def _parse_batches(batches):
    """``mapInArrow`` body: film rows of texts that hold whole records; record 0 of a file is its header."""
    for batch in batches:
        for path, first, header, body in zip(*(x.to_pylist() for x in batch.columns)):
            text = io.StringIO(header.decode("utf-8-sig", "replace") + body.decode("utf-8-sig" if first == 0 else "utf-8", "replace"), newline="")
            rows = [(path, path.rsplit("/", 1)[-1], first + k - 1, *values) for k, values in landing.read_film_csv(text) if first + k > 1]
            for at in range(0, len(rows), landing.BATCH_ROWS):
                yield landing.film_batch(rows[at : at + landing.BATCH_ROWS])


def read_film_csvs(spark: SparkSession, folder: str, name: str = landing.FILM_CSV_NAME) -> DataFrame:
    """The film rows of every plain CSV called ``name`` under ``folder``, as :func:`landing.film_rows` gives them.

    Spark splits the files, so a large one is read by many tasks, and no task holds more than a few blocks or one longer
    record. The files are read twice: to outline the blocks, of which only the outlines are kept, and to parse them.
    A file must end after a whole record.
    """
    checkpoint_dir(spark)
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", name)
    lines = reader.text(folder).select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    blocks = lines.mapInArrow(block_batches, BLOCK_SCHEMA)

    order = Window.partitionBy("path").orderBy("start", "place")
    so_far, earlier = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    outside, inside = F.col("cases")[0]["open"], F.col("cases")[1]["open"]
    # A block sets the state after it, keeps it, or turns it round; what counts is the last that sets it and the turns since.
    turns = F.coalesce(F.sum((outside & ~inside).cast("int")).over(so_far), F.lit(0))
    settled = blocks.drop("body").withColumn("turns", turns)
    known = F.last(F.when(outside == inside, F.struct(outside.cast("int").alias("open"), "turns")), ignorenulls=True).over(earlier)
    settled = settled.withColumn("known", known).withColumn("turned", F.coalesce(F.lag("turns").over(order), F.lit(0)))
    state = (F.coalesce("known.open", F.lit(0)) + F.col("turned") - F.coalesce("known.turns", F.lit(0))) % 2
    settled = settled.withColumn("case", F.get("cases", state)).select(
        "path", "start", "place", "case", F.coalesce(F.sum("case.records").over(earlier), F.lit(0)).alias("first"),
        F.first("header", ignorenulls=True).over(so_far).alias("header"),
    ).checkpoint()

    whole = blocks.select("path", "start", "place", "body").join(settled, ["path", "start", "place"]).select(
        "path", "first", "header", F.expr("substring(body, cast(case.head + 1 as int), cast(case.tail - case.head as int))").alias("body")
    )
    # The end of a record belongs to the last one begun before its block, and a record left open is the last of its block.
    ends = F.array(
        F.struct((F.col("first") - 1).alias("record"), F.col("case.before").alias("piece")),
        F.struct((F.col("first") + F.col("case.records") - 1).alias("record"), F.col("case.after").alias("piece")),
    )
    pieces = settled.select("path", "header", "start", "place", F.inline(ends)).where(F.length("piece") > 0)
    listed = F.sort_array(F.collect_list(F.struct("start", "place", "piece")))["piece"]
    split = pieces.groupBy("path", "record").agg(F.first("header").alias("header"), listed.alias("pieces")).select(
        "path", F.col("record").alias("first"), "header", F.aggregate("pieces", F.lit(b""), lambda a, b: F.concat(a, b)).alias("body")
    )
    rows = whole.unionByName(split).mapInArrow(_parse_batches, landing.FILM_ROW_SCHEMA)
    return rows.withColumn("source_path", landing.relative_path(F.col("source_path"), folder))
