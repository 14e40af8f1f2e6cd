"""Personal data in texts: patterns for four kinds, and a character tagger that adds what they miss.

The tagger learns from the patterns' matches and from copies of them in other common forms, such as
``name (at) host.org``, ``10[.]0[.]0[.]7`` or a phone number without its country.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import release_memory
from cinelake.llm.span_tagger import SpanTagger, character_codes

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
AT = r"(@|[(\[]at[)\]])"
SIGN = re.compile(rf"[0-9]|{AT}")
# What a span of the tagger has to look like, by kind.
SHAPES = [
    re.compile(x)
    for x in (
        rf"[A-Za-z0-9._%+-]+ ?{AT} ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+([ (\[]*\.[ )\]]*[0-9]+){3}",
        r"[0-9]([ ./_-]?[0-9])+",  # one way to match each digit, or long numbers would take forever to reject
        r"[+(]?[0-9][ ().0-9-]+[0-9]",
    )
]

STEP, MARGIN = 48, 24
WINDOW = STEP + 2 * MARGIN
FOUND = "array<struct<kind:string,start:int,end:int,tagged:boolean>>"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [2 * int(x) - 9 * (x > "4") for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether a match of a kind can be one: the size of its numbers, how many digits, a card's check digit."""
    digits = _digits(text)
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in re.findall("[0-9]+", text))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of the matches of each kind from left to right, in code points."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((0, start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    for k, pattern in enumerate((IP, CARD, PHONE), 1):
        spans += [(k, *x.span()) for x in pattern.finditer(text) if plausible(KINDS[k], x[0])]
    return spans


def respelled(kind: int, text: str, way: int) -> str:
    """A match in one of three forms that people use and the patterns miss."""
    digits = _digits(text)
    if kind == 0:
        return text.replace("@", (" @ ", "(at)", " [at] ")[way])
    if kind == 1:
        return text.replace(".", ("[.]", "(.)", " . ")[way])
    if kind == 2:
        return "./_"[way].join(digits[k : k + 4] for k in range(0, len(digits), 4))
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    return (f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"0{area} {office} {line}")[way]


def with_other_forms(text: str, spans: list[tuple[int, int, int]], way: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with its spans respelled, each in the next form, and where they are then."""
    pieces, found, done, length = [], [], 0, 0
    for place, (kind, start, end) in enumerate(sorted(spans, key=lambda x: x[1]), way):
        if start >= done:
            new = respelled(kind, text[start:end], place % 3)
            length += start - done
            found.append((kind, length, length + len(new)))
            pieces += [text[done:start], new]
            done, length = end, length + len(new)
    return "".join(pieces) + text[done:], found


def labelled_windows(text: str) -> list[tuple[bytes, bytes]]:
    """Codes and tags of the windows of a text, and of its copies with the matches in other forms."""
    spans, found = pattern_spans(text), []
    for body, known in [(text, spans), *(with_other_forms(text, spans, way) for way in range(3) if spans)]:
        codes, starts = windows(body)
        tags = _tags(len(body), known)
        found += [(x.tobytes(), tags[s : s + WINDOW].tobytes()) for x, s in zip(codes, starts)]
    return found


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows around every digit and at sign, as character codes, and where their middles begin.

    Each kind holds one of these, so no other part of a text can have any.
    """
    signs = np.array([x.start() for x in SIGN.finditer(text)], np.int64)
    cells = np.unique(np.concatenate([(signs + k) // STEP for k in (-MARGIN, 0, MARGIN)]))
    cells = cells[(cells >= 0) & (cells * STEP < len(text))]
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    padded = np.pad(character_codes(points), (MARGIN, WINDOW))
    return padded[cells[:, None] * STEP + np.arange(WINDOW)], cells * STEP


def _tags(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """0 outside of spans, then an odd tag where a span of a kind begins and the next even one inside it."""
    tags = np.zeros(length + MARGIN + WINDOW, np.uint8)
    for kind, start, end in spans:
        tags[MARGIN + start : MARGIN + end] = 2 * kind + 2
        tags[MARGIN + start] = 2 * kind + 1
    return tags


def fit(docs: DataFrame, rows: int = 6_000, examples: int = 6_000, steps: int = 500) -> SpanTagger:
    """Train the tagger on windows of ``docs(doc_id, text)``, labelled by the patterns, and of copies with other forms.

    About ``rows`` documents are used, chosen by a hash of ``doc_id``, and at most ``examples`` windows of them.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for text in batch.column("text").to_pylist() if text and SIGN.search(text) for x in labelled_windows(text)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["codes", "tags"])
            release_memory()

    share = rows / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select(F.col("text").cast("string"))
    labelled = chosen.mapInArrow(label, "codes binary, tags binary").limit(examples).toArrow()
    codes, tags = (np.frombuffer(b"".join(labelled.column(k).to_pylist()), np.uint8).reshape(-1, WINDOW) for k in (0, 1))
    tagger = SpanTagger(2 * len(KINDS) + 1)
    tagger.fit(codes, tags, steps)
    return tagger


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[tuple[int, int, int]]]:
    """The spans that the tagger finds; each character takes its tag from the window that has it in its middle."""
    cut = [windows(x) for x in texts]
    codes = np.concatenate([x for x, _ in cut]) if cut else np.empty((0, WINDOW), np.uint8)
    middles = [tagger.decode(codes[k : k + 128])[:, MARGIN : MARGIN + STEP] for k in range(0, len(codes), 128)]
    decoded, found, used = np.concatenate([*middles, np.empty((0, STEP), np.uint8)]), [], 0
    for text, (_, starts) in zip(texts, cut):
        tags = np.zeros(len(text) + STEP, np.uint8)
        for start, row in zip(starts, decoded[used : used + len(starts)]):
            tags[start : start + STEP] = row
        used += len(starts)
        tags[len(text) :] = 0
        kinds = (tags.astype(np.int64) + 1) // 2
        begins = np.flatnonzero((kinds > 0) & ((np.diff(kinds, prepend=0) != 0) | (tags % 2 == 1)))
        ends = np.flatnonzero((kinds > 0) & ((np.diff(kinds, append=0) != 0) | (np.append(tags[1:], 0) % 2 == 1))) + 1
        found.append([(int(kinds[a]) - 1, int(a), int(b)) for a, b in zip(begins, ends)])
    return found


def with_personal_data(docs: DataFrame, tagger: SpanTagger, column: str = "personal") -> DataFrame:
    """``docs`` with a further column ``struct<spans, masked>`` about its ``text``.

    ``spans`` has ``kind, start, end, tagged`` by kind and start, in code points with the end exclusive. All pattern
    matches are in it; a span of the tagger is added, marked ``tagged``, where it overlaps none of them and is plausible.
    ``masked`` is the text with each span, or run of overlapping ones, replaced by its kind in angle brackets. A
    null text has no spans and stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tagger.tags, tagger.weights))
    kind_of = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("tagged", pa.bool_())])

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tags, weights = shared.value
        model = SpanTagger(tags, weights=weights)
        for texts in columns:
            texts = texts.to_pylist()
            busy = [k for k, x in enumerate(texts) if x and SIGN.search(x)]
            spans: list[list] = [[] for _ in texts]
            masked = list(texts)
            for first in range(0, len(busy), 256):
                part = busy[first : first + 256]
                for k, more in zip(part, tagged_spans([texts[x] for x in part], model)):
                    text, sure = texts[k], pattern_spans(texts[k])
                    taken = np.zeros(len(text), bool)
                    for _, start, end in sure:
                        taken[start:end] = True
                    more = [x for x in more if not taken[x[1] : x[2]].any() and SHAPES[x[0]].fullmatch(text, x[1], x[2])]
                    more = [x for x in more if plausible(KINDS[x[0]], text[x[1] : x[2]])]
                    both = sorted([(*x, False) for x in sure] + [(*x, True) for x in more])
                    spans[k] = [{"kind": KINDS[a], "start": b, "end": c, "tagged": d} for a, b, c, d in both]
                    pieces, done = [], 0
                    for kind, start, end, _ in sorted(both, key=lambda x: (x[1], -x[2])):
                        if start >= done:
                            pieces += [text[done:start], f"<{KINDS[kind]}>"]
                        done = max(done, end)
                    masked[k] = "".join(pieces) + text[done:]
            yield pa.StructArray.from_arrays([pa.array(spans, pa.list_(kind_of)), pa.array(masked, pa.string())], ["spans", "masked"])
            release_memory()

    find.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(column, F.arrow_udf(find, f"spans {FOUND}, masked string")(F.col("text").cast("string")))
