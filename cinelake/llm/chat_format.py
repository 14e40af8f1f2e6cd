"""Chat formatting: turns of typed content parts become marked-up text with a loss mask and attachments.

A turn reads ``<|turn|>role<|text|>content<|end|>``. Where a role or text itself holds a control string, of this
template or of the common ``<s>`` and ``[INST]`` ones, a backslash is put after its first character (one more if
there are some already), which reading takes out again.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
FORMATTED = (
    "conv_id long, turn long, formatted string, loss_start int, loss_end int, n_attachment_tokens long, "
    "attachments array<struct<type:string,uri:string,at:int,n_tokens:long>>"
)
CONTROL = r"(?=\||/?s>|/?INST\])"
ESCAPE = re.compile(r"([<\[]\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[]\\*)\\" + CONTROL)
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one turn, in order, into text and placeholders.

    Each attachment becomes a placeholder such as ``<|image|>`` and is recorded with its reference, the position
    of the placeholder and the number of tokens that a model expands it to: one for each ``patch`` pixels square
    of an image, ``audio_rate`` a second, ``page_tokens`` a page. A missing measure counts as one unit.
    """

    def __init__(self, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 512) -> None:
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens
        self.pieces: list[str] = []
        self.attachments: list[dict] = []
        self.length = 0

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self._add(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        sides = (max(1, math.ceil((part[x] or 1) / self.patch)) for x in ("width", "height"))
        self._attach(part, math.prod(sides))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, max(1, math.ceil((part["seconds"] or 0) * self.audio_rate)))

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(1, part["pages"] or 1) * self.page_tokens)

    def _attach(self, part: dict, n_tokens: int) -> None:
        self.attachments.append({"type": part["type"], "uri": part["uri"], "at": self.length, "n_tokens": n_tokens})
        self._add(f"<|{part['type']}|>")

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast("array<struct<type:string,text:string>>")


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, parts)``, one row for each; other columns are ignored.

    ``parts`` is an array of structs with ``type`` (text, image, audio or document) and any of ``text, uri, width,
    height, seconds, pages``; a null array is an empty text, a null role an empty one. Returns ``conv_id, turn,
    formatted``, the span ``loss_start, loss_end`` of ``formatted`` in code points that a model is trained on (the
    content of assistant turns, else null), ``n_attachment_tokens`` and ``attachments``. A conversation's text is that of
    its turns in order; turns are formatted independently, so its length is not bounded by one task.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conv_id, turn, role, parts in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "turn", "role", "parts"))):
                visitor = PartVisitor()
                head = f"<|turn|>{escape(role or '')}<|text|>"
                visitor.length = len(head)
                for part in parts or []:
                    visitor.visit(part)
                span = (len(head), visitor.length) if role == "assistant" else (None, None)
                tokens = sum(x["n_tokens"] for x in visitor.attachments)
                found.append((conv_id, turn, f"{head}{''.join(visitor.pieces)}<|end|>", *span, tokens, visitor.attachments))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64()]
            kinds.append(pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()), ("at", pa.int32()), ("n_tokens", pa.int64())])))
            names = ["conv_id", "turn", "formatted", "loss_start", "loss_end", "n_attachment_tokens", "attachments"]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)], names)

    given = turns.schema["parts"].dataType.elementType.names
    names = [x.split(":")[0] for x in PARTS.removeprefix("array<struct<").removesuffix(">>").split(",")]
    full = F.transform("parts", lambda p: F.struct(*[(p[x] if x in given else F.lit(None)).alias(x) for x in names]))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), full.cast(PARTS).alias("parts"))
    return rows.mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back, one row for each conversation.

    Returns ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline for each turn), ``loss_chars,
    loss_sha256`` (the unescaped text under the loss mask) and ``formatted_chars``. Turns stream through in order, those
    with equal numbers by their text; only running digests are held, however long a conversation is.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done: list[tuple] = []
        current = None

        def close() -> None:
            if current:
                done.append((current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]))

        for batch in batches:
            for conv_id, segment, start, end in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if current is None or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = map(unescape, TURN.fullmatch(segment).groups())
                trained = unescape(segment[start:end]) if start is not None else ""
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(segment)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], kind) for k, kind in enumerate(kinds)], names)
            done = []
        close()
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], kind) for k, kind in enumerate(kinds)], names)

    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
