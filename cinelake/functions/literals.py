"""Python-literal list cells such as ``[{'id': 18, 'name': 'Drama'}]``.

The cells are Python literals, not JSON: single quotes, ``\\xe9`` escapes,
``None``, trailing commas. They are never evaluated as code. Two paths parse
them, and both give the same answer for every text:

* a JVM-side fast path: texts in the strict shape written by the exporter
  (a list of ``{'id': <int>, 'name': '<text>'}`` dicts, keys in either order,
  no escapes) are read with ``from_json``;
* every other text goes through :func:`parse_list_literal`, a small helper
  over Python's own ``ast`` module that accepts only literal syntax.
"""

from __future__ import annotations

import ast

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_DDL = "array<struct<id:int,name:string>>"
CELLS_AT_ONCE = 1000
ITEMS_ARROW = pa.list_(pa.struct([("id", pa.int32()), ("name", pa.string())]))

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# The strict exporter shape. Ids have at most nine digits (so they fit INT),
# names hold no quote of their own kind, no backslash and no control character.
_ID = r"'id' *: *-?(?:0|[1-9][0-9]{0,8})"
_NAME = r"""'name' *: *(?:'[^'\\\x00-\x1f]*'|"[^"\\\x00-\x1f]*")"""
_ELEM = rf"\{{ *(?:{_ID} *, *{_NAME}|{_NAME} *, *{_ID}) *\}}"
STRICT_LIST = rf"^\[ *(?:{_ELEM}(?: *, *{_ELEM})*+)?+ *\]$"
# The possessive repeats keep the matcher from recursing once for each element, so any length can be tested.

_ALLOWED_NODES = (ast.Expression, ast.List, ast.Dict, ast.Load)
_NUMBER_TYPES = (int, float, complex)


def is_strict_list(text: Column) -> Column:
    """True for texts in the exporter's strict shape (handled by ``from_json``)."""
    return text.rlike(STRICT_LIST)


def strict_items(text: Column) -> Column:
    """Items of a strict-shape text; only meaningful where :func:`is_strict_list` holds."""
    return F.from_json(text, ITEM_DDL, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def _only_literals(tree: ast.AST) -> bool:
    for node in ast.walk(tree):
        if isinstance(node, ast.Constant):
            value = node.value
            if value is not None and not isinstance(value, (str, bool) + _NUMBER_TYPES):
                return False
        elif isinstance(node, ast.UnaryOp):
            operand = node.operand
            if not isinstance(node.op, (ast.USub, ast.UAdd)):
                return False
            if not (isinstance(operand, ast.Constant) and type(operand.value) in _NUMBER_TYPES):
                return False
        elif isinstance(node, (ast.USub, ast.UAdd)):
            continue
        elif not isinstance(node, _ALLOWED_NODES):
            return False
    return True


def _clean_text(value: str) -> str:
    try:
        value.encode("utf-8")
        return value
    except UnicodeEncodeError:
        return value.encode("utf-8", "replace").decode("utf-8")


def parse_list_literal(text: str | None) -> tuple[bool, list[dict] | None]:
    """Parse one cell. Returns ``(is_literal, items)``.

    ``is_literal`` is False for syntax errors, names, calls, operators and any
    other non-literal syntax. ``items`` is None unless the value is a list; a
    list gives one ``{'id', 'name'}`` per dict element, in order, repeats kept:
    ``id`` is an integer under key ``'id'`` that fits INT (else None), ``name``
    a string under ``'name'`` (else None). Other elements are dropped.
    """
    if text is None:
        return True, None
    source = text.lstrip(" \t")
    try:
        tree = ast.parse(source, mode="eval")
        if not _only_literals(tree):
            return False, None
        value = ast.literal_eval(tree)
    except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
        return False, None
    if not isinstance(value, list):
        return True, None
    items = []
    for element in value:
        if not isinstance(element, dict):
            continue
        ident = element.get("id")
        if type(ident) is not int or not (_INT_MIN <= ident <= _INT_MAX):
            ident = None
        name = element.get("name")
        name = _clean_text(name) if isinstance(name, str) else None
        items.append({"id": ident, "name": name})
    return True, items


def list_items(text: Column) -> Column:
    """Items of any list text, in the same pass: only texts that are not in the strict shape go to Python."""
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([parse_list_literal(t)[1] for t in texts.to_pylist()], type=ITEMS_ARROW)

    strict = is_strict_list(text)
    return F.when(strict, strict_items(text)).otherwise(F.arrow_udf(parse, ITEM_DDL)(F.when(~strict, text)))


def _with_items(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
    parsed = [parse_list_literal(t) for t in texts]
    arrays = [batch.column(i) for i in range(batch.num_columns)]
    names = list(batch.schema.names)
    arrays.append(pa.array([p[1] for p in parsed], type=ITEMS_ARROW))
    arrays.append(pa.array([p[0] for p in parsed], type=pa.bool_()))
    return pa.RecordBatch.from_arrays(arrays, names=names + ["items", "is_literal"])


def parse_batches(batches):
    """``mapInArrow`` body: adds ``items`` and ``is_literal`` to ``text`` batches, ``CELLS_AT_ONCE`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, CELLS_AT_ONCE):
            yield _with_items(batch.slice(start, CELLS_AT_ONCE))
