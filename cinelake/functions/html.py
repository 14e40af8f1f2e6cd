"""Paragraph text of HTML pages, as an HTML5 tree builder without scripting would place it.

The standard library's ``html.parser`` tokenises the page and decodes character references. On top of it a tree of elements
grows by the rules that decide where text belongs: which tags end a paragraph, what an end tag may close, and that content
standing loose in a table is moved in front of it. The text of each ``<p>`` is then read off the tree in document order.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa

PAGES_AT_ONCE = 64
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks whose start tag ends an open paragraph and whose end tag ends everything inside of them.
BLOCKS = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer header
    hgroup main menu nav ol search section summary ul pre listing form""".split()
)
CLOSES_PARAGRAPH = BLOCKS | HEADINGS | frozenset("p li dd dt plaintext hr xmp".split())
# Elements without an end tag.
VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split()
)
# Elements whose markup is text; that of the first three is no part of the page's text.
HIDDEN = frozenset("script style template".split())
RAW_TEXT = HIDDEN | frozenset("title textarea iframe noembed noframes xmp".split())
# Table parts, with the elements that one may stand in; whatever is open inside of those ends when it begins.
SECTIONS = frozenset("tbody thead tfoot".split())
TABLE_PARTS = {
    **dict.fromkeys(("caption", "colgroup", *SECTIONS), frozenset({"table"})),
    "tr": SECTIONS | {"table"}, **dict.fromkeys(("td", "th"), SECTIONS | {"table", "tr"}),
}
# Text and elements with one of these as their parent are moved in front of the table.
LOOSE_IN = SECTIONS | {"table", "tr"}
# An element outside of these cannot be ended from inside of them.
SCOPES = frozenset("applet caption marquee object table td th".split())
# Item tags, with what else belongs to the same list.
ITEMS = {"li": frozenset({"li"}), "dd": frozenset({"dd", "dt"}), "dt": frozenset({"dd", "dt"})}
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
SPECIAL = CLOSES_PARAGRAPH | SCOPES | frozenset(TABLE_PARTS) | RAW_TEXT | VOID_ELEMENTS | {"button", "select"}
# The page has each of these once; further tags change nothing, and text after them still counts.
OUTER = frozenset("html head body frameset".split())


class _Element:
    __slots__ = ("tag", "children", "parent")

    def __init__(self, tag: str, parent: _Element | None) -> None:
        self.tag, self.children, self.parent = tag, [], parent


class _PageTree(HTMLParser):
    """Builds the tree; ``_open`` holds the open elements, outermost first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = [_Element("body", None)]
        self._counts: Counter[str] = Counter()
        self._raw: list[str] = []
        self._standard = self._plain = False

    def _last(self, tags, until=SCOPES) -> int:
        """Place of the innermost open element among ``tags``, or -1 if one of ``until`` is inside of it or none is open."""
        if any(self._counts[x] for x in tags):
            for at in range(len(self._open) - 1, 0, -1):
                if self._open[at].tag in tags:
                    return at
                if self._open[at].tag in until:
                    break
        return -1

    def _close(self, start: int, stop: int | None = None) -> None:
        self._counts.subtract(x.tag for x in self._open[start:stop])
        del self._open[start:stop]

    def _end(self, at: int) -> bool:
        if at > 0:
            self._close(at)
        return at > 0

    def _place(self, child: str | _Element, part_of_table: bool = False) -> None:
        parent = self._open[-1]
        if parent.tag not in LOOSE_IN or part_of_table or (isinstance(child, str) and child.isspace()):
            parent.children.append(child)
        else:
            # While the table is open it is the last child of its parent.
            parent = self._open[self._last(("table",), ())].parent
            parent.children.insert(-1, child)
        if isinstance(child, _Element):
            child.parent = parent

    def _begin(self, tag: str, part_of_table: bool = False) -> None:
        element = _Element(tag, None)
        self._place(element, part_of_table)
        self._open.append(element)
        self._counts[tag] += 1

    def _end_paragraph(self) -> bool:
        return self._end(self._last(("p",), SCOPES | {"button"}))

    def _end_item(self, tags: frozenset[str]) -> None:
        if not any(self._counts[x] for x in tags):
            return
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag in tags:
                self._end(at)
            elif self._open[at].tag not in SPECIAL or self._open[at].tag in ("address", "div", "p"):
                continue
            break

    def handle_decl(self, decl):
        # Without a document type the page is in quirks mode, where a table may stand in a paragraph.
        self._standard |= decl.lower().startswith("doctype")

    def handle_starttag(self, tag, attrs):
        if self._plain or tag in OUTER:
            return
        if self._raw:
            if tag == self._raw[0] == "template":
                self._raw.append(tag)
            return
        chooser = self._last(("select",))
        if chooser > 0:
            if tag in ("input", "keygen", "textarea", "select") or tag in TABLE_PARTS or tag == "table":
                self._end(chooser)
                if tag == "select":
                    return
            elif tag not in ("option", "optgroup", "hr", "script", "template"):
                return
        if tag in ITEMS:
            self._end_item(ITEMS[tag])
        if tag in CLOSES_PARAGRAPH or (tag == "table" and self._standard):
            self._end_paragraph()
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close(-1)
        if tag == "button":
            self._end(self._last(("button",)))
        if tag in TABLE_PARTS:
            around = self._last(TABLE_PARTS[tag], ())
            if around < 0:
                return  # no table is open
            self._close(around + 1)
            self._begin(tag, part_of_table=True)
        elif tag in RAW_TEXT:
            self._raw.append(tag)
        elif tag not in VOID_ELEMENTS:
            if tag == "table" and self._open[-1].tag in LOOSE_IN:
                self._end(self._last(("table",), ()))
            self._begin(tag)
            self._plain = tag == "plaintext"

    def handle_startendtag(self, tag, attrs):
        # The slash has no meaning in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self._plain or tag in OUTER:
            return
        if self._raw:
            if tag == self._raw[-1]:
                self._raw.pop()
        elif tag == "p":
            if not self._end_paragraph():
                self._begin("p")
                self._close(-1)
        elif tag in HEADINGS:
            self._end(self._last(HEADINGS))
        elif tag in FORMATTING:
            at = self._last((tag,))
            if at > 0 and any(x.tag in SPECIAL for x in self._open[at:]):
                # The block inside stays open; only the formatting around it ends.
                self._close(at, at + 1)
            else:
                self._end(at)
        elif tag in TABLE_PARTS or tag == "table":
            self._end(self._last((tag,), {"table"}))
        elif tag in ITEMS:
            self._end(self._last((tag,), SCOPES | ({"ol", "ul"} if tag == "li" else set())))
        elif tag in BLOCKS or tag in SCOPES or tag in ("button", "select"):
            self._end(self._last((tag,)))
        else:
            self._end(self._last((tag,), SPECIAL))

    def handle_data(self, data):
        if not (self._raw and self._raw[0] in HIDDEN):
            self._place(data)

    def paragraphs(self) -> list[str]:
        """The text of every paragraph in document order, each with that of the paragraphs inside of it."""
        found: list[list[str]] = []
        waiting: list[tuple[str | _Element, tuple[list[str], ...]]] = [(self._open[0], ())]
        while waiting:
            node, inside = waiting.pop()
            if isinstance(node, str):
                for parts in inside:
                    parts.append(node)
                continue
            if node.tag == "p":
                found.append([])
                inside = (*inside, found[-1])
            waiting += [(child, inside) for child in reversed(node.children)]
        return ["".join(parts) for parts in found]


def paragraphs(html: str | None) -> list[str] | None:
    """Text of every ``<p>`` of a page in document order; None for a null page."""
    if html is None:
        return None
    page = _PageTree()
    try:
        page.feed(html)
        page.close()
    except Exception:
        # A tokenizer failure on broken markup keeps the paragraphs read up to it.
        pass
    return page.paragraphs()


def _with_paragraphs(batch: pa.RecordBatch) -> pa.RecordBatch:
    names = list(batch.schema.names)
    at = names.index("html")
    texts = batch.column(at).to_pylist()
    if "url_valid" in names:
        valid = batch.column(names.index("url_valid")).to_pylist()
        texts = [t if v else None for t, v in zip(texts, valid)]
    arrays = [batch.column(i) for i in range(batch.num_columns) if i != at]
    kept = [n for i, n in enumerate(names) if i != at]
    arrays.append(pa.array([paragraphs(t) for t in texts], type=pa.list_(pa.string())))
    return pa.RecordBatch.from_arrays(arrays, names=kept + ["paragraphs"])


def paragraph_batches(batches):
    """``mapInArrow`` body: replaces ``html`` with its ``paragraphs`` array.

    When the batch has a ``url_valid`` column, only valid pages are parsed;
    the others get null paragraphs. ``PAGES_AT_ONCE`` pages are held as Python
    objects at a time, however many rows Spark hands over.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield _with_paragraphs(batch.slice(start, PAGES_AT_ONCE))
