"""Lenient HTML reading for the HTML feeds (the only Python on executors).

Spark's ``xpath`` needs well-formed XML, which real pages are not, so each
page is read by the standard library's ``html.parser`` inside an
Arrow-batched pandas UDF.  The UDF returns JSON text that Spark parses with
a declared schema; everything after that is Spark expressions.

The reader builds a flat element list (tag, classes, id, parent, text).
Text is the element's text content with entities decoded and white space,
no-break space included, collapsed.  Unclosed cells and rows are closed
implicitly; stray end tags are ignored; nothing raises.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.feeds.core import spread
from waitline.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
HEADINGS = ("h1", "h2", "h3", "span")


class _Element:
    """An element, with its text as a stretch of the page's pieces of text."""

    __slots__ = ("tag", "classes", "id", "parent", "start", "end", "index", "chunks")

    def __init__(self, tag, classes, el_id, parent, index, chunks):
        self.tag, self.classes, self.id = tag, classes, el_id
        self.parent, self.index, self.chunks = parent, index, chunks
        self.start = self.end = len(chunks)

    @property
    def text(self) -> str:
        return " ".join("".join([c if type(c) is str else _text_of(c) for c in self.chunks[self.start:self.end]]).split())


class _Markup(str):
    """Text that still holds entities and small elements."""


def _text_of(markup: str) -> str:
    return "".join(map(unescape, re.split("<[^>]*>", markup)))


class _Tree:
    """The elements of one page, built tag by tag."""

    def __init__(self):
        self.elements: list[_Element] = []
        self.stack: list[_Element] = []
        self.chunks: list[str] = []

    def _pop_to(self, depth: int) -> None:
        for el in self.stack[depth:]:
            el.end = len(self.chunks)
        del self.stack[depth:]

    def _nearest(self, tags, stop=()) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in stop:
                return -1
        return -1

    def open(self, tag, classes=(), el_id=None):
        if tag in ("td", "th"):
            i = self._nearest(("td", "th"), stop=("tr", "table"))
            if i >= 0:
                self._pop_to(i)
            if self._nearest(("tr",), stop=("table",)) < 0 <= self._nearest(("table",)):
                self.open("tr")  # a cell without a row opens one
        elif tag == "tr":
            i = self._nearest(("tr",), stop=("table",))
            if i >= 0:
                self._pop_to(i)
            # A row directly in a table gets an implicit tbody, as in a DOM.
            if self._nearest(("tbody", "thead", "tfoot", "table")) == self._nearest(("table",)) >= 0:
                self.open("tbody")
        el = _Element(tag, classes, el_id, self.stack[-1] if self.stack else None, len(self.elements), self.chunks)
        self.elements.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def open_and_close(self, tag, classes=(), el_id=None):
        self.open(tag, classes, el_id)
        if self.stack and self.stack[-1].tag == tag and tag not in VOID:
            self._pop_to(len(self.stack) - 1)

    def close(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return


def _named(attrs) -> tuple[tuple[str, ...], str | None]:
    """Classes and id of a tag's attributes."""
    a = dict(attrs)
    return tuple((a.get("class") or "").split()), a.get("id")


class _Reader(HTMLParser):
    """Reads any markup, however broken."""

    def __init__(self, tree):
        super().__init__(convert_charrefs=True)
        self.tree = tree

    def handle_starttag(self, tag, attrs):
        self.tree.open(tag, *_named(attrs))

    def handle_startendtag(self, tag, attrs):
        self.tree.open_and_close(tag, *_named(attrs))

    def handle_endtag(self, tag):
        self.tree.close(tag)

    def handle_data(self, data):
        self.tree.chunks.append(data)


# Tags that end at the first ">", whatever their attributes hold.
_START = re.compile(r"""([a-zA-Z][a-zA-Z0-9:_-]*)
    (?:[ \t\n\r\f]+[a-zA-Z_:@][a-zA-Z0-9_:@.-]*(?:=(?:"[^"]*"|'[^']*'|[^\s"'=/`]+))?)*[ \t\n\r\f]*/?""", re.VERBOSE)
_END = re.compile(r"/([a-zA-Z][a-zA-Z0-9:_-]*)[ \t\n\r\f]*")
_IGNORED = re.compile(r"!(?:doctype[ a-z0-9]*|--[^>]*--\s*)", re.IGNORECASE)
_TABLE_PARTS = {"td", "th", "tr"}


class _OneTag(HTMLParser):
    step = None

    def handle_starttag(self, tag, attrs):
        self.step = _Tree.open, (tag, *_named(attrs))

    def handle_startendtag(self, tag, attrs):
        self.step = _Tree.open_and_close, (tag, *_named(attrs))


@lru_cache(maxsize=4096)
def _step(tag: str):
    """What the text between "<" and ">" does to the tree, as a method and its
    arguments; None when it isn't a plain tag.  Pages repeat few tags often."""
    if "<" in tag:
        return None
    if end := _END.fullmatch(tag):
        return _Tree.close, (end[1].lower(),)
    if _START.fullmatch(tag):
        one = _OneTag()
        one.feed(f"<{tag}>")
        return one.step
    return (_Tree.close, ("",)) if _IGNORED.fullmatch(tag) else None


_NEVER_SMALL = ("table", "td", "th", "tr", *HTMLParser.CDATA_CONTENT_ELEMENTS)


@lru_cache(maxsize=256)
def _parts_between(selectors: tuple[str, ...]) -> re.Pattern:
    """Finds what follows each "<" of a page up to the next, where small elements
    that no part of the selectors can match count as text.

    A small element holds only text, so leaving it out of the tree changes nothing
    for the others.  Most elements of a page are of this kind, such as its links.
    """
    wanted = [rf"{tag}\b" for tag in _NEVER_SMALL]
    for tag, classes, el_id in {part for sel in selectors for part in _parse_selector(sel)}:
        named = re.escape(el_id or "".join(classes[:1]))
        wanted.append((tag or "[a-z0-9]+") + r"\b" + (f"[^<>]*{named}" if named else ""))
    small = (rf"""<(?!{"|".join(wanted)})(?P<name>[a-z][a-z0-9]*+)"""
             r"""(?:[ \t\n][a-zA-Z][a-zA-Z0-9_:.-]*+(?:="[^"<>&]*+")?+)*+>[^<]*+</(?P=name)>""")
    return re.compile(rf"<([^<]*+(?:{small}[^<]*+)*+)")


def _read_plain(body: str, selectors: tuple[str, ...] | None = None) -> _Tree | None:
    """The tree of a page whose tags are all plain, in a tenth of the time that
    :class:`_Reader` takes; None for any other page.  With ``selectors``, it may
    lack elements that none of them is about."""
    tree = _Tree()
    elements, stack, chunks = tree.elements, tree.stack, tree.chunks
    text, *parts = body.split("<") if selectors is None else (
        body.partition("<")[0], *[m[0] for m in _parts_between(selectors).findall(body)])
    chunks.append(unescape(text))
    parts = iter(parts)
    for part in parts:
        tag, whole, text = part.partition(">")
        step = _step(tag) if whole else None
        if step is None:
            if part[:1].isalpha() or part[:1] in ("/", "!", "?"):
                return None
            chunks += "<", _Markup(part)  # as in "< 5 min"
            continue
        act, args = step
        name = args[0]
        if act is _Tree.close and stack and stack[-1].tag == name:
            stack.pop().end = len(chunks)
        elif act is _Tree.open and name not in _TABLE_PARTS and name not in VOID:
            el = _Element(*args, stack[-1] if stack else None, len(elements), chunks)
            elements.append(el)
            stack.append(el)
        else:
            act(tree, *args)
        if act is _Tree.open and name in HTMLParser.CDATA_CONTENT_ELEMENTS:
            # Its text goes on to its end tag, with "<" and "&" as they are.
            for part in parts:
                tag, whole, rest = part.partition(">")
                if whole and tag[:1] == "/" and tag[1:].strip().lower() == name:
                    break
                text += "<" + part
            else:
                return None
            chunks.append(text)
            tree.close(name)
            text = rest
        if text:
            chunks.append(_Markup(text) if "&" in text or "<" in text else text)
    return tree


def _read_any(body: str) -> _Tree:
    tree = _Tree()
    reader = _Reader(tree)
    for read in (lambda: reader.feed(body), reader.close):
        try:
            read()
        except Exception:
            pass
    return tree


def read_elements(body: str | None, selectors: tuple[str, ...] | None = None) -> list[_Element]:
    """The elements of a page; with ``selectors``, at least those that they are about."""
    if not body:
        return []
    tree = _read_plain(body, selectors) or _read_any(body)
    tree._pop_to(0)
    return tree.elements


_SIMPLE = re.compile(r"^([a-zA-Z0-9]*)((?:\.[\w-]+)*)(?:#([\w-]+))?$")


@lru_cache(maxsize=256)
def _parse_selector(sel: str):
    parts = []
    for token in sel.split():
        m = _SIMPLE.match(token)
        if not m:
            raise ValueError(f"unsupported selector {sel!r}")
        tag, cls, el_id = m.groups()
        parts.append((tag.lower() or None, tuple(c for c in cls.split(".") if c), el_id))
    return parts


def _simple_match(el: _Element, simple) -> bool:
    tag, classes, el_id = simple
    return ((tag is None or el.tag == tag) and (not classes or all(c in el.classes for c in classes))
            and (el_id is None or el.id == el_id))


def _matches(el: _Element, parts) -> bool:
    """Descendant-combinator match: the last part is the element itself."""
    if not _simple_match(el, parts[-1]):
        return False
    i, node = len(parts) - 2, el.parent
    while i >= 0 and node is not None:
        if _simple_match(node, parts[i]):
            i -= 1
        node = node.parent
    return i < 0


def _ancestor(el: _Element, pred):
    node = el.parent
    while node is not None:
        if pred(node):
            return node
        node = node.parent
    return None


def _cells_by_row(els: list[_Element]) -> dict[int, list[_Element]]:
    by_row: dict[int, list[_Element]] = {}
    for c in els:
        if c.tag in ("td", "th"):
            tr = _ancestor(c, lambda n: n.tag == "tr")
            if tr is not None:
                by_row.setdefault(tr.index, []).append(c)
    return by_row


def extract(body: str | None, spec: dict) -> dict:
    """Fields of one page under ``spec``:

    * ``lists``: selector -> texts of matching elements, in document order;
    * ``rows``: scope selector -> rows (``tr``) inside matching elements,
      each ``{"header": has th cells, "table": n, "cells": [texts]}``;
    * ``groups``: scope selector -> for each matching element, the text of
      the first descendant matching each child selector (or null);
    * ``elements``: 0 for a page without any.
    """
    groups = spec.get("groups", {})
    els = read_elements(body, (*spec.get("lists", ()), *spec.get("rows", ()), *groups, *chain(*groups.values())))
    out = {"elements": len(els) or len(read_elements(body)), "lists": {}, "rows": {}, "groups": {}}
    for sel in spec.get("lists", ()):
        parts = _parse_selector(sel)
        out["lists"][sel] = [e.text for e in els if _matches(e, parts)]
    tables = [e for e in els if e.tag == "table"]
    table_no = {e.index: n for n, e in enumerate(tables)}
    by_row = _cells_by_row(els) if spec.get("rows") else {}
    for sel in spec.get("rows", ()):
        parts = _parse_selector(sel)
        rows, inside = [], set()
        for e in els:
            if (e.parent is None or e.parent.index not in inside) and not _matches(e, parts):
                continue
            inside.add(e.index)
            if e.tag != "tr":
                continue
            cells = by_row.get(e.index, [])
            tbl = _ancestor(e, lambda n: n.tag == "table")
            rows.append({"header": any(c.tag == "th" for c in cells),
                         "table": table_no.get(tbl.index) if tbl is not None else None,
                         "cells": [c.text for c in cells]})
        out["rows"][sel] = rows
    for sel, children in groups.items():
        parts = _parse_selector(sel)
        child_parts = [_parse_selector(c) for c in children]
        recs = []
        for e in els:
            if not _matches(e, parts):
                continue
            rec = []
            for cp in child_parts:
                hit = next((d for d in els if d.index > e.index and _matches(d, cp)
                            and _ancestor(d, lambda n: n is e) is not None), None)
                rec.append(hit.text if hit is not None else None)
            recs.append(rec)
        out["groups"][sel] = recs
    return out


def cells(body: str | None) -> list[dict]:
    """Every addressable cell of a page: table cells by (row, cell) across
    all tables, and elements with a class or id or a heading/span tag by
    their index among elements of the same field."""
    els = read_elements(body)
    out = []
    rows = [e for e in els if e.tag == "tr" and _ancestor(e, lambda n: n.tag == "table")]
    by_row = _cells_by_row(els)
    for r, tr in enumerate(rows):
        for k, c in enumerate(by_row.get(tr.index, [])):
            out.append({"field": "table", "row_pos": r, "cell_pos": k, "text": c.text})
    seen: dict[str, int] = {}
    for e in els:
        fields = ([e.tag] if e.tag in HEADINGS else []) + ["." + c for c in dict.fromkeys(e.classes)]
        if e.id:
            fields.append("#" + e.id)
        for f in fields:
            n = seen.get(f, 0)
            seen[f] = n + 1
            out.append({"field": f, "row_pos": n, "cell_pos": 0, "text": e.text})
    return out


def fields_column(body: Column, page: Column, specs: dict[str, dict]) -> Column:
    """Pandas UDF column: the fields of each body under the spec that ``specs``
    has for its ``page`` value, as JSON text; NULL for a NULL body."""
    @F.pandas_udf("string")
    def _fields(bodies: pd.Series, pages: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else json.dumps(extract(b, specs[p])) for b, p in zip(bodies, pages)],
                         dtype=object)
    return _fields(body, page)


FIELDS_DDL = ("elements int, lists map<string, array<string>>, "
              "rows map<string, array<struct<header: boolean, table: int, cells: array<string>>>>, "
              "groups map<string, array<array<string>>>")


def with_fields(payloads: DataFrame, specs: dict[str, dict], name: str = "_h",
                source: str = "body", page: str = "airport") -> DataFrame:
    """Add the fields of the pages in ``source``; rows where it's NULL get NULL."""
    ship_package(payloads.sparkSession)
    return payloads.withColumn(name, F.from_json(fields_column(F.col(source), F.col(page), specs), FIELDS_DDL))


CELLS_DDL = "array<struct<field: string, row_pos: int, cell_pos: int, text: string>>"


def extract_html_cells(payloads: DataFrame) -> DataFrame:
    """Payload pages as addressable text cells, one row per cell; repeated
    payload rows count once."""
    @F.pandas_udf("string")
    def _cells(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda b: json.dumps(cells(b)))
    ship_package(payloads.sparkSession)
    html = spread(payloads).where(F.col("body").rlike(r"^\s*<"))
    x = html.select("payload_id", "request_key",
                    F.explode(F.from_json(_cells(F.col("body")), CELLS_DDL)).alias("c"))
    return x.select("payload_id", "request_key", "c.field", "c.row_pos", "c.cell_pos",
                    "c.text").dropDuplicates(["payload_id", "request_key", "field", "row_pos",
                                              "cell_pos"])
