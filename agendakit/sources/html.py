"""Stored web pages parsed into their nodes, one row per page.

A parsed page holds its nodes as one array in document (pre-order) order: elements with
their tag and attributes, and text nodes with their decoded text.  ``last_no`` is the
number of an element's last descendant, so the nodes inside an element are one slice of
the array, and ``parent_no`` tells siblings.  Queries read a page with ``filter``,
``slice`` and ``transform`` inside its own row, without joins or shuffles.

Parsing is the only Python step: it takes one page at a time, so memory is bounded by
the largest page, with the standard library's tolerant ``html.parser``.  Void elements
(``<br>``, ``<img>``...) never take children, an end tag closes the nearest open element
of its name (and any left open inside it), and stray end tags are ignored; text is kept
as is, white space included, with entities decoded.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Executors need not have this package installed: the parsing code travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content in HTML.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())

PAGE_COLUMNS = ["fetch_id", "agency", "page_key", "kind", "fetched_at"]

NODE = T.StructType([
    T.StructField("node_no", T.IntegerType()),
    T.StructField("last_no", T.IntegerType()),
    T.StructField("parent_no", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
])


class _NodeBuilder(HTMLParser):
    """Collects the nodes of one page, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = []
        self.open: list[dict] = []
        self.open.append(self._add("#document", {}, None))

    def _add(self, tag, attrs, text) -> dict:
        no = len(self.nodes)
        node = {"node_no": no, "last_no": no, "parent_no": self.open[-1]["node_no"] if self.open else -1,
                "depth": len(self.open), "tag": tag, "attrs": attrs, "text": text}
        self.nodes.append(node)
        return node

    def _close_from(self, i: int) -> None:
        for node in self.open[i:]:
            node["last_no"] = len(self.nodes) - 1
        del self.open[i:]

    def handle_starttag(self, tag, attrs):
        node = self._add(tag, {k: v or "" for k, v in attrs}, None)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, {k: v or "" for k, v in attrs}, None)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i]["tag"] == tag:
                self._close_from(i)
                return

    def handle_data(self, data):
        prev = self.nodes[-1]
        if prev["tag"] is None and prev["parent_no"] == self.open[-1]["node_no"]:
            prev["text"] += data  # text delivered in pieces stays one node
        else:
            self._add(None, None, data)


def parse_page(html: str | None) -> list[dict]:
    """The nodes of one page; a page without text has only its document node."""
    builder = _NodeBuilder()
    builder.feed(html or "")
    builder.close()
    builder._close_from(0)
    return builder.nodes


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Stored pages with their nodes as an array (one Arrow pass, no shuffle)."""
    nodes_type = to_arrow_type(T.ArrayType(NODE))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, html in enumerate(batch.column("html")):
                nodes = parse_page(html.as_py())
                for node in nodes:
                    node["attrs"] = None if node["attrs"] is None else list(node["attrs"].items())
                page = batch.slice(i, 1).select(PAGE_COLUMNS)
                yield pa.RecordBatch.from_arrays([*page.columns, pa.array([nodes], nodes_type)],
                                                 [*PAGE_COLUMNS, "nodes"])

    slim = pages.select(*PAGE_COLUMNS, "html")
    schema = T.StructType([*slim.drop("html").schema.fields, T.StructField("nodes", T.ArrayType(NODE))])
    return slim.mapInArrow(parse, schema)


def html_nodes(pages: DataFrame) -> DataFrame:
    """One row per node of every page."""
    return parsed_pages(pages).select(*PAGE_COLUMNS, F.inline("nodes"))


# -- reading the nodes of one page -------------------------------------------------

def has_class(node: Column, token: str) -> Column:
    """Whether the element's class attribute lists ``token`` as a whole word."""
    return F.array_contains(F.split(F.coalesce(node["attrs"]["class"], F.lit("")), r"\s+"), token)


def inside(nodes: Column, element: Column) -> Column:
    """The nodes inside ``element``, in order; null for a null element."""
    return F.slice(nodes, element["node_no"] + 2, element["last_no"] - element["node_no"])


def after(nodes: Column, element: Column) -> Column:
    """The nodes after ``element`` and all it holds, in order; null for a null element."""
    return F.slice(nodes, element["last_no"] + 2, F.size(nodes))


def first_node(nodes: Column, condition) -> Column:
    """The first node that meets ``condition``, else null."""
    return F.get(F.filter(nodes, condition), F.lit(0))


def inner_text(nodes: Column, element: Column) -> Column:
    """All text inside ``element`` in order, '' if it has none; null for a null element."""
    return F.array_join(F.transform(inside(nodes, element), lambda n: n["text"]), "")
