"""Glyphs packed by where they stand, before they leave the task that reads them.

A drawn character takes far more room as a row of its own than as an entry of its line.  A
page's rows need not lie together in the table, only near each other; a stack whose glyphs lie
further apart comes in parts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE = ["agency", "agenda_id", "page_no"]
PLACE = [*PAGE, "top", "bottom"]
STYLED = ["x0", "glyph_no", "fontname", "size", "text"]
STACK = ("agency string, agenda_id string, page_no int, top decimal(9,3), bottom decimal(9,3), glyphs array<bigint>, text string, "
         "first struct<x0:decimal(9,3),glyph_no:int,fontname:string,size:double,text:string>")
# A glyph's place on its line is one number: x0 in thousandths of a point, then 32 bits of glyph_no + 1.
NUMBER_BITS = 32
NO_X = -(1 << 31)
# Glyphs that are packed together.  Where a table mixes the glyphs of many pages, so many still hold whole lines.
ROWS_PACKED = 1 << 19


def _thousandths(points: pa.Array) -> np.ndarray:
    """Decimal(9,3) points times 1000, ``NO_X`` for nulls; such numbers fit the lower half of each value."""
    halves = np.frombuffer(points.buffers()[1], np.int64)[2 * points.offset:2 * (points.offset + len(points)):2]
    return np.where(points.is_null(), NO_X, halves) if points.null_count else halves


def _page_codes(rows: pa.RecordBatch) -> np.ndarray:
    """A number for each row's page, wherever in ``rows`` the page's glyphs stand."""
    codes = np.zeros(rows.num_rows, np.int64)
    for name in PAGE:
        column = rows.column(name).dictionary_encode(null_encoding="encode")
        codes = codes * len(column.dictionary) + column.indices.to_numpy()
    return codes


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``ROWS_PACKED``."""
    held, n = [], 0
    for rows in batches:
        held.append(rows)
        n += rows.num_rows
        if n >= ROWS_PACKED:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if n:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _stretches(batches):
        number = pc.fill_null(pc.add(rows.column("glyph_no").cast(pa.int64()), 1), 0).to_numpy()
        line = [_page_codes(rows), _thousandths(rows.column("top")), _thousandths(rows.column("bottom"))]
        place = (_thousandths(rows.column("x0")) << NUMBER_BITS) + number
        order = np.lexsort([place, *reversed(line)])
        place, text = place[order], rows.column("text").take(pa.array(order))
        # A glyph that isn't one character stands alone, so that a longer stack's text can be taken apart again.
        alone = pc.fill_null(pc.not_equal(pc.utf8_length(text), 1), True).to_numpy(zero_copy_only=False)
        new = np.ones(rows.num_rows, bool)
        new[1:] = np.logical_or.reduce([alone[1:], alone[:-1], *(np.diff(key[order]) != 0 for key in line)])
        starts = np.flatnonzero(new)
        steps = np.where(new, place, place - np.roll(place, 1))
        ends = pa.array(np.append(starts, rows.num_rows), pa.int32())
        heads = rows.take(pa.array(order[starts]))
        yield pa.RecordBatch.from_arrays(
            [*map(heads.column, PLACE), pa.ListArray.from_arrays(ends, pa.array(steps)),
             pc.binary_join(pa.ListArray.from_arrays(ends, text), ""),
             pa.StructArray.from_arrays([heads.column(n) for n in STYLED], STYLED)],
            [*PLACE, "glyphs", "text", "first"])


def glyph_stacks(glyphs: DataFrame) -> DataFrame:
    """One or more rows per page, top and bottom with the glyphs there from left to right.

    ``text`` has a character for each of ``glyphs``, which holds the first one's place and the
    steps from each to the next: they repeat with the letters, so they compress well.  A glyph
    that isn't one character has a row of its own.  ``first`` is the first glyph.
    """
    return glyphs.select(*PLACE, *STYLED).mapInArrow(_stack, STACK)


def _place(stack: Column, i: Column) -> Column:
    """The place of a stack's glyph number ``i``, from 0."""
    return F.aggregate(F.slice(stack["glyphs"], F.lit(1), i + 1), F.lit(0).cast("bigint"), lambda at, step: at + step)


def joined(stacks: Column) -> Column:
    """What an array of stacks at one top holds together, read from left to right.

    A struct of the ``text``, its first glyph's text (``lead``) and the x0 of the first glyph
    that is no space (``inked``).
    """
    def result(text: Column, lead: Column, place: Column) -> Column:
        x = F.shiftright(place, NUMBER_BITS)
        inked = F.when(x > NO_X, (x / 1000).cast("decimal(9,3)"))
        return F.struct(text.alias("text"), lead.alias("lead"), inked.alias("inked"))

    def single_glyphs(s: Column) -> Column:
        character = lambda i: F.when(F.size(s["glyphs"]) == 1, s["text"]).otherwise(F.substring(s["text"], i + 1, F.lit(1)))
        return F.transform(s["glyphs"], lambda _, i: F.struct(_place(s, i).alias("place"), character(i).alias("text")))

    def of_many(g: Column) -> Column:
        return result(F.array_join(g["text"], ""), g[0]["text"], F.get(F.filter(g, lambda c: c["text"] != " "), F.lit(0))["place"])

    def of_one(s: Column) -> Column:
        spaces = F.length(s["text"]) - F.length(F.ltrim(s["text"]))
        return result(s["text"], F.substring(s["text"], 1, 1), F.when(spaces < F.size(s["glyphs"]), _place(s, spaces)))

    # Lambdas bind what they are given, so the glyphs are sorted once and not anew for every use.
    many = F.transform(F.array(F.sort_array(F.flatten(F.transform(stacks, single_glyphs)))), of_many)[0]
    return F.when((F.size(stacks) == 1) & (F.size(stacks[0]["glyphs"]) > 1), of_one(stacks[0])).otherwise(many)
