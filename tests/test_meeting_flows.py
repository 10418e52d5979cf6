"""Whole flows and their follow-up queries on small tables; all rows are made up for the test."""

import datetime as dt
import tempfile

import pytest
from agendakit.plans import follow_up
from agendakit.sources.tables import SCHEMAS, scan_manifest

T0 = dt.datetime(2016, 4, 1)
SECTION = ('<div class="wrap-category"><div class="category"><span class="category-name">{}</span></div></div>'
           '<div id="{}"></div>')
ITEM = '<div id="ai-name">1. {}</div>'


@pytest.fixture(scope="module")
def tables_dir(spark):
    folder = tempfile.mkdtemp(prefix="meetings-")
    rows = {
        "agencies": [("oak", "k12", "pdf", None, [], None), ("elm", "k12", "boarddocs", "elm", [], None)],
        "manifest": [
            (0, "oak", "oak_04-04-2016", "04-04-2016", "u/a.pdf", True, False, False, None, None, None),
            (1, "oak", "oak_05-02-2016", "05-02-2016", "u/b.pdf", False, False, False, None, None, None),
            (2, "elm", "E1", "04-05-2016", None, None, None, False, "E1", "Regular", "Regular"),
            (3, "elm", "E2", "04-19-2016", None, None, None, False, "E2", "Special", "Special"),
            (4, "elm", "E3", "05-03-2016", None, None, None, False, "E3", "Regular", "Regular"),
            (5, "elm", "E4", "05-17-2016", None, None, None, False, "E4", "Regular", "Regular"),
            (6, "ash", "ash_04-04-2016", "04-04-2016", "u/c.pdf", False, False, False, None, None, None)],
        "responses": [("u/a.pdf", T0, 200, bytearray(b"x")), ("u/b.pdf", T0, 404, bytearray(b""))],
        "html_pages": [
            (0, "elm", "elm/E1", "outline", T0, "<p>No sections yet</p>"),
            (1, "elm", "elm/E2", "outline", T0, SECTION.format("A. OPENING", "I1")),
            (2, "elm", "elm/E2/I1", "item", T0, ITEM.format("Call to  order")),
            (3, "elm", "elm/E3", "outline", T0, SECTION.format("A. OPENING", "I2") + SECTION.format("B. END", "I9")),
            (4, "elm", "elm/E3/I2", "item", T0, ITEM.format("CALL TO ORDER"))],
        "page_sizes": [("oak", "oak_04-04-2016", 1, 612, 792)],
        "shapes": [], "glyphs": [], "label_events": [],
        "line_files": [],
    }
    for name, values in rows.items():
        text = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        loose = spark.createDataFrame(values, text.replace("decimal(9,3)", "int"))
        loose.select(*[loose[f.name].cast(f.dataType) for f in SCHEMAS[name].fields]).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def test_blocked_meetings(spark, tables_dir):
    got = {r.agenda_id: r.blocker for r in follow_up.blocked_meetings(spark, tables_dir).collect()}
    assert got == {"oak_04-04-2016": "no_text", "oak_05-02-2016": "fetch_failed", "ash_04-04-2016": "unsupported",
                   "E1": "ready", "E2": "ready", "E3": "missing_items", "E4": "no_outline"}


def test_recurring_items(spark, tables_dir):
    got = [tuple(r) for r in follow_up.recurring_items(spark, tables_dir).collect()]
    assert got == [("elm", "call to order", 2, 2, dt.date(2016, 4, 19), dt.date(2016, 5, 3), 14)]


def write_tables(spark, **tables):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_agenda_history_follows_each_value(spark):
    """An item moves to another section, is dropped and comes back; its page changes once."""
    day = lambda n: T0 + dt.timedelta(days=n)
    outline = lambda n, at, html: (n, "elm", "elm/M", "outline", day(at), html)
    one, two = SECTION.format("A. OPENING", "I1"), SECTION.format("B. END", "I1")
    folder = write_tables(spark, html_pages=[
        outline(5, 0, one), outline(2, 1, one), outline(3, 2, two), outline(4, 3, "<p>Empty</p>"), outline(9, 4, two),
        outline(8, 4, two + one), (20, "elm", "elm/M/I1", "item", day(0), ITEM.format("Roads")),
        (21, "elm", "elm/M/I1", "item", day(5), ITEM.format("Roads")), (22, "elm", "elm/M/I1", "item", day(6), ITEM.format("roads"))])
    rows = follow_up.agenda_history(spark, folder).collect()
    assert {(r.agency, r.boarddocs_id, r.item_id) for r in rows} == {("elm", "M", "I1")}
    got = {(r.field, r.from_fetch): (r.value, r.valid_from, r.valid_to) for r in rows}
    assert len(got) == len(rows)
    assert got == {
        ("section", 5): ("A. OPENING", day(0), day(2)), ("section", 3): ("B. END", day(2), day(3)),
        ("section", 8): ("B. END", day(4), None),
        ("name", 20): ("1. Roads", day(0), day(6)), ("name", 22): ("1. roads", day(6), None),
        ("body", 20): (None, day(0), None), ("type", 20): ("", day(0), None), ("recommendation", 20): ("", day(0), None)}
