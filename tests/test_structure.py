"""Structuring classed lines into sections and items, checked against a sequential model."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st_

from agendakit.operators import structure as st

CLASSES = ["meeting_heading", "section_heading", "item_heading", "item_text", "other_text"]
SCHEMA = "agency string, agenda_id string, page_no int, line_no int, text string, line_class string"


def sequential(classes, texts):
    """A direct reading of the structuring rules: one pass in line order."""
    sections, orphans, section, item = [], [], None, None
    for no, (cls, text) in enumerate(zip(classes, texts)):
        if cls == "section_heading":
            section = {"pos": no, "items": []}
            sections.append(section)
            item = None
        elif cls == "item_heading":
            if section is None:
                orphans.append((no, "item_before_section"))
            else:
                item = {"pos": no, "text": text}
                section["items"].append(item)
        elif cls == "item_text":
            if item is None:
                orphans.append((no, "text_without_item"))
            else:
                item["text"] += " " + text
    return sections, orphans


def frame(spark, classes, texts, per_page=3):
    rows = [("a", "a_01-02-2016", no // per_page, no, t, c) for no, (c, t) in enumerate(zip(classes, texts))]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_item_section_text_gives_two_orphans(spark):
    placed = st.place_lines(frame(spark, ["item_heading", "section_heading", "item_text"], ["1. A", "B", "c"]))
    got = sorted((r.line_no, r.reason) for r in st.orphan_lines(placed).collect())
    assert got == [(0, "item_before_section"), (2, "text_without_item")]


@settings(max_examples=15, deadline=None)
@given(st_.lists(st_.sampled_from(CLASSES), min_size=1, max_size=14))
def test_structure_matches_sequential_rules(spark, classes):
    texts = [f"{i}. line {i}" for i in range(len(classes))]
    placed = st.place_lines(frame(spark, classes, texts))
    sections, orphans = sequential(classes, texts)
    got_items = sorted((r.section_pos, r.item_pos, r.item_text_raw) for r in st.items(placed).collect())
    want_items = sorted((s["pos"], i["pos"], i["text"]) for s in sections for i in s["items"])
    assert got_items == want_items
    assert sorted((r.line_no, r.reason) for r in st.orphan_lines(placed).collect()) == sorted(orphans)
    nested = st.nest_agendas(frame(spark, classes, texts).select("agency", "agenda_id").distinct(), placed).collect()
    assert len(nested) == 1
    assert [len(s.items) for s in nested[0].meeting_sections] == [len(s["items"]) for s in sections]
