"""Flags, the fixed rule and agenda items checked against plain Python over collected lines (scale 0.01)."""

import os
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal as D

from agendakit.operators import layout as lo
from agendakit.plans import layout
from agendakit.sources.tables import Tables

NUMBER = re.compile(r"\d{1,3}\.?\s+", re.ASCII)
SUBNUMBER = re.compile(r"\d+\.\d+\s+", re.ASCII)
ROMAN = re.compile(r"(XC|XL|L?X{0,3})(IX|IV|V?I{0,3})\.\s+", re.ASCII)
LETTER = re.compile(r"[(]?[A-Za-z][).]?\s+", re.ASCII)
TIME = re.compile(r"[aA|pP].?[mM]", re.ASCII)
SECTION = re.compile(r"(\d+\.?(?=\s)|[(]?[A-Za-z][.)]?(?=\s)|(?:XC|XL|L?X{0,3})(?:IX|IV|V?I{0,3}))", re.ASCII)
ITEM = re.compile(r"(\d+[.)]?|[(]?[A-Za-z][.)]?|\d+\.\d+|\d+\.[A-Za-z])\s", re.ASCII)
ASCII_WS = " \t\n\x0b\f\r"


def flags(text, font):
    s = text.strip()
    clean = font.rsplit("+", 1)[-1].replace("MT", "")
    upper = any(c.isupper() for c in s) and not any(c.islower() or unicodedata.category(c) == "Lt" for c in s)
    return (int(upper), int(bool(NUMBER.match(s))), int(bool(SUBNUMBER.match(s))), int(bool(ROMAN.match(s))),
            int(bool(LETTER.match(s))), int(bool(TIME.search(s))), int("bold" in clean.lower()),
            int("italic" in clean.lower()))


def rule(f):
    upper, num, sub, _, letter, time, bold, _ = f
    if upper and bold:
        return "section_heading"
    if num or sub or letter:
        return "item_heading"
    if upper:
        return "meeting_heading"
    if time:
        return "other_text"
    return "item_text"


def section_split(text):
    number = SECTION.match(text).group(1)
    if not number:
        return "", text.strip(ASCII_WS)
    return number, re.sub(r"^\.", "", text.replace(number, "", 1)).strip(ASCII_WS)


def item_split(raw):
    body = raw.lstrip("*" + ASCII_WS)
    m = ITEM.match(body)
    number = m.group(1) if m else ""
    return number, (body[len(number):].lstrip(".()") if number else body).strip(ASCII_WS)


def test_flags_rule_and_items_match_python(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    lines = {(r.agency, r.agenda_id, r.line_no): r for r in layout.layout_lines(spark, tables_dir).collect()}
    feats = layout.line_features(spark, tables_dir).collect()
    names = ["uppercase", "starts_with_number", "starts_with_subnumber", "starts_with_roman_numeral",
             "starts_with_enum_letter", "includes_time", "font_bold", "font_italic"]
    for r in feats:
        line = lines[(r.agency, r.agenda_id, r.line_no)]
        assert tuple(r[n] for n in names) == flags(line.text, line.font_name), (line.text, line.font_name)

    labels = {(r.agency, r.agenda_id, r.line_no): r.label_class for r in layout.line_labels(spark, tables_dir).collect()}
    labelled_docs = {k[:2] for k in labels}
    scored = defaultdict(lambda: [0, 0])
    for r in feats:
        key = (r.agency, r.agenda_id, r.line_no)
        if labels.get(key) is not None:
            scored[r.agency][0] += 1
            scored[r.agency][1] += rule(tuple(r[n] for n in names)) == labels[key]
    got = {r.agency: (r.lines, r.accuracy) for r in layout.rule_accuracy(spark, tables_dir).collect()}
    assert set(got) == set(scored)
    for agency, (n, ok) in scored.items():
        assert got[agency][0] == n and abs(got[agency][1] - ok / n) < 1e-9

    want = set()
    for doc in labelled_docs:
        section, item = None, None
        doc_lines = sorted((k[2], v) for k, v in lines.items() if k[:2] == doc)
        items = []
        for no, line in doc_lines:
            cls = labels.get(doc + (no,)) or "other_text"
            if cls == "section_heading":
                section, item = (no,) + section_split(line.text), None
            elif cls == "item_heading" and section is not None:
                item = [section, no, line.text]
                items.append(item)
            elif cls == "item_text" and item is not None:
                item[2] += " " + line.text
        for sec, pos, raw in items:
            want.add(doc + (sec[0], sec[1], sec[2], pos) + item_split(raw))
    got = {(r.agency, r.agenda_id, r.section_pos, r.section_number, r.section_name, r.item_pos, r.item_number,
            r.item_text) for r in layout.agenda_items(spark, tables_dir).collect()}
    assert got == want


def test_section_and_item_numbers_match_python(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    lines = {(r.agency, r.agenda_id, r.line_no): r.text for r in layout.layout_lines(spark, tables_dir).collect()}
    labels = {(r.agency, r.agenda_id, r.line_no): r.label_class for r in layout.line_labels(spark, tables_dir).collect()}
    docs = {k[:2] for k in labels}
    classed = {k: labels.get(k) or "other_text" for k in lines if k[:2] in docs}
    want_sections = {k + section_split(lines[k]) for k, c in classed.items() if c == "section_heading"}
    want_items = {k + item_split(lines[k]) for k, c in classed.items() if c == "item_heading"}
    got_sections = {(r.agency, r.agenda_id, r.line_no, r.section_number, r.section_name)
                    for r in layout.section_numbers(spark, tables_dir).collect()}
    got_items = {(r.agency, r.agenda_id, r.line_no, r.item_number, r.item_text)
                 for r in layout.item_numbers(spark, tables_dir).collect()}
    assert got_sections == want_sections
    assert got_items == want_items


def test_running_headers_leave_the_numbering(spark, data_dir):
    """Lines rebuilt from the glyphs around each line start, in plain Python (scale 0.01)."""
    tables_dir = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, tables_dir)
    docs = layout.labelled_docs(t)
    glyphs = t.glyphs.join(layout.crop_pages(spark, tables_dir), ["agency", "agenda_id", "page_no", "glyph_no"]) \
        .join(docs, ["agency", "agenda_id"], "left_semi").collect()
    pages = defaultdict(list)
    for g in glyphs:
        pages[g.agency, g.agenda_id, g.page_no].append(g)
    starts = defaultdict(list)
    for a in layout.page_line_anchors(spark, tables_dir).collect():
        starts[a.agency, a.agenda_id, a.page_no].append((a.anchor_no, a.top))
    want, number, dropped = {}, defaultdict(int), 0
    for page in sorted(pages):
        for _, top in sorted(starts[page]):
            near = sorted((g.top, g.x0, g.glyph_no, g.text) for g in pages[page] if abs(g.top - top) <= 2)
            text = "".join(g[-1] for g in near)
            if re.fullmatch(r"Page [0-9]+( of the agenda)?", text.strip()) or text.strip().endswith("– BOARD AGENDA"):
                dropped += 1
                continue
            want[page[:2] + (number[page[:2]],)] = text
            number[page[:2]] += 1
    got = {(r.agency, r.agenda_id, r.line_no): r.text for r in layout.lines_of(t, docs).collect()}
    assert dropped and got == want


def test_labelled_item_headings_open_with_a_number(spark, data_dir):
    rows = layout.item_numbers(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and all(r.item_number for r in rows)


def test_lines_read_and_shuffle_glyphs_once(spark):
    page = "agency string, agenda_id string, page_no int"
    box = "width decimal(9,3), height decimal(9,3)"
    sizes = spark.createDataFrame([("a", "a_01-02-2020", 0, D("600"), D("800"))], f"{page}, {box}")
    shapes = spark.createDataFrame([], f"{page}, {box}, shape_no int, kind string, top decimal(9,3), bottom decimal(9,3), "
                                       "y0 decimal(9,3), y1 decimal(9,3)")
    # Made up: a line that a glyph of the next one's band joins, and one that opens with a space.
    drawn = [("b", 20, "100"), ("a", 10, "100"), ("c", 30, "101.5"), ("d", 10, "103"), (" ", 10, "200"), ("e", 25, "200.5")]
    glyphs = spark.createDataFrame(
        [("a", "a_01-02-2020", 0, n, text, f"font{n}", 9.0, D(x), D(top), D(top) + 9) for n, (text, x, top) in enumerate(drawn)],
        f"{page}, glyph_no int, text string, fontname string, size double, x0 decimal(9,3), top decimal(9,3), bottom decimal(9,3)")
    lines = lo.layout_lines(sizes, shapes, glyphs)
    assert [(r.line_no, r.text, r.first_char, r.font_name, r.left_inset) for r in lines.orderBy("line_no").collect()] == [
        (0, "abc", "a", "font1", 10.0), (1, "cd", "d", "font3", 10.0), (2, " e", " ", "font4", 25.0)]
    leaves = lines._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").splitlines()
    assert sum("fontname" in leaf or "glyph_no" in leaf for leaf in leaves) == 1
