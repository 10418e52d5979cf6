"""Glyphs travel packed, and lines don't depend on how a page's glyphs lie in the table."""

from decimal import Decimal

from pyspark.sql import functions as F

from agendakit.operators import layout as lo
from agendakit.operators.stacks import glyph_stacks

GLYPHS = ("agency string, agenda_id string, page_no int, glyph_no int, text string, fontname string, size double, "
          "x0 decimal(9,3), top decimal(9,3), bottom decimal(9,3)")
SIZES = "agency string, agenda_id string, page_no int, width decimal(9,3), height decimal(9,3)"
SHAPES = ("agency string, agenda_id string, page_no int, shape_no int, kind string, width decimal(9,3), "
          "height decimal(9,3), top decimal(9,3), bottom decimal(9,3), y0 decimal(9,3), y1 decimal(9,3)")


def test_packed_glyphs_give_the_same_lines_in_any_order(spark):
    wording = ["1. Minutes of June", "Approve them", " indented"]  # made up for the test
    rows = [("a", "a_01-02-2003", p, 100 * n + i, c, f"F{n}", 10.0, Decimal(50 + 5 * i), Decimal(100 + 20 * n), Decimal(110 + 20 * n))
            for p in range(3) for n, text in enumerate(wording) for i, c in enumerate(text)]
    # A larger glyph that starts at the same height belongs to the same line.
    rows.append(("a", "a_01-02-2003", 0, 999, "!", "Big", 14.0, Decimal(400), Decimal(100), Decimal(114)))
    glyphs = spark.createDataFrame(rows, GLYPHS).coalesce(1)
    stacks = glyph_stacks(glyphs)
    assert stacks.count() == 3 * len(wording) + 1
    assert stacks.agg(F.sum(F.size("glyphs"))).first()[0] == len(rows)

    sizes = spark.createDataFrame([("a", "a_01-02-2003", p, Decimal(612), Decimal(792)) for p in range(3)], SIZES)
    for order in (glyphs, glyphs.repartition(7, "x0"), glyphs.orderBy(F.desc("x0"))):
        lines = lo.layout_lines(sizes, spark.createDataFrame([], SHAPES), order).orderBy("line_no").collect()
        assert [r.text for r in lines] == [wording[0] + "!", *wording[1:], *wording * 2]
        assert [(r.font_name, r.font_size, r.left_inset) for r in lines[:3]] == [("F0", 10.0, 50.0), ("F1", 10.0, 50.0), ("F2", 10.0, 55.0)]


def test_stacks_of_one_line_come_together_in_order(spark):
    """Glyphs of one line, made up for the test, in two heights; one of them is drawn as two letters."""
    letters = [(" ", 10), ("o", 12), ("ffi", 14), ("c", 16), ("e", 18), (" ", 20), ("é", 22), ("𝟚", 24)]
    rows = [("a", "a_01-02-2003", 0, n, c, "F", 10.0, Decimal(x) + Decimal("0.125"), Decimal(100), Decimal(110 + n % 2))
            for n, (c, x) in enumerate(letters)]
    glyphs = spark.createDataFrame(rows, GLYPHS)
    sizes = spark.createDataFrame([("a", "a_01-02-2003", 0, Decimal(612), Decimal(792))], SIZES)
    for order in (glyphs.coalesce(1), glyphs.repartition(5, "x0")):
        [run] = lo.page_runs(lo.crop_glyphs(glyph_stacks(order), lo.page_bands(sizes, spark.createDataFrame([], SHAPES)))).first().runs
        assert (run.text, run.lead, run.inked, run.first.glyph_no) == (" office é𝟚", " ", Decimal("12.125"), 0)


def test_a_stack_holds_its_text_and_steps_instead_of_a_record_for_each_glyph(spark):
    rows = [("a", "a_01-02-2003", 0, n, c, "F", 10.0, Decimal(50 + 5 * n), Decimal(100), Decimal(110)) for n, c in enumerate("Minutes")]
    [stack] = glyph_stacks(spark.createDataFrame(rows, GLYPHS).coalesce(1)).collect()
    assert stack.text == "Minutes" and len(set(stack.glyphs[1:])) == 1


def test_glyphs_of_many_pages_may_lie_mixed(spark):
    """Glyphs made up for the test: the table holds the first one of every agenda, then every second one, and so on."""
    text = "Minutes of the meeting of June"
    rows = [("a", f"a{k}_01-02-2003", 0, n, c, "F", 10.0, Decimal(50 + 5 * n), Decimal(100), Decimal(110))
            for n, c in enumerate(text) for k in range(500)]
    stacks = glyph_stacks(spark.createDataFrame(rows, GLYPHS).coalesce(1)).collect()
    assert len(stacks) == 500 and {s.text for s in stacks} == {text}
