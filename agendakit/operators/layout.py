"""Page layout: from positioned glyphs and ruled shapes to numbered text lines.

Plan shape.  Glyphs are by far the largest table, so they are shuffled once, by the page
``(agency, agenda_id, page_no)``; every glyph-level step groups by the page or by the page
plus a finer key, which that partitioning serves.  For text lines they travel packed, in
one stack per ``top`` and ``bottom`` instead of a row each.  Where a page's band is known,
its stacks become one run per distinct ``top``, and its lines are put together from those
short runs.  A page is bounded by its physical size, so no step collects more than one page into
a row, and an agency holding a large share of the pages spreads over many page keys.

Coordinates are ``decimal(9,3)`` points: ``top``/``bottom`` run down from the page
top, ``y0``/``y1`` up from the page foot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendakit.operators.stacks import glyph_stacks, joined

PAGE = ["agency", "agenda_id", "page_no"]
DOC = ["agency", "agenda_id"]

# Distance in points within which a glyph belongs to a line anchor, and the least
# distance from the previous anchor at which a glyph starts a new line.
LINE_BAND = 2
HEADER_DEFAULT = 30
HEADER_LIMIT_LATER_PAGES = 100
FOOTER_LIMIT = 200

# Lines that stand at the head or foot of every page and belong to no agenda text.
RUNNING_HEADER = r"(?U)^\s*Page [0-9]+( of the agenda)?\s*$|– BOARD AGENDA\s*$"


def large_boxes(shapes: DataFrame, page_sizes: DataFrame) -> DataFrame:
    """Rectangles wider than half their page and taller than a tenth of it."""
    return (
        shapes.filter(F.col("kind") == "rect")
        .join(page_sizes.select(*PAGE, F.col("width").alias("pw"), F.col("height").alias("ph")), PAGE)
        .filter((F.col("width") > F.col("pw") / 2) & (F.col("height") > F.col("ph") / 10))
        .select(*PAGE, "shape_no", "top", "bottom")
    )


def page_bands(page_sizes: DataFrame, shapes: DataFrame) -> DataFrame:
    """One row per page: its size, header and footer, the kept band and the boxes in it.

    header: the least ``bottom`` of the page's rules and large boxes when it lies above
    the limit (half the height on the first page, else 100 points), else 30.
    footer: ``y1`` of the rule with the least ``y0`` (first drawn on ties) when that
    ``y0`` is under 200, else 0.  The band runs from the header down to
    ``height - footer``.  Boxes are rectangles clipped to the band that stay wider
    than half the page and taller than a tenth of the band.
    """
    sizes = page_sizes.select(*PAGE, "width", "height")
    s = shapes.join(sizes.select(*PAGE, F.col("width").alias("pw"), F.col("height").alias("ph")), PAGE)
    is_line = F.col("kind") == "line"
    is_large = ((F.col("kind") == "rect") & (F.col("width") > F.col("pw") / 2)
                & (F.col("height") > F.col("ph") / 10))
    per_page = s.groupBy(*PAGE).agg(
        F.min(F.when(is_line | is_large, F.col("bottom"))).alias("m"),
        F.min(F.when(is_line, F.struct("y0", "shape_no", "y1"))).alias("low_rule"),
        F.collect_list(F.when(F.col("kind") == "rect", F.struct("top", "bottom", F.col("width").alias("w"))))
        .alias("rects"),
    )
    limit = F.when(F.col("page_no") == 0, F.col("height") / 2).otherwise(F.lit(HEADER_LIMIT_LATER_PAGES))
    header = F.when(F.col("m").isNotNull() & (F.col("m") < limit), F.col("m")).otherwise(F.lit(HEADER_DEFAULT))
    footer = F.when(F.col("low_rule.y0") < FOOTER_LIMIT, F.col("low_rule.y1")).otherwise(F.lit(0))
    bands = (
        sizes.join(per_page, PAGE, "left")
        .select(*PAGE, "width", "height",
                header.cast("decimal(9,3)").alias("header"),
                footer.cast("decimal(9,3)").alias("footer"),
                F.coalesce("rects", F.array()).alias("rects"))
        .withColumn("band_start", F.col("header"))
        .withColumn("band_end", (F.col("height") - F.col("footer")).cast("decimal(9,3)"))
    )
    band_h = F.col("band_end") - F.col("band_start")
    clipped = F.transform(
        F.filter("rects", lambda r: (r["bottom"] > F.col("band_start")) & (r["top"] < F.col("band_end"))),
        lambda r: F.struct(F.greatest(r["top"], F.col("band_start")).alias("top"),
                           F.least(r["bottom"], F.col("band_end")).alias("bottom"),
                           r["w"].alias("w")))
    boxes = F.transform(
        F.filter(clipped, lambda r: (r["w"] > F.col("width") / 2) & ((r["bottom"] - r["top"]) > band_h / 10)),
        lambda r: F.struct(r["top"].alias("top"), r["bottom"].alias("bottom")))
    return bands.withColumn("boxes", boxes).drop("rects")


def header_bounds(bands: DataFrame) -> DataFrame:
    return bands.select(*PAGE, "header")


def footer_bounds(bands: DataFrame) -> DataFrame:
    return bands.select(*PAGE, "footer")


def crop_glyphs(glyphs: DataFrame, bands: DataFrame) -> DataFrame:
    """Glyphs overlapping their page's band, with an ``in_box`` flag.

    Glyphs of pages without a size are dropped by the inner join.  A glyph is boxed
    when it lies vertically inside one of the page's large boxes (x is ignored).
    Only top and bottom count, so whole stacks of glyphs are cropped alike.
    """
    b = bands.select(*PAGE, "band_start", "band_end", "boxes")
    # Glyphs are the bulk of the data: shuffle them by page once, so that every later
    # page-keyed step reuses this partitioning, and look their page up without sorting them.
    return (
        glyphs.join(b.hint("shuffle_hash"), PAGE)
        .filter((F.col("bottom") > F.col("band_start")) & (F.col("top") < F.col("band_end")))
        .withColumn("in_box", F.exists("boxes", lambda x: (F.col("top") >= x["top"]) & (F.col("bottom") <= x["bottom"])))
        .drop("band_start", "band_end", "boxes")
    )


def page_anchors(cropped: DataFrame) -> DataFrame:
    """One row per page with the sorted array of its line anchors.

    Visiting glyphs in (top, x0, glyph_no) order from ``prev = 0``, a glyph outside
    every box starts a line when it is at least 2 points from ``prev``; the start
    becomes the new ``prev``.  Only the first unboxed glyph at each distinct top can
    start a line, so the fold runs over the page's distinct tops, a short array.
    """
    # The first glyph at a top in (x0, glyph_no) order, packed into one long so the
    # grouping runs as a hash aggregate: x0 in thousandths of a point (|x0| < 10^6 for
    # decimal(9,3)) times 2^31, plus glyph_no (0 <= glyph_no < 2^31).
    packed = (F.col("x0") * 1000).cast("long") * F.lit(1 << 31) + F.col("glyph_no").cast("long")
    tops = cropped.filter(~F.col("in_box")).groupBy(*PAGE, "top").agg(F.min(packed).alias("first"))
    anchor = F.struct("top", F.pmod(F.col("first"), F.lit(1 << 31)).cast("int").alias("glyph_no"))
    per_page = tops.groupBy(*PAGE).agg(F.array_sort(F.collect_list(anchor)).alias("tops"))
    return per_page.select(*PAGE, line_starts(F.col("tops"), "array<struct<top:decimal(9,3),glyph_no:int>>").alias("anchors"))


def line_starts(tops: F.Column, kind: str) -> F.Column:
    """Those of a page's sorted ``tops`` (structs with ``top``, an array of type ``kind``) that start a line."""
    start = F.struct(F.lit(0).cast("decimal(9,3)").alias("prev"), F.array().cast(kind).alias("starts"))
    return F.aggregate(
        tops, start,
        lambda acc, t: F.when(F.abs(t["top"] - acc["prev"]) >= LINE_BAND,
                              F.struct(t["top"].alias("prev"), F.concat(acc["starts"], F.array(t)).alias("starts")))
        .otherwise(acc),
        lambda acc: acc["starts"])


def line_anchors(anchors: DataFrame) -> DataFrame:
    """Flat anchors: one row per line start with its number on the page."""
    return anchors.select(*PAGE, F.posexplode("anchors").alias("anchor_no", "a")).select(
        *PAGE, F.col("anchor_no").cast("int").alias("anchor_no"),
        F.col("a.top").alias("top"), F.col("a.glyph_no").alias("first_glyph_no"))


def page_runs(cropped: DataFrame) -> DataFrame:
    """One row per page with its ``runs``: what stands at each distinct top, from the top down.

    ``cropped`` are the page's cropped glyph stacks.

    A run has its ``text`` in (x0, glyph_no) order, its first character (``lead``), the x0 of
    its first glyph that is no space (``inked``) and its first glyph outside every box
    (``first``), each null if there is none.
    """
    first = F.min(F.when(~F.col("in_box"), F.col("first")))
    at_top = cropped.groupBy(*PAGE, "top").agg(
        F.collect_list(F.struct("glyphs", "text")).alias("stacks"), first.alias("first"))
    read = at_top.select(*PAGE, "top", joined(F.col("stacks")).alias("m"), "first")
    return read.select(*PAGE, F.struct("top", "m.text", "m.lead", "m.inked", "first").alias("run")).groupBy(*PAGE).agg(F.sort_array(F.collect_list("run")).alias("runs"))


def assemble_lines(runs: DataFrame) -> DataFrame:
    """Text lines around each anchor, one row per (page, anchor), from :func:`page_runs`.

    Members are all cropped glyphs of the page (boxed ones included) within 2 points
    of the anchor, so a glyph may join two lines.  Text joins members in
    (top, x0, glyph_no) order.  Font, size and first character come from the glyph
    that started the line; the inset is its x0 rounded half up, or that of the first
    non-space member when the first member is a space.
    """
    starts = line_starts(F.filter("runs", lambda r: r["first"].isNotNull()), runs.schema["runs"].dataType.simpleString())
    members = F.transform(starts, lambda a: F.struct(a["first"].alias("first"), F.filter(
        "runs", lambda r: (r["top"] >= a["top"] - LINE_BAND) & (r["top"] <= a["top"] + LINE_BAND)).alias("runs")))
    inked = lambda line: F.get(F.array_compact(line["runs"]["inked"]), F.lit(0))
    lines = F.transform(members, lambda line: F.struct(
        F.array_join(line["runs"]["text"], "").alias("text"), line["first"].alias("first"),
        F.when(line["runs"][0]["lead"] == " ", F.coalesce(inked(line), line["first"]["x0"]))
        .otherwise(line["first"]["x0"]).alias("inset")))
    return runs.select(*PAGE, F.posexplode(lines).alias("anchor_no", "line")).select(
        *PAGE, F.col("anchor_no").cast("int").alias("anchor_no"), "line.text",
        F.col("line.first.text").alias("first_char"),
        F.col("line.first.fontname").alias("font_name"),
        F.col("line.first.size").alias("font_size"),
        F.round("line.inset", 0).cast("double").alias("left_inset"),
    )


def is_running_header(text: F.Column) -> F.Column:
    """Whether a line only repeats a page number or the board's title on every page."""
    return text.rlike(RUNNING_HEADER)


def number_lines(lines: DataFrame) -> DataFrame:
    """Drop running headers and footers, then number an agenda's other lines from 0.

    Some pages have no rule that marks their header, so the crop keeps its text; only the
    assembled line tells it from the body.  Numbers follow (page_no, anchor_no) and count
    blank lines.  The row number streams over one agenda's sorted lines, which Spark can
    spill, so a very long agenda costs time but no memory.
    """
    in_agenda = Window.partitionBy(*DOC).orderBy("page_no", "anchor_no")
    date_text = F.regexp_extract("agenda_id", r"(\d{2}-\d{2}-\d{4})$", 1)
    return (
        lines.filter(~is_running_header(F.col("text")))
        .withColumn("line_no", (F.row_number().over(in_agenda) - 1).cast("int"))
        .withColumn("line_id", F.concat_ws("_", "agency", date_text, F.col("anchor_no").cast("string")))
        .select(*PAGE, "line_no", "line_id", "text", "first_char", "font_name", "font_size", "left_inset")
    )


def layout_lines(page_sizes: DataFrame, shapes: DataFrame, glyphs: DataFrame) -> DataFrame:
    """All text lines of the given agendas, numbered across pages."""
    return number_lines(assemble_lines(page_runs(crop_glyphs(glyph_stacks(glyphs), page_bands(page_sizes, shapes)))))


def layout_integrity(page_sizes: DataFrame, shapes: DataFrame, glyphs: DataFrame) -> DataFrame:
    """Glyph and shape rows no page can hold, with a reason.

    ``no_page`` when the page has no size; ``off_page`` when the row lies above the
    top, below the foot, upside down or (glyphs) left or right of the page.
    """
    sizes = page_sizes.select(*PAGE, F.col("width").alias("pw"), F.col("height").alias("ph"))

    def check(df: DataFrame, source: str, item: str, with_x: bool) -> DataFrame:
        off = (F.col("top") < 0) | (F.col("bottom") > F.col("ph")) | (F.col("bottom") < F.col("top"))
        if with_x:
            off = off | (F.col("x0") < 0) | (F.col("x0") > F.col("pw"))
        reason = F.when(F.col("ph").isNull(), "no_page").when(off, "off_page")
        cols = [*PAGE, item, "top", "bottom"] + (["x0"] if with_x else [])
        return (
            df.select(*cols).join(sizes, PAGE, "left")
            .select(F.lit(source).alias("source"), "agency", "agenda_id", "page_no",
                    F.col(item).alias("item_no"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
        )

    return check(glyphs, "glyphs", "glyph_no", True).unionByName(check(shapes, "shapes", "shape_no", False))


def line_counts(page_sizes: DataFrame, shapes: DataFrame, glyphs: DataFrame) -> DataFrame:
    """Layout lines per agenda: its assembled lines less running headers and footers."""
    runs = page_runs(crop_glyphs(glyph_stacks(glyphs), page_bands(page_sizes, shapes)))
    lines = assemble_lines(runs).filter(~is_running_header(F.col("text")))
    return lines.groupBy(*DOC).agg(F.count(F.lit(1)).alias("lines"))


def pages_per_agenda(page_sizes: DataFrame, shapes: DataFrame, glyphs: DataFrame) -> DataFrame:
    """Per agenda with page sizes: pages, glyph rows, layout lines and rule shapes."""
    pages = page_sizes.groupBy(*DOC).agg(F.count(F.lit(1)).alias("pages"))
    g = glyphs.groupBy(*DOC).agg(F.count(F.lit(1)).alias("glyphs"))
    n = line_counts(page_sizes, shapes, glyphs)
    r = shapes.filter(F.col("kind") == "line").groupBy(*DOC).agg(F.count(F.lit(1)).alias("rules"))
    out = pages.join(g, DOC, "left").join(n, DOC, "left").join(r, DOC, "left")
    return out.select(*DOC, "pages", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("glyphs", "lines", "rules")])
