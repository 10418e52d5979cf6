"""Structuring: classed lines into sections and numbered items of each meeting.

A ``section_heading`` opens a section and closes the open item; an ``item_heading``
opens an item in the open section (before any section it is dropped); ``item_text``
appends a space and its text to the open item (with none it is dropped); other
classes change nothing.

The "latest heading so far" of each line is a running maximum in line order.  It is
computed in two levels so no agenda is ever gathered into one task: a running
maximum inside each page, plus the carry from earlier pages, taken from a small
one-row-per-page table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendakit.functions import text as tx

DOC = ["agency", "agenda_id"]


def running_latest(lines: DataFrame, marks: dict[str, F.Column]) -> DataFrame:
    """Add, for each ``out -> cond``, the greatest ``line_no`` at or before each line where ``cond`` holds."""
    hits = {out: F.when(cond, F.col("line_no")) for out, cond in marks.items()}
    marked = lines.select("*", *[h.alias(f"_hit_{o}") for o, h in hits.items()])
    in_page = Window.partitionBy(*DOC, "page_no").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    local = marked.select("*", *[F.max(f"_hit_{o}").over(in_page).alias(f"_local_{o}") for o in marks])
    per_page = marked.groupBy(*DOC, "page_no").agg(*[F.max(f"_hit_{o}").alias(f"_page_{o}") for o in marks])
    earlier = Window.partitionBy(*DOC).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_page.select(*DOC, "page_no", *[F.max(f"_page_{o}").over(earlier).alias(f"_carry_{o}") for o in marks])
    out = local.join(carry, DOC + ["page_no"], "left")
    out = out.select("*", *[F.coalesce(f"_local_{o}", f"_carry_{o}").cast("int").alias(o) for o in marks])
    return out.drop(*[f"_{k}_{o}" for o in marks for k in ("hit", "local", "carry")])


def place_lines(classed: DataFrame) -> DataFrame:
    """Each classed line with the section and item it falls in.

    ``section_pos`` is the line number of the latest section heading; ``item_pos`` that
    of the latest item heading, kept only when the item is open (it follows the
    section heading).  ``role`` says what the line contributes.
    """
    cls = F.col("line_class")
    df = running_latest(classed, {"section_pos": cls == "section_heading", "_item": cls == "item_heading"})
    open_item = F.col("section_pos").isNotNull() & F.col("_item").isNotNull() & (F.col("_item") > F.col("section_pos"))
    role = (
        F.when(cls == "section_heading", "section")
        .when((cls == "item_heading") & F.col("section_pos").isNull(), "item_before_section")
        .when(cls == "item_heading", "item")
        .when((cls == "item_text") & open_item, "text")
        .when(cls == "item_text", "text_without_item")
    )
    return df.withColumn("item_pos", F.when(open_item, F.col("_item"))).withColumn("role", role).drop("_item")


def orphan_lines(placed: DataFrame) -> DataFrame:
    """Lines structuring drops, with the reason."""
    return placed.filter(F.col("role").isin("item_before_section", "text_without_item")).select(
        *DOC, "line_no", F.col("role").alias("reason"), "text")


def sections(placed: DataFrame) -> DataFrame:
    """One row per section: its number, cleaned name and raw heading text."""
    number = tx.section_number(F.col("text"))
    return placed.filter(F.col("role") == "section").select(
        *DOC, F.col("line_no").alias("section_pos"),
        number.alias("section_number"),
        tx.section_name(F.col("text"), number).alias("section_name"),
        F.col("text").alias("section_name_raw"))


def items(placed: DataFrame) -> DataFrame:
    """One row per item: heading text plus each following item-text line, then split.

    Item texts are grouped by (agenda, item) and joined in line order; an item is
    bounded by its own lines.
    """
    heads = placed.filter(F.col("role") == "item").select(
        *DOC, "section_pos", F.col("line_no").alias("item_pos"), F.col("text").alias("head"))
    texts = (
        placed.filter(F.col("role") == "text")
        .groupBy(*DOC, "item_pos")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("t"))
        .select(*DOC, "item_pos", F.array_join(F.transform("t", lambda x: F.concat(F.lit(" "), x["text"])), "")
                .alias("tail"))
    )
    raw = F.concat(F.col("head"), F.coalesce("tail", F.lit("")))
    joined = heads.join(texts, DOC + ["item_pos"], "left").withColumn("item_text_raw", raw)
    number = tx.item_number(F.col("item_text_raw"))
    return joined.select(
        *DOC, "section_pos", "item_pos", number.alias("item_number"),
        tx.item_text(F.col("item_text_raw"), number).alias("item_text"), "item_text_raw")


def meeting_date_of(agenda_id: F.Column) -> F.Column:
    """The meeting date at the ``MM-dd-yyyy`` end of a layout agenda id."""
    return F.try_to_date(F.regexp_extract(agenda_id, r"(\d{2}-\d{2}-\d{4})$", 1), "MM-dd-yyyy")


def agenda_items(placed: DataFrame) -> DataFrame:
    """Flat agendas: one row per item with its section's number and name."""
    sec = sections(placed).select(*DOC, "section_pos", "section_number", "section_name")
    it = items(placed)
    return it.join(sec, DOC + ["section_pos"]).select(
        *DOC, meeting_date_of(F.col("agenda_id")).alias("meeting_date"),
        "section_pos", "section_number", "section_name", "item_pos", "item_number", "item_text")


def section_numbers(classed: DataFrame) -> DataFrame:
    number = tx.section_number(F.col("text"))
    return classed.filter(F.col("line_class") == "section_heading").select(
        *DOC, "line_no", number.alias("section_number"), tx.section_name(F.col("text"), number).alias("section_name"))


def item_numbers(classed: DataFrame) -> DataFrame:
    number = tx.item_number(F.col("text"))
    return classed.filter(F.col("line_class") == "item_heading").select(
        *DOC, "line_no", number.alias("item_number"), tx.item_text(F.col("text"), number).alias("item_text"))


def nest_agendas(meetings: DataFrame, placed: DataFrame) -> DataFrame:
    """One nested agenda per meeting: sections in order, each with its items in order.

    Meetings without sections and sections without items keep empty lists.  One
    agenda is one output record, so collecting its sections into a row is bounded
    by the size of that agenda.
    """
    it = items(placed)
    item_struct = F.struct("item_pos", "item_number", "item_text", "item_text_raw")
    per_section = it.groupBy(*DOC, "section_pos").agg(F.array_sort(F.collect_list(item_struct)).alias("its"))
    sec = sections(placed).join(per_section, DOC + ["section_pos"], "left")
    items_col = F.transform(
        F.coalesce("its", F.array().cast(per_section.schema["its"].dataType)),
        lambda i: F.struct(i["item_number"].alias("item_number"), i["item_text"].alias("item_text"),
                           i["item_text_raw"].alias("item_text_raw")))
    sec_struct = F.struct("section_pos", "section_number", "section_name", "section_name_raw",
                          items_col.alias("items"))
    per_doc = sec.groupBy(*DOC).agg(F.array_sort(F.collect_list(sec_struct)).alias("secs"))
    sections_col = F.transform(
        "secs", lambda s: F.struct(s["section_number"].alias("section_number"),
                                   s["section_name"].alias("section_name"),
                                   s["section_name_raw"].alias("section_name_raw"),
                                   s["items"].alias("items")))
    nested = per_doc.select(*DOC, sections_col.alias("meeting_sections"))
    empty = F.array().cast(nested.schema["meeting_sections"].dataType)
    return meetings.select(*DOC).distinct().join(nested, DOC, "left").select(
        *DOC, meeting_date_of(F.col("agenda_id")).alias("meeting_date"),
        F.coalesce("meeting_sections", empty).alias("meeting_sections"))
