"""Portal and listing pages: meeting lists, agenda tables, outlines and item details.

Every page is parsed once into the node array of :mod:`agendakit.sources.html` and read
inside its own row, so pages are only shuffled to choose the latest fetch and to merge
what was found on several of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendakit.functions import text as tx
from agendakit.operators.discovery import agenda_id_for, clean_meeting_title
from agendakit.sources.html import after, first_node, has_class, inner_text, inside, parsed_pages
from agendakit.sources.readings import read_once

LIST_DATE = r"\w{3}\s\d+,\s\d{4}"
WEEKDAY = r"\(\w{3}\)"


def latest_fetches(pages: DataFrame, kind: str) -> DataFrame:
    """Pages of ``kind``, keeping only the latest fetch of each page key (then greatest fetch_id)."""
    of_kind = pages.filter(F.col("kind") == kind)
    latest = of_kind.groupBy("agency", "page_key").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("l"))
    return of_kind.join(latest.select(F.col("l.fetch_id").alias("fetch_id")), "fetch_id", "left_semi")


def _parse_list_date(text: F.Column) -> F.Column:
    s = tx.strip_unicode(F.regexp_replace(text, WEEKDAY, ""))
    return F.coalesce(F.try_to_date(s, "MMM d, yyyy"), F.try_to_date(s, "MMMM d, yyyy"))


def portal_listings(pages: DataFrame) -> DataFrame:
    """Every listing on portal meeting-list pages, with the page and position it came from.

    Each ``a`` element with class token ``meeting`` is a listing: its id, the text of
    its last ``div`` (raw title) and the first text node matching a date.
    """
    nodes = F.col("nodes")

    def listing(link: Column) -> Column:
        held = inside(nodes, link)
        divs = F.filter(held, lambda n: (n["tag"] == "div") & (n["parent_no"] == link["node_no"]))
        dated = first_node(held, lambda n: n["tag"].isNull() & n["text"].rlike(LIST_DATE))
        return F.struct(link["node_no"].alias("o_no"), link["attrs"]["id"].alias("boarddocs_id"),
                        inner_text(nodes, F.try_element_at(divs, F.lit(-1))).alias("meeting_title_raw"),
                        dated["text"].alias("date_text"))

    links = F.filter(nodes, lambda n: (n["tag"] == "a") & has_class(n, "meeting"))
    return (parsed_pages(pages.filter(F.col("kind") == "meeting_list"))
            .select("agency", "fetched_at", "fetch_id", F.inline(F.transform(links, listing)))
            .select("agency", "boarddocs_id", "fetched_at", "fetch_id", "o_no", "meeting_title_raw",
                    _parse_list_date(F.col("date_text")).alias("meeting_date")))


LISTING_ORDER = ["fetched_at", "fetch_id", "o_no"]


def first_listings(listed: DataFrame) -> DataFrame:
    """One row per (agency, boarddocs_id): the earliest-fetched listing, then smallest
    fetch_id, then first on the page."""
    first = listed.groupBy("agency", "boarddocs_id").agg(
        F.min(F.struct(*LISTING_ORDER, "meeting_date", "meeting_title_raw")).alias("f"))
    return first.select(
        "agency", "boarddocs_id", F.col("f.meeting_date").alias("meeting_date"),
        F.col("f.meeting_title_raw").alias("meeting_title_raw"),
        clean_meeting_title(F.col("agency"), F.col("f.meeting_title_raw")).alias("meeting_title"),
        F.col("f.fetched_at").alias("first_seen"))


def portal_meeting_list(pages: DataFrame) -> DataFrame:
    """Meetings listed on portal meeting-list pages, first listing of each id wins."""
    return first_listings(portal_listings(pages))


def table_meeting_list(pages: DataFrame) -> DataFrame:
    """PDF agenda links and dates from the first table inside the ``#agenda`` element.

    Each ``tr[valign=top]`` row gives a date (its ``th`` text) and the href of the
    first link reading exactly "Agenda"; rows missing either give nothing.
    """
    nodes = F.col("nodes")

    def listing(row: Column) -> Column:
        held = inside(nodes, row)
        link = first_node(held, lambda n: (n["tag"] == "a") & (tx.strip_unicode(inner_text(nodes, n)) == "Agenda"))
        return F.struct(row["node_no"].alias("o_no"), link["attrs"]["href"].alias("url"),
                        inner_text(nodes, first_node(held, lambda n: n["tag"] == "th")).alias("date_text"))

    holder = first_node(nodes, lambda n: n["attrs"]["id"] == "agenda")
    table = first_node(inside(nodes, holder), lambda n: n["tag"] == "table")
    rows = F.filter(inside(nodes, table), lambda n: (n["tag"] == "tr") & (n["attrs"]["valign"] == "top"))
    date_text = tx.strip_unicode(F.col("date_text"))
    day = F.coalesce(F.try_to_date(date_text, "MMMM d, yyyy"), F.try_to_date(date_text, "MMM d, yyyy"))
    found = (
        parsed_pages(pages.filter(F.col("kind") == "agenda_table"))
        .select("agency", "fetch_id", "fetched_at", F.inline(F.transform(rows, listing)))
        .withColumn("meeting_date", day)
        .filter(F.col("meeting_date").isNotNull() & F.col("url").isNotNull())
        .withColumn("agenda_id", agenda_id_for(F.col("agency"), F.col("meeting_date")))
    )
    first = found.groupBy("agency", "agenda_id").agg(
        F.min(F.struct("fetched_at", "fetch_id", "o_no", "meeting_date", "url")).alias("f"))
    return first.select("agency", "agenda_id", F.col("f.meeting_date").alias("meeting_date"),
                        F.col("f.url").alias("url"), F.col("f.fetched_at").alias("first_seen"))


def portal_outline(pages: DataFrame, store: str | None = None) -> DataFrame:
    """Sections of the latest outline pages and the ordered item ids under each.

    With a ``store`` path, only pages that no earlier run read there are parsed.
    """
    latest = latest_fetches(pages, "outline")
    return (read_once(latest, f"{store}/outlines", outlines) if store else outlines(latest)).select(
        "agency", "boarddocs_id", "section_pos", "section_name_raw", "item_pos", "item_id")


def outlines(pages: DataFrame) -> DataFrame:
    """Sections of each outline page and the ordered item ids under each, with the page's ``fetch_id``.

    A section is a ``div`` with class token ``category``, named by its
    ``span.category-name``.  Its items are the ``div`` siblings after its enclosing
    ``div.wrap-category``, up to the next wrapper.  Positions count from 0 in page
    order; a section without items gives one row with null item columns.
    """
    nodes, wrappers = F.col("nodes"), F.col("wrappers")

    def section(cat: Column, pos: Column) -> Column:
        name = first_node(inside(nodes, cat), lambda n: (n["tag"] == "span") & has_class(n, "category-name"))
        around = F.filter(wrappers, lambda w: (w["node_no"] < cat["node_no"]) & (w["last_no"] >= cat["node_no"]))
        return F.struct(pos.alias("section_pos"), inner_text(nodes, name).alias("section_name_raw"),
                        F.try_element_at(around, F.lit(-1)).alias("wrapper"))

    def with_items(sec: Column) -> Column:
        # The siblings of the wrapper end at the next wrapper beside it.
        wrapper = sec["wrapper"]
        following = first_node(wrappers, lambda w: (w["parent_no"] == wrapper["parent_no"])
                               & (w["node_no"] > wrapper["node_no"]))
        span = F.coalesce(following["node_no"], F.size(nodes)) - wrapper["last_no"] - 1
        items = F.filter(F.slice(nodes, wrapper["last_no"] + 2, span),
                         lambda n: (n["tag"] == "div") & (n["parent_no"] == wrapper["parent_no"]))
        found = F.transform(items, lambda n: F.struct(
            n["node_no"].alias("i_no"), sec["section_pos"].alias("section_pos"),
            sec["section_name_raw"].alias("section_name_raw"), n["attrs"]["id"].alias("item_id")))
        none = F.array(F.struct(F.lit(None).cast("int").alias("i_no"), sec["section_pos"].alias("section_pos"),
                                sec["section_name_raw"].alias("section_name_raw"),
                                F.lit(None).cast("string").alias("item_id")))
        return F.when(F.size(found) > 0, found).otherwise(none)

    cats = F.filter(nodes, lambda n: (n["tag"] == "div") & has_class(n, "category"))
    rows = F.flatten(F.transform("sections", with_items))
    in_order = F.concat(F.array_sort(F.filter("rows", lambda r: r["i_no"].isNotNull())),
                        F.filter("rows", lambda r: r["i_no"].isNull()))
    return (
        parsed_pages(pages)
        .withColumn("wrappers", F.filter(nodes, lambda n: (n["tag"] == "div") & has_class(n, "wrap-category")))
        .withColumn("sections", F.transform(cats, section))
        .withColumn("rows", rows)
        .select("fetch_id", "agency", F.substring_index("page_key", "/", -1).alias("boarddocs_id"), F.posexplode(in_order))
        .select("fetch_id", "agency", "boarddocs_id", "col.section_pos", "col.section_name_raw",
                F.when(F.col("col.i_no").isNotNull(), F.col("pos")).alias("item_pos"), "col.item_id")
    )


def _single_string(nodes: Column, element: Column) -> Column:
    """The lone string of ``element``, else null.

    It has one when its descendants form a chain of only children that ends in a text
    node; in document order, the parent of each is then the node just before it.
    """
    held = inside(nodes, element)
    end = F.try_element_at(held, F.lit(-1))
    return F.when(F.forall(held, lambda n: n["parent_no"] == n["node_no"] - 1) & end["tag"].isNull(), end["text"])


def _labelled_value(nodes: Column, label: str) -> Column:
    """The value after the first text node containing ``label`` ('' if none).

    The value stands in the next ``div`` beside the element that holds the label.
    """
    found = first_node(nodes, lambda n: n["tag"].isNull() & n["text"].contains(label))
    owner = F.get(nodes, found["parent_no"])
    value = first_node(after(nodes, owner), lambda n: (n["tag"] == "div") & (n["parent_no"] == owner["parent_no"]))
    return F.when(found.isNull(), F.lit("")).otherwise(_single_string(nodes, value))


def portal_item_details(pages: DataFrame, store: str | None = None) -> DataFrame:
    """Name text, body text, type and recommended action of the latest item pages.

    With a ``store`` path, only pages that no earlier run read there are parsed.
    """
    latest = latest_fetches(pages, "item")
    found = read_once(latest, f"{store}/items", item_details) if store else item_details(latest)
    return found.drop("fetch_id", "boarddocs_id")


def item_details(pages: DataFrame) -> DataFrame:
    """Name text, body text, type and recommended action of each item page, with its ``fetch_id`` and meeting."""
    nodes = F.col("nodes")
    name = first_node(nodes, lambda n: (n["tag"] == "div") & (n["attrs"]["id"] == "ai-name"))
    body = first_node(nodes, lambda n: (n["tag"] == "div") & (n["attrs"]["key"] == "publicbody"))
    return parsed_pages(pages).select(
        "fetch_id", "agency", F.get(F.split("page_key", "/"), F.lit(1)).alias("boarddocs_id"),
        F.substring_index("page_key", "/", -1).alias("item_id"),
        inner_text(nodes, name).alias("item_text_raw"),
        F.regexp_replace(inner_text(nodes, body), r"\n+", "\n").alias("item_details"),
        _labelled_value(nodes, "Type").alias("item_type"),
        _labelled_value(nodes, "Recommended Action").alias("item_recommendation"))


def portal_agenda_items(outline: DataFrame, details: DataFrame, strict: bool = False) -> DataFrame:
    """Outline rows with their item details, numbers split from section and item text."""
    joined = outline.join(details, ["agency", "item_id"], "left")
    s_no, s_name = tx.portal_split(F.col("section_name_raw"), is_section=True, strict=strict)
    i_no, i_text = tx.portal_split(F.col("item_text_raw"), is_section=False, strict=strict)
    has = F.col("item_text_raw").isNotNull()
    return joined.select(
        "agency", "boarddocs_id", "section_pos", s_no.alias("section_number"), s_name.alias("section_name"),
        "item_pos", "item_id", F.when(has, i_no).alias("item_number"), F.when(has, i_text).alias("item_text"),
        "item_text_raw", "item_type", "item_recommendation", "item_details")


def nest_portal_agendas(flat: DataFrame) -> DataFrame:
    """One nested agenda per portal meeting, sections and items in page order."""
    item = F.struct("item_pos", "item_number", "item_text", "item_text_raw", "item_id", "item_details", "item_type",
                    "item_recommendation")
    per_section = flat.groupBy("agency", "boarddocs_id", "section_pos", "section_number", "section_name").agg(
        F.array_sort(F.collect_list(F.when(F.col("item_pos").isNotNull(), item))).alias("items"))
    sec = F.struct("section_pos", "section_number", "section_name", "items")
    return per_section.groupBy("agency", "boarddocs_id").agg(
        F.array_sort(F.collect_list(sec)).alias("meeting_sections"))


def item_type_counts(flat: DataFrame) -> DataFrame:
    """Portal items per (agency, type); a missing label ('') and an empty value (null) differ."""
    return flat.groupBy("agency", "item_type").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("boarddocs_id").alias("meetings"))
