"""Queries that follow meetings and their items over time, across both agenda flows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agendakit import sinks
from agendakit.functions import text as tx
from agendakit.operators import discovery as di
from agendakit.operators import portal as po
from agendakit.operators import precedents as pr
from agendakit.operators import structure as st
from agendakit.operators.topics import TOPICS, learn_topics
from agendakit.plans.discovery import merged_manifest
from agendakit.plans.layout import classed_lines
from agendakit.plans.portal import flat_portal_agendas
from agendakit.session import new_run_dir
from agendakit.sources.tables import Tables

log = logging.getLogger(__name__)


def blocked_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What still keeps each unparsed meeting, saved or newly found, from becoming an agenda.

    The evidence is what is stored: responses and page text for PDF meetings, outline
    and item pages for portal meetings.  The first blocker that holds is given, or
    'ready'.
    """
    t = Tables(spark, tables_dir)
    flow = F.when(F.col("boarddocs_id").isNotNull(), "portal").otherwise("layout")
    waiting = merged_manifest(t).filter(~F.col("parsed")).withColumn("flow", flow)
    yes = F.lit(True)
    routed = di.route_agencies(t.agencies).select(F.col("agency_id").alias("agency"), "flow", yes.alias("routed"))
    fetched = t.responses.groupBy("url").agg(F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("fetched"))
    with_text = t.glyphs.select("agency", "agenda_id").distinct().withColumn("has_text", yes)
    stored = t.html_pages.select("agency", "kind", F.substring_index("page_key", "/", -1).alias("id")).distinct()
    outlined = stored.filter("kind = 'outline'").select("agency", F.col("id").alias("boarddocs_id"), yes.alias("outlined"))
    item_pages = stored.filter("kind = 'item'").select("agency", F.col("id").alias("item_id"))
    lacking = (po.portal_outline(t.html_pages).filter(F.col("item_pos").isNotNull())
               .join(item_pages, ["agency", "item_id"], "left_anti")
               .select("agency", "boarddocs_id").distinct().withColumn("lacks_items", yes))
    layout_blocker = (F.when(F.col("fetched").isNull(), "not_fetched").when(~F.col("fetched"), "fetch_failed")
                      .when(F.col("has_text").isNull(), "no_text").otherwise("ready"))
    portal_blocker = (F.when(F.col("outlined").isNull(), "no_outline")
                      .when(F.col("lacks_items").isNotNull(), "missing_items").otherwise("ready"))
    return (
        waiting.join(routed.distinct(), ["agency", "flow"], "left").join(fetched, "url", "left")
        .join(with_text, ["agency", "agenda_id"], "left")
        .join(outlined, ["agency", "boarddocs_id"], "left").join(lacking, ["agency", "boarddocs_id"], "left")
        .select("manifest_no", "agency", "agenda_id", "meeting_date", "flow",
                F.when(F.col("routed").isNull(), "unsupported").when(F.col("flow") == "layout", layout_blocker)
                .otherwise(portal_blocker).alias("blocker")))


def portal_items(t: Tables) -> DataFrame:
    """Portal agenda items with their meeting's date, null where no list names the meeting.

    New meetings have no number yet; a meeting has either saved rows or one new row.
    """
    days = merged_manifest(t).filter(F.col("boarddocs_id").isNotNull()).groupBy("agency", "boarddocs_id").agg(
        F.min(F.struct("manifest_no", "meeting_date"))["meeting_date"].alias("item_date"))
    return flat_portal_agendas(t).join(days, ["agency", "boarddocs_id"], "left").select(
        "agency", F.col("boarddocs_id").alias("meeting_id"), "item_date", "section_pos", "item_pos", "item_text")


def dated_items(t: Tables) -> DataFrame:
    """Agenda items of both flows: agency, meeting_id, item_date, section_pos, item_pos and item_text."""
    layout = st.agenda_items(st.place_lines(classed_lines(t))).select(
        "agency", F.col("agenda_id").alias("meeting_id"), F.col("meeting_date").alias("item_date"),
        "section_pos", "item_pos", "item_text")
    return layout.unionByName(portal_items(t)).filter(F.col("item_pos").isNotNull())


def worded_items(t: Tables) -> DataFrame:
    """Items of both flows by wording, whatever their case, spacing and number: flow, agency,
    meeting, day (null if undated) and wording (never empty)."""
    layout = st.item_numbers(classed_lines(t)).select(
        F.lit("layout").alias("flow"), "agency", F.col("agenda_id").alias("meeting"),
        st.meeting_date_of(F.col("agenda_id")).alias("day"), "item_text")
    portal = portal_items(t).select(F.lit("portal").alias("flow"), "agency", F.col("meeting_id").alias("meeting"),
                                    F.col("item_date").alias("day"), "item_text")
    return layout.unionByName(portal).withColumn("wording", tx.plain_wording(F.col("item_text"))).filter(
        F.col("wording") != "").drop("item_text")


def recurring_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item wordings that come back in an agency's meetings: how often, since when, until
    when and with what longest pause in days.

    Case, spacing and item numbers don't matter; items of undated meetings don't count.
    """
    per_day = (
        worded_items(Tables(spark, tables_dir)).filter(F.col("day").isNotNull())
        .groupBy("agency", "wording", "day", "flow", "meeting").agg(F.count(F.lit(1)).alias("items"))
        .groupBy("agency", "wording", "day").agg(F.count(F.lit(1)).alias("meetings"), F.sum("items").alias("items")))
    before = F.lag("day").over(Window.partitionBy("agency", "wording").orderBy("day"))
    return (
        per_day.withColumn("pause", F.coalesce(F.date_diff("day", before), F.lit(0)))
        .groupBy("agency", "wording").agg(
            F.sum("meetings").alias("meetings"), F.sum("items").alias("items"), F.min("day").alias("first_date"),
            F.max("day").alias("last_date"), F.max("pause").alias("longest_pause"))
        .filter(F.col("meetings") >= 2))


def issue_precedents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each matter on an agency's agendas, up to five similar ones that other agencies took up before.

    A board that faces a new issue can so see how others dealt with it.  Undated items don't count.
    """
    out = new_run_dir(spark, "issue_precedents")
    matters = sinks.write_parquet(
        worded_items(Tables(spark, tables_dir)).filter(F.col("day").isNotNull())
        .groupBy("agency", "wording").agg(F.min("day").alias("first_date")), f"{out}/matters")
    terms = sinks.write_parquet(pr.weighted_terms(matters.select("wording").distinct()), f"{out}/terms")
    return pr.precedents(matters, pr.similar_wordings(terms))


def item_topics(spark: SparkSession, tables_dir: str, topics: int = TOPICS, out_dir: str | None = None) -> DataFrame:
    """The subject of every item wording, so that agencies can be compared by what they deal with.

    Subjects are learned from the words of all agencies' items.  Each one's most typical words
    are written to ``out_dir/topic_words`` and logged.
    """
    out = out_dir or new_run_dir(spark, "item_topics")
    items = sinks.write_parquet(worded_items(Tables(spark, tables_dir)).groupBy("agency", "wording").agg(
        F.count(F.lit(1)).alias("items")), f"{out}/items")
    wordings = sinks.write_parquet(items.select("wording").distinct().withColumn(
        "words", tx.line_terms(F.col("wording"), max_n=1)), f"{out}/wordings")
    placed, typical = learn_topics(wordings, topics)
    sinks.write_parquet(spark.createDataFrame(typical, "topic int, position int, word string, wordings long"),
                        f"{out}/topic_words")
    for k in range(topics):
        log.info("topic %d: %s", k, ", ".join(word for topic, _, word, _ in typical if topic == k))
    return items.join(placed.select("wording", "topic"), "wording").select("agency", "wording", "items", "topic")


# What the history calls each part of an item page.
ITEM_FIELDS = {"name": "item_text_raw", "body": "item_details", "type": "item_type", "recommendation": "item_recommendation"}


def agenda_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How portal agendas were amended: each value of an item's fields, and from when to when it stood.

    Every stored fetch counts.  A value lasts over all fetches of its page in a row that show
    it, until the next fetch (``valid_to``, null if there was none).  The field 'section' says
    where an outline lists the item and ends when an outline no longer does.
    """
    pages = Tables(spark, tables_dir).html_pages.filter(F.col("kind").isin("outline", "item"))
    of_page = Window.partitionBy("agency", "page_key").orderBy("fetched_at", "fetch_id")
    fetches = pages.select("fetch_id", "fetched_at", F.row_number().over(of_page).alias("turn"),
                           F.lead("fetched_at").over(of_page).alias("next_at"))
    item = ["agency", "boarddocs_id", "item_id"]
    listed = po.outlines(pages.filter("kind = 'outline'")).filter("item_id is not null").groupBy("fetch_id", *item).agg(
        F.min(F.struct("item_pos", "section_name_raw"))["section_name_raw"].alias("value")).withColumn("field", F.lit("section"))
    shown = po.item_details(pages.filter("kind = 'item'")).select("fetch_id", *item, F.inline(F.array(
        *[F.struct(F.lit(name).alias("field"), F.col(column).alias("value")) for name, column in ITEM_FIELDS.items()])))
    values = listed.unionByName(shown).join(fetches, "fetch_id")
    in_order = Window.partitionBy(*item, "field").orderBy("turn")
    goes_on = (F.lag("turn").over(in_order) == F.col("turn") - 1) & F.lag("value").over(in_order).eqNullSafe(F.col("value"))
    runs = values.withColumn("begins", ~F.coalesce(goes_on, F.lit(False))).withColumn(
        "run", F.sum(F.col("begins").cast("int")).over(in_order))
    first = F.min(F.struct("turn", "fetch_id", "fetched_at"))
    return runs.groupBy(*item, "field", "run").agg(
        F.first("value").alias("value"), first.alias("f"), F.max(F.struct("turn", "next_at")).alias("l")).select(
        *item, "field", "value", F.col("f.fetch_id").alias("from_fetch"), F.col("f.fetched_at").alias("valid_from"),
        F.col("l.next_at").alias("valid_to"))
