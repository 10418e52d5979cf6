"""Matching analysts' records to the agenda items they describe.

A record names a board in free words, an item by how its wording begins, and a date.
Boards are found through the registry's aliases.  Items are found with a prefix join:
a name of n characters is looked up by its first 2^k characters, the largest power of
two that fits, and an item is filed under each of its beginnings of such a length.  So
one equality join finds every item that begins with a name, an item is copied once per
doubling of its length, and no record meets an item that begins otherwise.

Equal names share one search, and equal wordings of a day count once, so a phrase that
stands on every agenda costs one row per day.  The nearest day is read off the sorted
days of a name, not from pairs of records and items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendakit.functions.text import plain_wording

ITEM = ["meeting_id", "item_date", "section_pos", "item_pos", "item_text"]
NAMED = ["agency_id", "name"]


def agencies_by_name(agencies: DataFrame) -> DataFrame:
    """Each plain name that belongs to exactly one agency: its id or one of its aliases."""
    names = F.concat(F.array("agency_id"), F.coalesce("aliases", F.array().cast("array<string>")))
    return (
        agencies.select("agency_id", F.explode(names).alias("agency"))
        .select("agency_id", plain_wording(F.col("agency")).alias("agency_name"))
        .filter(F.col("agency_name").isNotNull())
        .groupBy("agency_name").agg(F.min("agency_id").alias("agency_id"), F.max("agency_id").alias("_last"))
        .filter(F.col("agency_id") == F.col("_last")).drop("_last"))


def _two_to(power: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), power)


def _doublings(text: Column) -> Column:
    """How often 1 can be doubled without passing the length of a non-empty text."""
    return F.length(F.bin(F.length(text))) - 1


def _filed(wordings: DataFrame) -> DataFrame:
    """Wordings, each once for every beginning whose length is a power of two."""
    return wordings.withColumn("_k", F.explode(F.sequence(F.lit(0), _doublings(F.col("wording"))))).withColumn(
        "_key", F.xxhash64(F.left("wording", _two_to(F.col("_k")))))


def items_by_name_and_day(names: DataFrame, items: DataFrame) -> DataFrame:
    """For each (agency_id, name), the days on which an item begins with the name, and the first such item."""
    wordings = (
        items.withColumn("wording", plain_wording(F.col("item_text"))).filter(F.col("wording") != "")
        .groupBy(F.col("agency").alias("agency_id"), "wording", "item_date")
        .agg(F.min(F.struct("meeting_id", "section_pos", "item_pos", "item_text")).alias("item")))
    keyed = names.filter(F.col("name") != "").withColumn("_k", _doublings(F.col("name"))).withColumn(
        "_key", F.xxhash64(F.left("name", _two_to(F.col("_k")))))
    return (
        keyed.join(_filed(wordings), ["agency_id", "_k", "_key"])
        .filter(F.col("wording").startswith(F.col("name")))
        .groupBy(*NAMED, "item_date").agg(F.min("item").alias("item")))


def nearest_items(wanted: DataFrame, found: DataFrame) -> DataFrame:
    """For each wanted (agency_id, name, meeting_date), the item of the nearest day.

    Of two equally near days the earlier wins.  Undated items count only where no dated one
    fits, and an undated record takes the earliest item.
    """
    item = F.struct(F.col("item_date"), F.col("item"))
    dated = found.filter(F.col("item_date").isNotNull()).select(*NAMED, F.col("item_date").alias("day"), item.alias("hit"))
    asked = wanted.filter(F.col("meeting_date").isNotNull()).select(*NAMED, F.col("meeting_date").alias("day"))
    none = F.lit(None).cast(dated.schema["hit"].dataType)
    days = (
        dated.withColumn("asked", F.lit(False)).unionByName(asked.select("*", none.alias("hit"), F.lit(True).alias("asked")))
        .groupBy(*NAMED, "day").agg(F.max("hit").alias("hit"), F.max("asked").alias("asked")))
    upwards, downwards = (Window.partitionBy(*NAMED).orderBy(o) for o in (F.asc("day"), F.desc("day")))
    before, after = (F.last("hit", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for w in (upwards, downwards))
    near = days.withColumns({"before": before, "after": after}).filter("asked")
    gap_before, gap_after = F.date_diff("day", F.col("before.item_date")), F.date_diff(F.col("after.item_date"), "day")
    take_before = F.col("after").isNull() | (gap_before <= gap_after)
    near = near.select(*NAMED, F.col("day").alias("meeting_date"),
                       F.when(take_before, F.coalesce("before", "after")).otherwise(F.col("after")).alias("near"))
    # A struct orders its null fields first, so dated items are told apart before their dates are compared.
    first = found.groupBy(*NAMED).agg(
        F.min(F.struct(F.col("item_date").isNull(), item.alias("hit")))["hit"].alias("first"))
    return (
        wanted.join(near, [*NAMED, "meeting_date"], "left").join(first, NAMED)
        .select(*wanted.columns, F.coalesce("near", "first").alias("hit"))
        .select(*wanted.columns, "hit.item_date", "hit.item.*"))


def match_records(records: DataFrame, agencies: DataFrame, items: DataFrame) -> DataFrame:
    """Every report record with the agenda item that it describes.

    ``records`` are report records; ``items`` have agency, meeting_id, item_date, section_pos,
    item_pos and item_text.  ``status`` is 'matched', 'no_item', or 'no_agency' where the
    record's board has no name in the registry or shares it with another.  Case and the width
    of white space don't matter.
    """
    named = records.select(
        "report_file", "record_no", "meeting_date", plain_wording(F.col("item_name")).alias("name"),
        plain_wording(F.col("agency")).alias("agency_name")).join(
        F.broadcast(agencies_by_name(agencies)), "agency_name", "left")
    wanted = named.filter("agency_id is not null").select(*NAMED, "meeting_date").distinct()
    hits = nearest_items(wanted, items_by_name_and_day(wanted.select(*NAMED).distinct(), items))
    keys = named.select("report_file", "record_no", "agency_id", "name", "meeting_date")
    # Records without a date must meet their hit as well: null equals null here.
    same = (F.col("r.agency_id") == F.col("h.agency_id")) & (F.col("r.name") == F.col("h.name")) \
        & F.col("r.meeting_date").eqNullSafe(F.col("h.meeting_date"))
    return keys.alias("r").join(hits.alias("h"), same, "left").select(
        "r.report_file", "r.record_no",
        F.when(F.col("r.agency_id").isNull(), "no_agency").when(F.col("h.meeting_id").isNull(), "no_item")
        .otherwise("matched").alias("status"),
        "r.agency_id", *[f"h.{c}" for c in ITEM],
        F.abs(F.date_diff("h.item_date", "r.meeting_date")).alias("days_apart"))
