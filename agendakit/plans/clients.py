"""What analysts told their clients, tied to the agenda items it was about."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendakit import sinks
from agendakit.functions.text import line_terms
from agendakit.operators import client_interest as ci
from agendakit.operators import matching as ma
from agendakit.operators import reports as rp
from agendakit.plans.follow_up import dated_items
from agendakit.plans.models import union_all
from agendakit.plans.reports import records_of
from agendakit.session import new_run_dir
from agendakit.sources.tables import Tables

log = logging.getLogger(__name__)


def match_report_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of the analysts' reports with the agenda item it describes.

    The board is found through the registry's aliases, the item by its opening words and,
    of several, by the nearest meeting date.
    """
    t = Tables(spark, tables_dir)
    return ma.match_records(records_of(t), t.agencies, dated_items(t))


def flag_client_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Items of agendas that no report has covered yet, flagged for the clients they should matter to.

    One row per item and client, with the score that flagged it.  The models learn from all
    report records; a second set, fitted without one report in five, measures them, and its
    F1 beside that of flagging every item is written to ``out_dir/quality`` and logged.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "flag_client_items")
    items = sinks.write_parquet(dated_items(t), f"{out}/items")
    records = sinks.write_parquet(records_of(t), f"{out}/records")
    matched = sinks.write_parquet(ma.match_records(records, t.agencies, items), f"{out}/matched")
    learned = sinks.write_parquet(ci.examples(records, rp.report_priorities(records), matched), f"{out}/examples")
    quality, flags = [], []
    covered = matched.filter("status = 'matched'").select(F.col("agency_id").alias("agency"), "meeting_id").distinct()
    new_items = items.join(covered, ["agency", "meeting_id"], "left_anti").withColumn(
        "terms", line_terms(F.col("item_text"), max_n=2))
    for client in rp.DEFAULT_CLIENTS:
        mine = learned.filter(F.col("client") == client)
        quality.append(ci.flagged(ci.fit_client(mine.filter("not held_out")), mine.filter("held_out")))
        flags.append(ci.flagged(ci.fit_client(mine), new_items).withColumn("client", F.lit(client))
                     .filter(F.col("score") >= ci.FLAG_FROM))
    measured = sinks.write_parquet(ci.flag_quality(union_all(quality)), f"{out}/quality")
    for r in measured.collect():
        log.info("%s: F1 %.3f on %d held-out records, %.3f when all are flagged", r.client, r.f1, r.records, r.f1_flag_all)
    return union_all(flags).select("agency", "meeting_id", "item_date", "section_pos", "item_pos", "item_text", "client", "score")
