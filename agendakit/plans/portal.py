"""Portal-page queries over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from agendakit import sinks
from agendakit.operators import discovery as di
from agendakit.operators import portal as po
from agendakit.session import new_run_dir
from agendakit.sources.tables import scan_manifest
from agendakit.sources.html import html_nodes as _html_nodes
from agendakit.sources.tables import Tables


def html_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _html_nodes(Tables(spark, tables_dir).html_pages)


def portal_meeting_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.portal_meeting_list(Tables(spark, tables_dir).html_pages)


def table_meeting_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.table_meeting_list(Tables(spark, tables_dir).html_pages)


def portal_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.portal_outline(Tables(spark, tables_dir).html_pages)


def portal_item_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.portal_item_details(Tables(spark, tables_dir).html_pages)


def flat_portal_agendas(t: Tables, store: str | None = None) -> DataFrame:
    pages = t.html_pages
    return po.portal_agenda_items(po.portal_outline(pages, store), po.portal_item_details(pages, store))


def portal_agenda_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        store: str | None = None) -> DataFrame:
    """Flat portal agendas of every stored outline, written with one nested JSON agenda
    per meeting and a new manifest snapshot marking those meetings parsed.

    Runs that share a ``store`` folder parse only pages that are new or changed since."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "portal_agenda_items")
    flat = sinks.write_parquet(flat_portal_agendas(t, store), f"{out}/items")
    nested = sinks.write_agendas(po.nest_portal_agendas(flat), f"{out}/agendas")
    manifest = scan_manifest(t.manifest)
    finished = nested.select("agency", F.col("boarddocs_id").alias("agenda_id"))
    sinks.write_snapshot(di.mark_parsed(manifest, finished).select(*di.MANIFEST_COLUMNS), f"{out}/manifest")
    return flat.drop("item_text_raw")


def item_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.item_type_counts(flat_portal_agendas(Tables(spark, tables_dir)))
