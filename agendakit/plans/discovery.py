"""Discovery and saved-state queries over a folder of stored tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Date probing
runs "as of" a fixed day and starts from a default when an agency has no saved
meeting; both are parameters of :func:`candidate_urls` and default to the values
the stored responses were collected with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendakit import sinks
from agendakit.operators import discovery as di
from agendakit.operators import labels as lb
from agendakit.operators import portal as po
from agendakit.session import new_run_dir
from agendakit.sources.tables import Tables, scan_agencies as _scan_agencies, scan_manifest as _scan_manifest

AS_OF = dt.date(2017, 12, 31)
DEFAULT_START = dt.date(2016, 1, 1)


def scan_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan_agencies(Tables(spark, tables_dir).agencies)


def scan_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan_manifest(Tables(spark, tables_dir).manifest)


def route_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return di.route_agencies(Tables(spark, tables_dir).agencies).select("agency_id", "flow", "discovery")


def latest_meeting_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return di.latest_meeting_date(_scan_manifest(Tables(spark, tables_dir).manifest))


def candidates_of(t: Tables, as_of: dt.date = AS_OF, default_start: dt.date = DEFAULT_START) -> DataFrame:
    latest = di.latest_meeting_date(_scan_manifest(t.manifest))
    return di.candidate_urls(di.route_agencies(t.agencies), latest, as_of, default_start)


def candidate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates_of(Tables(spark, tables_dir))


def resolve_candidate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return di.resolve_candidate_urls(candidates_of(t), t.responses)


def attach_downloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fetched files of undownloaded PDF entries, written with their bytes for parsing,
    and a new manifest snapshot with those entries downloaded."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "downloads")
    manifest = _scan_manifest(t.manifest)
    fetched = sinks.write_parquet(di.attach_downloads(manifest, t.responses, with_content=True), f"{out}/files")
    done = fetched.select("manifest_no", F.lit(True).alias("_dl"))
    updated = manifest.join(done, "manifest_no", "left").withColumn(
        "downloaded", F.col("downloaded") | F.coalesce("_dl", F.lit(False))).select(*di.MANIFEST_COLUMNS)
    sinks.write_snapshot(updated, f"{out}/manifest")
    return fetched.drop("content")


def pending_agendas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return di.pending_agendas(_scan_manifest(Tables(spark, tables_dir).manifest))


def validate_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Manifest rows the flows cannot process, one per failed rule, written apart;
    the clean rows are written on as the manifest the flows read."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "validate_manifest")
    failed = sinks.write_rejects(di.validate_manifest(t.manifest, t.agencies), f"{out}/quarantine")
    clean = t.manifest.join(failed.select("manifest_no").distinct(), "manifest_no", "left_anti")
    sinks.write_snapshot(clean, f"{out}/clean")
    return failed


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return di.latest_responses(Tables(spark, tables_dir).responses)


def page_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return di.page_refetch_changes(Tables(spark, tables_dir).html_pages)


def merged_manifest(t: Tables) -> DataFrame:
    """Saved state plus meetings discovered from listings and probes (not yet numbered).

    Every stored listing page counts as found; date probing follows the routing of
    each agency.
    """
    pages = t.html_pages
    portal_list = po.portal_meeting_list(pages)
    table_list = po.table_meeting_list(pages)
    probed = di.resolve_candidate_urls(candidates_of(t), t.responses)
    return di.merge_discoveries(_scan_manifest(t.manifest), portal_list, table_list, probed)


def manifest_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved state plus newly discovered meetings, written as a new snapshot and read back."""
    merged = merged_manifest(Tables(spark, tables_dir))
    return sinks.write_snapshot(merged, f"{out_dir or new_run_dir(spark, 'manifest_merge')}/manifest")


def meetings_per_agency_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = merged_manifest(Tables(spark, tables_dir)).filter(F.col("meeting_date").isNotNull())
    flow = F.when(F.col("boarddocs_id").isNotNull(), "portal").otherwise("layout")
    return merged.groupBy("agency", flow.alias("flow"), F.year("meeting_date").alias("year")).agg(
        F.countDistinct("agenda_id").alias("meetings"),
        F.countDistinct(F.when(F.col("is_new"), F.col("agenda_id"))).alias("new_meetings"),
        F.countDistinct(F.when(F.col("parsed"), F.col("agenda_id"))).alias("parsed"))


def meeting_file_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = merged_manifest(Tables(spark, tables_dir)).filter(F.col("boarddocs_id").isNotNull())
    s = di.slug(F.col("meeting_title"))
    name = F.concat(F.col("agency"), F.lit("_"), F.date_format("meeting_date", "MM-dd-yyyy"), F.lit("_"), s)
    return merged.select("agency", "agenda_id", s.alias("slug"), name.alias("name"))


def pick_training_agendas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, middle and last eligible agendas to label, for PDF agencies short of labels."""
    t = Tables(spark, tables_dir)
    return lb.pick_training_agendas(di.route_agencies(t.agencies), _scan_manifest(t.manifest), t.label_events)
