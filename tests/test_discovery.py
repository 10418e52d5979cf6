"""Merging discoveries into saved state: existing rows win and a second merge adds nothing (scale 0.1)."""

import os

from pyspark.sql import functions as F

from agendakit.operators import discovery as di
from agendakit.plans import discovery
from agendakit.sources.tables import Tables, scan_manifest


def test_second_merge_adds_nothing(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    saved = scan_manifest(t.manifest)
    merged = discovery.merged_manifest(t)
    assert merged.filter(~F.col("is_new")).count() == saved.count()
    new = merged.filter(F.col("is_new"))
    assert new.count() > 0 and new.groupBy("agency", "agenda_id").count().filter("count > 1").count() == 0
    assert new.join(saved, ["agency", "agenda_id"], "left_semi").count() == 0
    again_input = merged.drop("is_new").withColumn(
        "flow", F.when(F.col("boarddocs_id").isNotNull(), "portal").otherwise("layout"))
    portal_list = discovery.po.portal_meeting_list(t.html_pages)
    table_list = discovery.po.table_meeting_list(t.html_pages)
    probed = di.resolve_candidate_urls(discovery.candidates_of(t), t.responses)
    again = di.merge_discoveries(again_input, portal_list, table_list, probed)
    assert again.filter(F.col("is_new")).count() == 0 and again.count() == merged.count()


def test_year_counts_and_slugs_follow_the_merged_manifest(spark, data_dir):
    import re
    from collections import defaultdict

    tables_dir = os.path.join(data_dir, "sf0.1")
    merged = discovery.merged_manifest(Tables(spark, tables_dir)).collect()
    groups = defaultdict(lambda: [set(), set(), set()])
    for r in merged:
        if r.meeting_date is None:
            continue
        g = groups[(r.agency, "portal" if r.boarddocs_id is not None else "layout", r.meeting_date.year)]
        g[0].add(r.agenda_id)
        if r.is_new:
            g[1].add(r.agenda_id)
        if r.parsed:
            g[2].add(r.agenda_id)
    want = {k: tuple(len(s) for s in v) for k, v in groups.items()}
    got = {(r.agency, r.flow, r.year): (r.meetings, r.new_meetings, r.parsed)
           for r in discovery.meetings_per_agency_year(spark, tables_dir).collect()}
    assert got == want

    def slug(title):
        return None if title is None else re.sub(r"\W+", "_", title.strip().lower(), flags=re.ASCII)

    want_slugs = {(r.agency, r.agenda_id, slug(r.meeting_title)) for r in merged if r.boarddocs_id is not None}
    got_slugs = {(r.agency, r.agenda_id, r.slug) for r in discovery.meeting_file_slugs(spark, tables_dir).collect()}
    assert got_slugs == want_slugs


def test_validate_manifest_rules_on_invented_rows(spark):
    agencies = spark.createDataFrame([("oak",)], "agency_id string")
    rows = [
        (0, "oak", "oak_01-02-2016", "01-02-2016", "u", None),      # clean
        (1, "oak", "oak_02-30-2016", "02-30-2016", "u", None),      # impossible date
        (2, "elm", "P1", "2016-01-02", None, "P1"),                 # unknown agency, wrong date format
        (3, "oak", "oak_x", "03-01-2016", None, None),              # layout row without url
        (4, "oak", "oak_dup", "03-02-2016", "u", None),
        (5, "oak", "oak_dup", None, "u", None),                     # duplicate id and missing date
    ]
    manifest = spark.createDataFrame(
        rows, "manifest_no long, agency string, agenda_id string, meeting_date string, url string, boarddocs_id string")
    got = sorted((r.manifest_no, r.rule) for r in di.validate_manifest(manifest, agencies).collect())
    assert got == [(1, "bad_date"), (2, "bad_date"), (2, "unknown_agency"), (3, "no_url"),
                   (4, "duplicate_id"), (5, "bad_date"), (5, "duplicate_id")]
