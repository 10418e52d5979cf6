"""Meeting discovery and the saved meeting state (the manifest).

The manifest is a table of known meetings.  Each run derives discoveries from stored
listing pages and fetch responses, appends the unseen ones, attaches downloaded
agenda files and marks meetings whose output exists.  All of it is joins and
grouped aggregates keyed by (agency, agenda_id) or url; the few per-agency rules are
rows of a small routing table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DOC = ["agency", "agenda_id"]

MANIFEST_COLUMNS = ["manifest_no", "agency", "agenda_id", "meeting_date", "url", "downloaded", "scanned",
                    "parsed", "boarddocs_id", "meeting_title", "meeting_title_raw"]

# Agencies whose portal meeting titles carry a location after a '-' that is cut off.
TITLE_PREFIX_AGENCIES = ("cedar_ridge_uhsd",)

# The probed agenda file name: folder, then this text, then the date as MMddyy.
PROBE_FILE_PREFIX = "/Board%20Agenda%20-%20Public%20"


def route_agencies(agencies: DataFrame) -> DataFrame:
    """Flow and discovery method per agency; 'unsupported' agencies get no method.

    The agenda type must match exactly ('pdf' or 'boarddocs'); case and padding count.
    """
    flow = (F.when(F.col("agenda_type") == "pdf", "layout")
            .when(F.col("agenda_type") == "boarddocs", "portal")
            .otherwise("unsupported"))
    discovery = (F.when(F.col("flow") == "layout",
                        F.when(F.col("url_base").isNotNull(), "date_probe").otherwise("table_listing"))
                 .when(F.col("flow") == "portal", "portal_listing"))
    return agencies.select("agency_id", "url_base", flow.alias("flow")).select(
        "agency_id", "flow", discovery.alias("discovery"), "url_base")


def clean_meeting_title(agency: F.Column, raw: F.Column,
                        prefix_agencies: tuple[str, ...] = TITLE_PREFIX_AGENCIES) -> F.Column:
    """The title as listed, except for agencies whose titles are cut at the first '-'."""
    cut = F.regexp_replace(F.substring_index(raw, "-", 1), r"(?U)^\s+|\s+$", "")
    return F.when(agency.isin(*prefix_agencies), cut).otherwise(raw)


def slug(title: F.Column) -> F.Column:
    """Stripped, lower-cased title with every run of characters other than ASCII
    letters, digits and '_' made '_'."""
    return F.regexp_replace(F.lower(F.regexp_replace(title, r"(?U)^\s+|\s+$", "")), r"\W+", "_")


def latest_meeting_date(manifest: DataFrame) -> DataFrame:
    """Newest known meeting date per agency, and how many manifest rows it has."""
    return (
        manifest.groupBy("agency")
        .agg(F.max("meeting_date").alias("latest_date"), F.count(F.lit(1)).alias("known_rows"))
        .filter(F.col("latest_date").isNotNull())
    )


def candidate_urls(routes: DataFrame, latest: DataFrame, as_of: dt.date,
                   default_start: dt.date) -> DataFrame:
    """Two school-year URLs per day from each probing agency's newest meeting to ``as_of``.

    With ``y`` the day's two-digit year, preference 1 lives in folder ``{y-1}{y}`` and
    preference 2 in ``{y}{y+1}``, without zero padding.  A start after ``as_of``
    yields no days.
    """
    probing = routes.filter(F.col("discovery") == "date_probe").select(
        F.col("agency_id").alias("agency"), "url_base")
    start = F.coalesce(F.col("latest_date"), F.lit(default_start))
    days = (
        probing.join(latest.select("agency", "latest_date"), "agency", "left")
        .withColumn("start", start)
        .filter(F.col("start") <= F.lit(as_of))
        .select("agency", "url_base", F.explode(F.sequence("start", F.lit(as_of))).alias("day"))
    )
    y = F.year("day") % 100
    folders = F.array(
        F.struct(F.lit(1).alias("preference"), F.concat((y - 1).cast("string"), y.cast("string")).alias("folder")),
        F.struct(F.lit(2).alias("preference"), F.concat(y.cast("string"), (y + 1).cast("string")).alias("folder")))
    return days.select("agency", "url_base", "day", F.inline(folders)).select(
        "agency", "day", "preference",
        F.concat("url_base", "folder", F.lit(PROBE_FILE_PREFIX), F.date_format("day", "MMddyy"), F.lit(".pdf"))
        .alias("url"))


def agenda_id_for(agency: F.Column, day: F.Column) -> F.Column:
    return F.concat(agency, F.lit("_"), F.date_format(day, "MM-dd-yyyy"))


def resolve_candidate_urls(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """The first valid candidate (a 200 response exists) of each probed day."""
    ok = responses.filter(F.col("status") == 200).select("url").distinct()
    valid = candidates.join(ok, "url", "left_semi")
    best = valid.groupBy("agency", "day").agg(F.min(F.struct("preference", "url")).alias("b"))
    return best.select(
        "agency", agenda_id_for(F.col("agency"), F.col("day")).alias("agenda_id"),
        F.col("day").alias("meeting_date"), F.col("b.url").alias("url"))


def attach_downloads(manifest: DataFrame, responses: DataFrame, with_content: bool = False) -> DataFrame:
    """Undownloaded layout entries matched to their latest response, marked downloaded.

    Any status counts as downloaded (of equal times the greatest).  Entries with no response
    give no row and stay pending.  The latest response is chosen by URL, time and status
    alone; only then are the chosen files read, so other files never leave their scan.
    """
    pending = manifest.filter((F.col("flow") == "layout") & ~F.col("downloaded") & F.col("url").isNotNull())
    chosen = (responses.select("url", "fetched_at", "status").join(pending.select("url").distinct(), "url", "left_semi")
              .groupBy("url").agg(F.max(F.struct("fetched_at", "status")).alias("r")))
    same = (F.col("f.url") == F.col("c.url")) & F.struct("f.fetched_at", "f.status").eqNullSafe(F.col("c.r"))
    size = F.octet_length("content").cast("int").alias("n_bytes")
    # A response logged twice gives one file.
    files = (responses.alias("f").join(chosen.alias("c"), same).select("f.url", "f.status", size, "f.content")
             .groupBy("url", "status").agg(F.max("n_bytes").alias("n_bytes"), F.max("content").alias("content")))
    extra = ["content"] if with_content else []
    return pending.join(files, "url").select(
        "manifest_no", "agency", "agenda_id", "url", "status", "n_bytes", F.lit(True).alias("downloaded"), *extra)


def pending_agendas(manifest: DataFrame) -> DataFrame:
    """Meetings still to process: downloaded, unscanned, unparsed layout rows and unparsed portal rows."""
    layout = (F.col("flow") == "layout") & F.col("downloaded") & ~F.col("scanned") & ~F.col("parsed")
    portal = (F.col("flow") == "portal") & ~F.col("parsed")
    return manifest.filter(layout | portal).groupBy(*DOC).agg(F.min("flow").alias("flow"))


def validate_manifest(raw_manifest: DataFrame, agencies: DataFrame) -> DataFrame:
    """One row per (manifest row, failed rule).

    Rules: bad_date, unknown_agency, no_url (layout row without url) and duplicate_id
    (the (agency, agenda_id) occurs more than once).
    """
    date_ok = F.col("meeting_date").rlike(r"^\d{2}-\d{2}-\d{4}$") & \
        F.try_to_date(F.col("meeting_date"), "MM-dd-yyyy").isNotNull()
    known = agencies.select(F.col("agency_id").alias("agency"), F.lit(True).alias("_known")).distinct()
    dup = raw_manifest.groupBy(*DOC).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    checked = raw_manifest.join(known, "agency", "left").join(dup, DOC, "left")
    rules = F.array(
        F.when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date")),
        F.when(F.col("_known").isNull(), F.lit("unknown_agency")),
        F.when(F.col("boarddocs_id").isNull() & F.col("url").isNull(), F.lit("no_url")),
        F.when(F.col("_n").isNotNull(), F.lit("duplicate_id")),
    )
    return checked.select("manifest_no", *DOC, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per url: fetches, distinct fetches, latest status, any success, last fetch time.

    Exact repeats are first folded by grouping on the whole row (map-side), so the
    distinct count needs no second pass over the raw log.  Bodies are compared by
    length and SHA-256, so file bytes are never shuffled.
    """
    per_version = responses.groupBy(
        "url", "fetched_at", "status", F.octet_length("content").alias("_len"), F.sha2("content", 256).alias("_sha")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_version.groupBy("url").agg(
        F.sum("n").cast("bigint").alias("fetches"),
        F.count(F.lit(1)).alias("distinct_fetches"),
        F.max(F.struct("fetched_at", "status")).alias("last"),
        F.max((F.col("status") == 200)).alias("ever_ok"),
    ).select("url", "fetches", "distinct_fetches", F.col("last.status").alias("last_status"), "ever_ok",
             F.col("last.fetched_at").alias("last_fetched"))


def page_refetch_changes(pages: DataFrame) -> DataFrame:
    """Stored pages fetched at least twice and whether their content changed.

    Versions are told apart by length and SHA-256 of the page, so page bodies are
    never shuffled.
    """
    body = F.struct(F.length("html").alias("len"), F.sha2(F.encode("html", "UTF-8"), 256).alias("sha"))
    per_version = pages.groupBy("agency", "page_key", body.alias("_body")).agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"),
        F.min("kind").alias("kind"))
    return (
        per_version.groupBy("agency", "page_key").agg(
            F.min("kind").alias("kind"), F.sum("n").cast("bigint").alias("fetches"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first").alias("first_fetched"), F.max("last").alias("last_fetched"))
        .filter(F.col("fetches") >= 2)
        .withColumn("changed", F.col("versions") > 1)
    )


def merge_discoveries(manifest: DataFrame, portal_list: DataFrame | None, table_list: DataFrame | None,
                      probed: DataFrame | None) -> DataFrame:
    """Existing rows unchanged (``is_new`` false) plus the unseen discoveries.

    A discovery already in the manifest is dropped; of the rest, one per
    (agency, agenda_id): the earliest ``first_seen``, else a table listing before a
    date probe.  New layout rows start undownloaded and unscanned; new portal rows
    carry their titles.  Merging the result again adds nothing.
    """
    parts = []
    if portal_list is not None:
        parts.append(portal_list.select(
            "agency", F.col("boarddocs_id").alias("agenda_id"), "meeting_date",
            F.lit(None).cast("string").alias("url"), "boarddocs_id", "meeting_title", "meeting_title_raw",
            "first_seen", F.lit(0).alias("src")))
    for df, src in ((table_list, 1), (probed, 2)):
        if df is not None:
            first_seen = F.col("first_seen") if "first_seen" in df.columns else F.lit(None).cast("timestamp_ntz")
            parts.append(df.select(
                "agency", "agenda_id", "meeting_date", "url", F.lit(None).cast("string").alias("boarddocs_id"),
                F.lit(None).cast("string").alias("meeting_title"), F.lit(None).cast("string").alias("meeting_title_raw"),
                first_seen.alias("first_seen"), F.lit(src).alias("src")))
    existing = manifest.select(*MANIFEST_COLUMNS).withColumn("is_new", F.lit(False))
    if not parts:
        return existing
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    unseen = found.join(manifest.select(*DOC), DOC, "left_anti")
    order = F.struct(F.col("first_seen").isNull().alias("no_time"), "first_seen", "src",
                     "meeting_date", "url", "boarddocs_id", "meeting_title", "meeting_title_raw")
    first = unseen.groupBy(*DOC).agg(F.min(order).alias("d"))
    is_portal = F.col("d.boarddocs_id").isNotNull()
    new_rows = first.select(
        F.lit(None).cast("bigint").alias("manifest_no"), *DOC,
        F.col("d.meeting_date").alias("meeting_date"), F.col("d.url").alias("url"),
        F.when(~is_portal, F.lit(False)).alias("downloaded"),
        F.when(~is_portal, F.lit(False)).alias("scanned"),
        F.lit(False).alias("parsed"),
        F.col("d.boarddocs_id").alias("boarddocs_id"), F.col("d.meeting_title").alias("meeting_title"),
        F.col("d.meeting_title_raw").alias("meeting_title_raw"),
        F.lit(True).alias("is_new"))
    return existing.unionByName(new_rows)


def number_new_rows(merged: DataFrame) -> DataFrame:
    """Give new rows manifest numbers after the current greatest, in (agency, agenda_id) order.

    New rows are ranked inside their agency; each agency's offset is a running sum
    over the per-agency count table (one row per registry agency, broadcast), so no
    single task ranks every new row.  The current greatest number is one scalar.
    """
    top = merged.agg(F.max("manifest_no")).first()[0]
    top = -1 if top is None else top
    new = merged.filter(F.col("manifest_no").isNull())
    counts = new.groupBy("agency").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("agency").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("agency", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = new.withColumn("_r", F.row_number().over(Window.partitionBy("agency").orderBy("agenda_id")))
    numbered = (
        ranked.join(F.broadcast(offsets), "agency")
        .withColumn("manifest_no", (F.lit(top) + F.col("_off") + F.col("_r")).cast("bigint"))
        .drop("_r", "_off")
    )
    return merged.filter(F.col("manifest_no").isNotNull()).unionByName(numbered.select(*merged.columns))


def mark_parsed(manifest: DataFrame, finished: DataFrame) -> DataFrame:
    """``parsed`` set on saved meetings whose agenda output exists."""
    done = finished.select(*DOC).distinct().withColumn("_done", F.lit(True))
    return manifest.join(done, DOC, "left").withColumn(
        "parsed", F.col("parsed") | F.coalesce("_done", F.lit(False))).drop("_done")
