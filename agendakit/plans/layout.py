"""Layout-flow queries over a folder of stored tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing runs
until an action.  Queries over labelled agendas restrict the glyph, shape and page
scans to those agendas with a semi join first, so the layout work is only done for
the agendas the query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendakit.operators import evaluation as ev
from agendakit.operators import features as fe
from agendakit.operators import labels as lb
from agendakit.operators import layout as lo
from agendakit.operators import structure as st
from agendakit import sinks
from agendakit.session import cut_lineage, new_run_dir
from agendakit.sources.tables import Tables

DOC = ["agency", "agenda_id"]
LINE = ["agency", "agenda_id", "line_no"]


def _inputs(t: Tables, docs: DataFrame | None = None):
    ps, sh, gl = t.page_sizes, t.shapes, t.glyphs
    if docs is not None:
        # Agendas are few next to their glyphs: sent to every task, they spare the rest of the glyphs a shuffle.
        ps, sh, gl = (x.join(F.broadcast(docs), DOC, "left_semi") for x in (ps, sh, gl))
    return ps, sh, gl


def lines_of(t: Tables, docs: DataFrame | None = None) -> DataFrame:
    """Layout lines of all agendas, or of the agendas in ``docs``."""
    return lo.layout_lines(*_inputs(t, docs))


def labelled_docs(t: Tables) -> DataFrame:
    return lb.labelled_agendas(t.label_events)


def classed_lines(t: Tables) -> DataFrame:
    """Lines of labelled agendas with their final class; unlabelled lines are other text."""
    lines = lines_of(t, labelled_docs(t))
    labels = lb.line_labels(t.label_events).select(*LINE, "label_class")
    classed = lines.join(labels, LINE, "left").withColumn(
        "line_class", F.coalesce("label_class", F.lit("other_text"))).drop("label_class")
    # Structuring reads these lines in several branches: materialise them once.
    return cut_lineage(classed)


def featured_annotated_lines(t: Tables) -> DataFrame:
    """Features of annotated agendas' lines with their final label, null where a line has none."""
    feats = fe.line_features(lines_of(t, labelled_docs(t)))
    return feats.join(lb.line_labels(t.label_events).select(*LINE, "label_class"), LINE, "left")


def featured_labelled_lines(t: Tables) -> DataFrame:
    return featured_annotated_lines(t).filter(F.col("label_class").isNotNull())


# -- page geometry ---------------------------------------------------------------

def large_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lo.large_boxes(t.shapes, t.page_sizes)


def header_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lo.header_bounds(lo.page_bands(t.page_sizes, t.shapes))


def footer_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lo.footer_bounds(lo.page_bands(t.page_sizes, t.shapes))


def crop_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lo.crop_glyphs(t.glyphs, lo.page_bands(t.page_sizes, t.shapes)).select(*DOC, "page_no", "glyph_no")


def page_line_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cropped = lo.crop_glyphs(t.glyphs, lo.page_bands(t.page_sizes, t.shapes))
    return lo.line_anchors(lo.page_anchors(cropped))


def layout_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text lines of every agenda, written partitioned by agency and read back."""
    lines = lines_of(Tables(spark, tables_dir)).select(
        *DOC, "page_no", "line_no", "line_id", "text", "first_char", "font_name", "font_size", "left_inset")
    return sinks.write_lines(lines, f"{out_dir or new_run_dir(spark, 'layout_lines')}/lines")


def line_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = fe.line_features(lines_of(Tables(spark, tables_dir)))
    return feats.select(*LINE, "font_clean", *fe.FLAG_COLUMNS)


def indent_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.indent_buckets(lines_of(Tables(spark, tables_dir))).select(*LINE, "left_inset", "bucket")


def layout_integrity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Glyph and shape rows no page can hold, written to a quarantine table and read back."""
    t = Tables(spark, tables_dir)
    bad = lo.layout_integrity(t.page_sizes, t.shapes, t.glyphs)
    return sinks.write_rejects(bad, f"{out_dir or new_run_dir(spark, 'layout_integrity')}/quarantine")


def approx_page_density_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency: pages, and approximate median, 90th and 99th percentile of glyphs per page.

    Glyph counts per page are a map-side combined count; the percentiles use
    Spark's mergeable quantile sketch (relative rank error 1/10000), so no
    agency's page counts are gathered in one place.
    """
    t = Tables(spark, tables_dir)
    page = ["agency", "agenda_id", "page_no"]
    per_page = t.glyphs.groupBy(*page).agg(F.count(F.lit(1)).alias("g"))
    pages = t.page_sizes.select(*page).join(per_page, page, "left").withColumn("g", F.coalesce("g", F.lit(0)))
    q = F.percentile_approx("g", [0.5, 0.9, 0.99], 10000)
    return pages.groupBy("agency").agg(F.count(F.lit(1)).alias("pages"), q.alias("q")).select(
        "agency", "pages", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def pages_per_agenda(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lo.pages_per_agenda(t.page_sizes, t.shapes, t.glyphs)


# -- labels ----------------------------------------------------------------------

def line_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.line_labels(Tables(spark, tables_dir).label_events)


def label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.label_corrections(Tables(spark, tables_dir).label_events)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.stratified_split(lb.line_labels(Tables(spark, tables_dir).label_events))


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.balanced_weights(lb.line_labels(Tables(spark, tables_dir).label_events))


# -- structuring -----------------------------------------------------------------

def _placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.place_lines(classed_lines(Tables(spark, tables_dir)))


def agenda_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.agenda_items(_placed(spark, tables_dir))


def orphan_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classed lines structuring drops, written to a reject table and read back."""
    orphans = st.orphan_lines(_placed(spark, tables_dir))
    return sinks.write_rejects(orphans, f"{out_dir or new_run_dir(spark, 'orphan_lines')}/rejects")


def nested_agendas(t: Tables) -> DataFrame:
    return st.nest_agendas(labelled_docs(t), st.place_lines(classed_lines(t)))


def nest_agendas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One nested agenda per labelled meeting, written as one JSON record each by agency."""
    agendas = nested_agendas(Tables(spark, tables_dir))
    return sinks.write_agendas(agendas, f"{out_dir or new_run_dir(spark, 'nest_agendas')}/agendas")


def section_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.section_numbers(classed_lines(Tables(spark, tables_dir)))


def item_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.item_numbers(classed_lines(Tables(spark, tables_dir)))


# -- fixed-rule evaluation -------------------------------------------------------

def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = featured_labelled_lines(Tables(spark, tables_dir))
    return scored.withColumn("predicted_class", ev.flag_rule(scored))


def rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.accuracy(_rule_scored(spark, tables_dir))


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.class_report(_rule_scored(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(_rule_scored(spark, tables_dir))
