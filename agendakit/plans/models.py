"""Line-classifier queries: vocabularies, levels, per-agency models and their evaluation.

Labelled lines are the layout lines of annotated agendas joined to their final
label.  They are written once per query to the shared folder, partitioned by agency,
because every agency's fit reads its own lines several times.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendakit import sinks
from agendakit.functions.text import line_terms
from agendakit.operators import evaluation as ev
from agendakit.operators import features as fe
from agendakit.operators import labels as lb
from agendakit.operators import logistic as lo
from agendakit.operators import training as tr
from agendakit.operators.model_store import stored_model
from agendakit.plans.layout import featured_annotated_lines, labelled_docs, lines_of
from agendakit.session import new_run_dir, shared_dir
from agendakit.sources.tables import Tables
from agendakit.operators.structure import meeting_date_of

log = logging.getLogger(__name__)

LINE = ["agency", "agenda_id", "line_no"]
DOC = ["agency", "agenda_id"]
MIN_CLASSES = 2


def training_lines(t: Tables) -> DataFrame:
    """Featured lines of annotated agendas, written partitioned by agency for repeated reads.

    Vocabularies come from all of them; those without a label (``label_class`` null) train
    nothing.  Every agency's fit filters on its agency, which prunes to that agency's files.
    """
    return sinks.write_lines(featured_annotated_lines(t), f"{new_run_dir(t.spark, 'training_lines')}/lines")


def labelled(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("label_class").isNotNull())


def model_agencies(featured: DataFrame) -> list[str]:
    """Agencies with at least two labelled classes (a short list: one per registry agency)."""
    rows = (featured.groupBy("agency").agg(F.countDistinct("label_class").alias("k"))
            .filter(F.col("k") >= MIN_CLASSES).orderBy("agency").collect())
    return [r.agency for r in rows]


def _split(t: Tables) -> DataFrame:
    return lb.stratified_split(lb.line_labels(t.label_events))


# Agencies whose models are fitted at the same time; each fit is itself distributed, but most
# have so few lines that one task serves them.
CONCURRENT_FITS = 12


def per_agency(agencies: list, fit_one) -> list:
    """Run ``fit_one(agency)`` for every agency, some at a time, in the given order.

    Spark accepts jobs from several driver threads, so small per-agency fits share
    the cluster instead of queueing behind each other.
    """
    if not agencies:
        return []
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_FITS, len(agencies))) as pool:
        return list(pool.map(fit_one, agencies))


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- vocabularies and levels -------------------------------------------------------

def categorical_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tr.categorical_levels(lines_of(t, labelled_docs(t)))


def ngram_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tr.ngram_vocabulary(lines_of(t, labelled_docs(t)))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct 1- to 4-word terms per agency over all its layout lines.

    A theta sketch per agency is merged map-side, so no term set is ever gathered.  It is
    exact up to 16,384 terms and within about 1 % beyond.
    """
    lines = lines_of(Tables(spark, tables_dir))
    terms = lines.select("agency", F.posexplode_outer(line_terms(F.col("text"))).alias("place", "term"))
    return terms.groupBy("agency").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("lines"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("term", F.lit(14))), F.lit(0)).alias("distinct_terms"))


# -- models ----------------------------------------------------------------------

def models_dir(spark: SparkSession) -> str:
    """Where fitted models stay for later runs."""
    return shared_dir(spark, "agendakit", "models")


def fit_or_load(kind: str, fit, data: tr.AgencyData):
    """``fit(data)``, or the stored model of an earlier fit of the same kind, lines and terms."""
    rows = data.train.drop("terms", "weight", "label")
    return stored_model(models_dir(rows.sparkSession), f"{data.agency}/{kind}", rows, (data.vocabulary, tr.SEED),
                        lambda: fit(data))


def prepared(train: DataFrame, test: DataFrame | None = None) -> tr.AgencyData:
    """Lines of all agencies prepared for their fits in one go and written by agency.

    Each fit then reads its agency's files instead of finding terms and weights anew.
    """
    out = new_run_dir(train.sparkSession, "prepared_lines")
    data = tr.prepare(train, train if test is None else test, "", [])
    rows = sinks.write_lines(data.train, f"{out}/train")
    return tr.AgencyData("", rows, rows if test is None else sinks.write_lines(data.test, f"{out}/test"), [])


def _forests(t: Tables, only: list[str] | None = None, lines: DataFrame | None = None):
    """One forest per agency (of ``only``, when given), fitted on all its labelled lines.

    ``lines`` are the :func:`training_lines` if the caller has them.  Returns (agency, data,
    model) triples.
    """
    lines = training_lines(t) if lines is None else lines
    terms, ready = tr.vocabularies(lines), prepared(labelled(lines))

    def fit_one(agency: str):
        data = tr.of_agency(ready, agency, terms.get(agency, []))
        return agency, data, fit_or_load("forest", tr.fit_forest, data)

    agencies = [a for a in model_agencies(lines) if only is None or a in only]
    return per_agency(agencies, fit_one)


def line_classifier_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class every line of each modelled agency's unlabelled agendas with that agency's forest.

    Models learn from all labelled lines and are kept, so that a later run with the same
    labels fits nothing.  A second forest per agency, fitted on the training side of the
    split, only measures hold-out accuracy (against the majority-class rate), which is
    written to ``out_dir/holdout`` and logged.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "line_classifier")
    known = training_lines(t)
    fitted = _forests(t, lines=known)
    if not fitted:
        return spark.createDataFrame([], "agency string, agenda_id string, line_no int, line_class string")
    agencies = spark.createDataFrame([(a,) for a, _, _ in fitted], "agency string")
    report = sinks.write_parquet(holdout_report(_holdout_predictions(t, "forest", lines=known)), f"{out_dir}/holdout")
    for r in report.collect():
        log.info("forest hold-out %s: accuracy %.3f, majority %.3f, lines %d",
                 r.agency, r.accuracy, r.majority, r.lines)
    # Agendas of modelled agencies that have no labelled line.
    docs = t.page_sizes.select(*DOC).distinct().join(F.broadcast(agencies), "agency", "left_semi") \
        .join(labelled_docs(t), DOC, "left_anti")
    lines = sinks.write_lines(fe.line_features(lines_of(t, docs)), f"{out_dir}/lines")
    parts = []
    for agency, data, model in fitted:
        rows = tr.categorical_text(tr.with_terms(lines.filter(F.col("agency") == agency)))
        parts.append(tr.predict(model, rows).select(*LINE, F.col("predicted_class").alias("line_class")))
    return union_all(parts)


def holdout_report(scored: DataFrame) -> DataFrame:
    """Per agency: scored lines, accuracy and the majority-class rate of the true labels."""
    per_class = scored.groupBy("agency", "label_class").agg(F.count(F.lit(1)).alias("n"))
    majority = per_class.groupBy("agency").agg((F.max("n") / F.sum("n")).alias("majority"))
    acc = scored.groupBy("agency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg((F.col("label_class") == F.col("predicted_class")).cast("double")).alias("accuracy"))
    return acc.join(majority, "agency")


HELD_OUT = "agency string, agenda_id string, line_no int, label_class string, predicted_class string, model string"


def _holdout_predictions(t: Tables, *kinds: str, lines: DataFrame | None = None) -> DataFrame:
    """Held-out labelled lines with the class that each ``model`` of ``kinds`` gives them.

    Kinds are 'forest', 'tree' and 'logistic'; forests and trees learn from the same prepared lines.
    """
    lines = training_lines(t) if lines is None else lines
    rows = labelled(lines).join(_split(t).select(*LINE, "is_test"), LINE)
    scored = [t.spark.createDataFrame([], HELD_OUT)]
    fits = {kind: fit for kind, fit in (("forest", tr.fit_forest), ("tree", tr.fit_tree)) if kind in kinds}
    if fits:
        terms, ready = tr.vocabularies(lines), prepared(rows.filter("not is_test").drop("is_test"), rows.filter("is_test"))

        def fit_one(task: tuple[str, str]) -> DataFrame:
            kind, agency = task
            data = tr.of_agency(ready, agency, terms.get(agency, []))
            return tr.predict(fit_or_load(kind, fits[kind], data), data.test).select(
                *LINE, "label_class", "predicted_class", F.lit(kind).alias("model"))

        scored += per_agency([(kind, agency) for kind in fits for agency in model_agencies(lines)], fit_one)
    if "logistic" in kinds:
        scored.append(_logistic_predictions(lines, rows).withColumn("model", F.lit("logistic")))
    return union_all(scored)


def _logistic_predictions(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """The logistic part of ``_holdout_predictions``; prints every coefficient."""
    spark = lines.sparkSession
    agencies = spark.createDataFrame([(a,) for a in model_agencies(lines)], "agency string")
    known = rows.join(F.broadcast(agencies), "agency", "left_semi")
    featured = lo.named_features(tr.with_terms(known), tr.ngram_vocabulary(lines))
    fitted = sinks.write_parquet(lo.fit_all(featured), f"{new_run_dir(spark, 'logistic')}/fits")
    for r in fitted.filter("feature is not null").orderBy("agency", "label_class", "feature").toLocalIterator():
        print(f"{r.agency}\t{r.label_class}\t{r.feature}\t{r.value:.6f}")
    return known.select(*LINE, "label_class").join(lo.best_class(fitted), LINE).select(*LINE, "label_class", "predicted_class")


def line_classifier_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of per-class L1 logistic models; prints their non-zero coefficients."""
    return _holdout_predictions(Tables(spark, tables_dir), "logistic").drop("model")


def line_classifier_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of one balanced decision tree per agency."""
    return _holdout_predictions(Tables(spark, tables_dir), "tree").drop("model")


def model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest, tree and logistic models compared per agency and class on the same held-out lines."""
    return ev.compare_models(_holdout_predictions(Tables(spark, tables_dir), "forest", "tree", "logistic"))


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of every named feature in each agency's forest."""
    t = Tables(spark, tables_dir)
    rows = []
    for agency, data, model in _forests(t):
        rows.extend((agency, name, imp) for name, imp in tr.importances(model, data.vocabulary))
    return spark.createDataFrame(rows, "agency string, feature string, importance double")


def line_class_predictions_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agency with two or more labelled agendas: a forest trained on the others
    scored on the latest-dated labelled agenda."""
    t = Tables(spark, tables_dir)
    lines = training_lines(t)
    terms, featured = tr.vocabularies(lines), labelled(lines)
    docs = featured.select(*DOC).distinct().withColumn("_d", meeting_date_of(F.col("agenda_id")))
    latest = docs.groupBy("agency").agg(F.count(F.lit(1)).alias("_n"),
                                         F.max(F.struct("_d", "agenda_id")).alias("_l")) \
        .filter(F.col("_n") >= 2).select("agency", F.col("_l.agenda_id").alias("agenda_id"))
    held = featured.join(F.broadcast(latest), DOC, "left_semi")
    rest = featured.join(F.broadcast(latest.select("agency")), "agency", "left_semi") \
        .join(F.broadcast(latest), DOC, "left_anti")
    ready = prepared(rest, held)

    def fit_one(agency: str) -> DataFrame:
        data = tr.of_agency(ready, agency, terms.get(agency, []))
        return tr.predict(fit_or_load("forest", tr.fit_forest, data), data.test).select("agency", "label_class", "predicted_class")

    parts = per_agency([r.agency for r in latest.orderBy("agency").collect()], fit_one)
    if not parts:
        return spark.createDataFrame([], "agency string, lines bigint, accuracy double")
    scored = union_all(parts)
    return scored.groupBy("agency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg((F.col("label_class") == F.col("predicted_class")).cast("double")).alias("accuracy"))
