"""Per-agency line models: splits, weights, reloads, importances and a baseline (scale 0.01)."""

import math
import os
import tempfile
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from agendakit.operators import labels as lb
from agendakit.plans import models
from agendakit.sources.tables import Tables


def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


def test_split_sizes_and_weights(spark, data_dir):
    labels = lb.line_labels(tables(spark, data_dir).label_events)
    split = lb.stratified_split(labels)
    for r in split.groupBy("agency", "label_class").agg(F.count("*").alias("n"),
                                                        F.sum(F.col("is_test").cast("int")).alias("t")).collect():
        assert r.t in (math.floor(0.33 * r.n), math.ceil(0.33 * r.n))
    again = lb.stratified_split(labels.repartition(5).orderBy(F.rand(1)))
    assert split.exceptAll(again.select(*split.columns)).count() == 0
    weights = lb.balanced_weights(labels)
    per_class = weights.groupBy("agency", "label_class").agg(F.sum("weight").alias("w"))
    per_agency = weights.groupBy("agency").agg(F.count("*").alias("n"), F.countDistinct("label_class").alias("k"))
    for r in per_class.join(per_agency, "agency").collect():
        assert abs(r.w - r.n / r.k) < 1e-9


def test_held_out_lines_meet_each_model_once(spark, data_dir):
    """Every model scores the same held-out lines; the logistic one beats the commonest class (scale 0.01)."""
    folder = os.path.join(data_dir, "sf0.01")
    t = models.Tables(spark, folder)
    held = {tuple(r) for r in models._split(t).filter("is_test").select(*models.LINE, "label_class").collect()}
    for query in (models.line_classifier_logistic, models.line_classifier_tree):
        rows = query(spark, folder).collect()
        assert len(rows) == len(held) and {tuple(r)[:4] for r in rows} == held
        right, common = Counter(), Counter()
        for r in rows:
            right[r.agency] += r.label_class == r.predicted_class
            common[r.agency, r.label_class] += 1
        for agency in right:
            assert right[agency] >= max(n for (a, _), n in common.items() if a == agency)


def test_accents_fold_to_plain_letters():
    from agendakit.functions.text import ACCENTED, FOLDED

    folded = dict(zip(ACCENTED, FOLDED, strict=True))
    assert [folded[c] for c in "šžőāÉç"] == list("szoaEc")
