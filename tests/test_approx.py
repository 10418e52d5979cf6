"""Approximate per-agency statistics stay within their stated error (scale 0.01)."""

import os

from pyspark.sql import functions as F

from agendakit.functions.text import line_terms
from agendakit.plans import layout, models


def test_distinct_terms_within_five_percent(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    lines = layout.layout_lines(spark, tables_dir)
    exact = {r.agency: (r.lines, r.terms) for r in lines.select("agency", line_terms(F.col("text")).alias("t"))
             .groupBy("agency").agg(F.count(F.lit(1)).alias("lines"),
                                    F.size(F.array_distinct(F.flatten(F.collect_list("t")))).alias("terms"))
             .collect()}
    got = {r.agency: (r.lines, r.distinct_terms) for r in models.approx_distinct_terms(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for agency, (lines_n, terms) in exact.items():
        assert got[agency][0] == lines_n
        if terms < 100:
            assert got[agency][1] == terms
        else:
            assert abs(got[agency][1] - terms) <= 0.05 * terms


def test_small_agencies_are_counted_exactly(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    got = models.approx_distinct_terms(spark, tables_dir).collect()
    lines = layout.layout_lines(spark, tables_dir).select("agency", F.explode(line_terms(F.col("text"))).alias("t"))
    exact = {r.agency: r.n for r in lines.groupBy("agency").agg(F.countDistinct("t").alias("n")).collect()}
    assert {r.agency: r.distinct_terms for r in got} == exact
