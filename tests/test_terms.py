"""The term vocabulary equals a brute-force count over collected lines (scale 0.01)."""

import os
import re
import unicodedata
from collections import Counter

from agendakit.functions.text import ENGLISH_STOP_WORDS
from agendakit.plans import layout, models
from agendakit.sources.tables import Tables


def terms(text):
    folded = unicodedata.normalize("NFKD", (text or "").lower()).encode("ascii", "ignore").decode()
    tokens = [t for t in re.findall(r"\b\w\w+\b", folded, re.ASCII) if t not in set(ENGLISH_STOP_WORDS)]
    return {" ".join(tokens[i:i + n]) for n in range(1, 5) for i in range(len(tokens) - n + 1)}


def test_ngram_vocabulary_matches_brute_force(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    labelled = {(r.agency, r.agenda_id) for r in
                spark.read.parquet(os.path.join(tables_dir, "label_events.parquet")).select("agency", "agenda_id")
                .distinct().collect()}
    lines = [r for r in layout.layout_lines(spark, tables_dir).select("agency", "agenda_id", "text").collect()
             if (r.agency, r.agenda_id) in labelled]
    counts, totals = Counter(), Counter()
    for r in lines:
        totals[r.agency] += 1
        for t in terms(r.text):
            counts[(r.agency, t)] += 1
    want = {(a, t, n) for (a, t), n in counts.items() if n >= 4 and n <= 0.9 * totals[a]}
    got = {(r.agency, r.term, r.lines) for r in models.ngram_vocabulary(spark, tables_dir).collect()}
    assert got == want


def test_glyphs_of_other_agendas_are_left_out_before_any_shuffle(spark, data_dir, capsys):
    """Even where Spark wouldn't broadcast the list of agendas by itself."""
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in layout._inputs(t, layout.labelled_docs(t)):
            table.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
