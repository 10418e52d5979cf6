"""Matching report records to agenda items, and flagging items for clients (all rows are made up for the test)."""

import datetime as dt
import os
import random
import re

from pyspark.sql import functions as F

from agendakit.functions.text import line_terms
from agendakit.operators import client_interest as ci
from agendakit.operators import matching as ma
from agendakit.plans import clients

RECORDS = "report_file string, record_no int, agency string, item_name string, meeting_date date"
ITEMS = "agency string, meeting_id string, item_date date, section_pos int, item_pos int, item_text string"


def plain(text):
    return re.sub(r"\s+", " ", text).strip().lower()


def by_hand(records, agencies, items):
    """The matching rules record by record, looking at every item."""
    out = {}
    for file, no, board, name, day in records:
        owners = {a for a, aliases in agencies for n in [a, *(aliases or [])] if n is not None and plain(n) == plain(board)}
        if len(owners) != 1:
            out[file, no] = ("no_agency",) + (None,) * 7
            continue
        agency = owners.pop()
        fits = [i for i in items if i[0] == agency and i[5] is not None and plain(name)
                and plain(i[5]).startswith(plain(name))]
        if not fits:
            out[file, no] = ("no_item", agency) + (None,) * 6
            continue
        late = dt.date.max

        def apart(i):
            return abs((i[2] - day).days) if i[2] and day else None

        best = min(fits, key=lambda i: (apart(i) is None, apart(i) or 0, i[2] is None, i[2] or late, i[1], i[3], i[4]))
        out[file, no] = ("matched", agency, *best[1:], apart(best))
    return out


def test_records_meet_the_items_that_a_full_comparison_finds(spark):
    rng = random.Random(5)
    agencies = [("oak", ["Oak  Board", "Shared", None]), ("elm", ["Elm\nBoard", "shared"]), ("fir", None), ("yew", [])]
    words = ["Adopt", "the", "budget", "Roads", "a", "É"]
    days = [None] + [dt.date(2016, 1, 1) + dt.timedelta(n) for n in (0, 3, 6, 9)]

    def text(most):
        return rng.choice([" ", "  "]).join(rng.choice(words) for _ in range(rng.randint(0, most)))

    items = [(rng.choice(["oak", "elm", "fir"]), f"m{n % 7}", rng.choice(days), n % 3, n, rng.choice([text(6), text(6), None]))
             for n in range(250)]
    boards = ["OAK", " oak board ", "Elm Board", "shared", "nobody", "", "fir", "yew"]
    records = [(f"r{n % 9}", n, rng.choice(boards), text(3), rng.choice(days)) for n in range(200)]
    got = ma.match_records(spark.createDataFrame(records, RECORDS),
                           spark.createDataFrame(agencies, "agency_id string, aliases array<string>"),
                           spark.createDataFrame(items, ITEMS).repartition(5)).collect()
    want = by_hand(records, agencies, items)
    assert len(got) == len(records) and len({r[0] for r in want.values()}) == 3
    assert {(r.report_file, r.record_no): tuple(r)[2:] for r in got} == {
        k: (v[0], v[1], v[2], v[3], v[4], v[5], v[6], v[7]) for k, v in want.items()}


def test_no_records_and_no_items(spark):
    agencies = spark.createDataFrame([("oak", None)], "agency_id string, aliases array<string>")
    records = spark.createDataFrame([("r", 0, "oak", "Roads", None)], RECORDS)
    none = spark.createDataFrame([], ITEMS)
    assert [r.status for r in ma.match_records(records, agencies, none).collect()] == ["no_item"]
    assert ma.match_records(records.limit(0), agencies, none).count() == 0


def test_models_find_what_matters_to_a_client(spark):
    """A client whose analysts flag roofing and bonds: held-out flags beat flagging all or nothing."""
    rng = random.Random(3)
    subjects = ["roofing contract", "bond plan", "field trips", "minutes", "music program", "calendar", "audit report",
                "safety plan", "bus routes"]
    rows = []
    for n in range(400):
        subject = rng.choice(subjects)
        label = float(subject in subjects[:2]) if rng.random() < 0.95 else 1.0
        rows.append((f"{rng.choice(['Adopt', 'Review'])} the {subject} of {rng.randint(2010, 2016)}", "a", label, n % 4 == 0))
    df = spark.createDataFrame(rows, "text string, client string, label double, held_out boolean").withColumn(
        "terms", line_terms(F.col("text"), max_n=2))
    scored = ci.flagged(ci.fit_client(df.filter("not held_out")), df.filter("held_out"))
    [quality] = ci.flag_quality(scored).collect()
    assert quality.records == 100 and quality.f1 > 0.8 > quality.f1_flag_all
    assert ci.fit_client(df.filter("label = 0")) is None


def test_flags_are_items_of_uncovered_agendas(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    flags = clients.flag_client_items(spark, tables_dir).collect()
    covered = {(r.agency_id, r.meeting_id) for r in clients.match_report_items(spark, tables_dir).collect()}
    assert all(r.score >= ci.FLAG_FROM and (r.agency, r.meeting_id) not in covered for r in flags)
    assert len({(r.agency, r.meeting_id, r.section_pos, r.item_pos, r.client) for r in flags}) == len(flags)
