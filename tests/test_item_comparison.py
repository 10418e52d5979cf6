"""Precedents and topics of agenda items, on wordings made up for the tests."""

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest

from agendakit.operators import precedents as pr
from agendakit.operators.topics import learn_topics


def similarity(a, b, weight):
    terms = [set(re.findall(r"[^\W_]+", x)) for x in (a, b)]
    shared, both = sum(weight[t] for t in terms[0] & terms[1]), [sum(weight[t] for t in s) for s in terms]
    return round(shared / math.sqrt(both[0] * both[1]), 6) if both[0] * both[1] else 0


def test_precedents_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "abcdé" for b in "xyz123"]
    wordings = ["--", "the", "the ax"] + ["the " + " ".join(r.choices(vocabulary, range(30, 0, -1), k=r.randint(1, 7))) for _ in range(120)]
    matters = {(r.choice(["oak", "elm", "fir"]), w): dt.date(2016, 1, r.randint(1, 28)) for w in wordings for _ in range(2)}
    distinct = sorted({w for _, w in matters})
    held = Counter(t for w in distinct for t in set(re.findall(r"[^\W_]+", w)))
    weight = {t: math.log(len(distinct) / n) ** 2 for t, n in held.items()}
    want = []
    for (agency, wording), day in matters.items():
        found = [(-similarity(wording, w, weight), -d.toordinal(), a, w) for (a, w), d in matters.items() if a != agency and d < day]
        want += [(agency, wording, day, k + 1, a, w, dt.date.fromordinal(-d), -s)
                 for k, (s, d, a, w) in enumerate(sorted(x for x in found if x[0] <= -0.5)[:5])]
    rows = spark.createDataFrame([(*k, d) for k, d in matters.items()], "agency string, wording string, first_date date")
    terms = pr.weighted_terms(rows.select("wording").distinct())
    got = [tuple(x) for x in pr.precedents(rows, pr.similar_wordings(terms)).collect()]
    assert len(want) > 50 and sorted(got) == sorted(want)


def test_no_wordings(spark):
    none = spark.createDataFrame([], "agency string, wording string, first_date date")
    assert pr.precedents(none, pr.similar_wordings(pr.weighted_terms(none.select("wording")))).count() == 0
    placed, typical = learn_topics(spark.createDataFrame([], "wording string, words array<string>"))
    assert placed.count() == 0 and typical == []


@pytest.fixture(scope="module")
def subjects():
    """Six subjects of three words each, with verbs that go with all of them."""
    r = random.Random(4)
    names = [[f"s{k}{c}" for c in "abc"] for k in range(6)]
    return [([r.choice(["approve", "discuss", "review"]), *r.sample(names[k % 6], 2), f"only{k}"], k % 6) for k in range(240)]


def test_topics_follow_subjects_whatever_the_row_order(spark, subjects):
    rows = [(" ".join(words), words) for words, _ in subjects] + [("", []), ("lonely", ["lonely"])]
    found = []
    for some in (rows, rows[::-1]):
        placed, typical = learn_topics(spark.createDataFrame(some, "wording string, words array<string>").repartition(3), 6)
        found.append(({r.wording: r.topic for r in placed.collect()}, typical))
    assert found[0] == found[1]
    topic, typical = found[0]
    assert len(topic) == 242 and set(topic.values()) <= set(range(6))
    pairs = {(k, topic[" ".join(words)]) for words, k in subjects}
    assert len(pairs) == 6 and len({t for _, t in pairs}) == 6
    assert all(word[0] == "s" for _, position, word, _ in typical if position <= 3)


def test_candidates_meet_without_their_wordings(spark):
    """Long wordings would fill memory, as many more pairs share a term than are alike."""
    wordings = spark.createDataFrame([("adopt the budget",), ("adopt the new budget",), ("hire a coach",)], "wording string")
    alike = pr.similar_wordings(pr.weighted_terms(wordings), 0.1)
    assert {(r.wording, r.other) for r in alike.collect() if r.wording < r.other} == {("adopt the budget", "adopt the new budget")}
    plan = alike._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [id#" in plan and "Aggregate [wording#" in plan
