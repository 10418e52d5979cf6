"""Spelling variants against a comparison of all pairs, on invented words."""

import random
import time
from collections import Counter

from agendakit.llm.spelling_variants import group_spellings, letter_runs


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(words, least_letters, least_count):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= least_letters and n >= least_count}
    form, found = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * n else None
        found[w] = len(others)
    out = set()
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, n, found[w], counts.get(form[w])))
    return out


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    stems = ["aab", "abab", "bbbb", "aéb", "ÀÀab", "", "b☃a", "ab𝄞"]
    words = []
    for _ in range(700):
        w = list(rng.choice(stems))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(w))
            w[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        words += ["".join(w)] * rng.choice([1, 1, 2, 3, 30, 400])
    df = spark.createDataFrame([(w, 1, "x") for w in [*words, None, None]], "run string, n int, word string").repartition(5)
    for letters, count in ((0, 1), (3, 2)):
        assert {tuple(r) for r in group_spellings(df, least_letters=letters, least_count=count).collect()} == by_hand(
            words, letters, count)


def test_a_million_letters_take_seconds(spark):
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefgh") for _ in range(1_000_000))
    typo = long[:500_000] + "z" + long[500_001:]
    docs = spark.createDataFrame([(long,)] * 20 + [(typo,), (typo,), ("Short, ROUNDÉd words; rounded",), (None,)], "text string")
    start = time.monotonic()
    got = {r.word: r for r in group_spellings(letter_runs(docs)).collect()}
    assert set(got) == {long, typo} and got[typo].form == got[typo].root == long and got[long].n_near == 1
    assert time.monotonic() - start < 120
    runs = [r.run for r in letter_runs(docs.where("text like 'Short%' or text is null"), least_letters=5).collect()]
    assert runs == ["short", "roundÉd", "words", "rounded"]


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "run string")).count() == 0
