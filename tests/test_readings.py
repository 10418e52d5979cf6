"""Stored readings of portal pages, on small invented markup."""

import datetime as dt

from agendakit.operators import portal as po
from agendakit.sources.readings import read_once

T0 = dt.datetime(2016, 4, 1)
PAGE = "fetch_id long, agency string, page_key string, kind string, fetched_at timestamp_ntz, html string"


def outline(*sections):
    return "".join(f'<div class="wrap-category"><div class="category"><span class="category-name">{name}</span></div></div>'
                   f'<div id="{name}-1"></div><div id="{name}-2"></div>' for name in sections)


def fetches(spark, *rows):
    return spark.createDataFrame([(i, "oak", key, "outline", T0 + dt.timedelta(days=i), html) for i, key, html in rows], PAGE)


def test_only_changed_pages_are_parsed_again(spark, tmp_path):
    parsed = []

    def read(pages):
        parsed.append(sorted(r.fetch_id for r in pages.select("fetch_id").collect()))
        return po.outlines(pages)

    def check(pages):
        got = read_once(pages, str(tmp_path / "outlines"), read)
        expected = po.outlines(pages)
        assert got.columns == expected.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))

    first = [(1, "oak/P1", outline("A", "B")), (2, "oak/P1", outline("A", "B")), (3, "oak/P2", outline("A", "B")),
             (4, "oak/P3", "no sections"), (5, "oak/P4", "")]
    check(fetches(spark, *first))
    check(fetches(spark, *first))
    check(fetches(spark, *first, (6, "oak/P3", outline("C")), (7, "oak/P2", outline("A", "B"))))
    assert parsed == [[1, 3, 4, 5], [], [6]]


def test_portal_queries_with_a_store(spark, tmp_path):
    pages = fetches(spark, (1, "oak/P1", outline("A")), (2, "oak/P1", outline("A", "B")), (3, "oak/P2", outline("C")))
    plain = sorted(map(repr, po.portal_outline(pages).collect()))
    for _ in range(2):
        assert sorted(map(repr, po.portal_outline(pages, str(tmp_path / "store")).collect())) == plain
