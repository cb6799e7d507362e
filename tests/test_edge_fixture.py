"""Golden answers on the twelve-row edge fixture, in both modes.

The fixture crosses hour and minute boundaries, redelivers events in the same
and in a later arrival minute, shares a page id between domains, re-creates a
URI, renames a user and has two anonymous creators.  Reports run as of
2024-01-01 10:00, so slot 1 is 08:00-09:00 and slot 6 is 03:00-04:00.
"""

from __future__ import annotations

import json

import pytest

from pagecast.operators import dedup, ingest, reports, tables

from .fixtures import edge_lines, log_frame

AS_OF = "2024-01-01 10:00:00"
START, END = "2024-01-01 03:00:00", "2024-01-01 05:00:00"


def short(uri: str) -> str:
    host, title = uri.removeprefix("https://").split("/wiki/")
    return f"{host.split('.')[0]}/{title}"


@pytest.fixture(scope="module")
def events(spark):
    return ingest.page_events(log_frame(spark, edge_lines())).cache()


@pytest.fixture(scope="module")
def first(events):
    return dedup.first_deliveries(events).cache()


def test_table_sizes(events):
    sizes = {name: tables.build(name, events).count() for name in tables.BUILDERS}
    assert sizes == {"domains": 9, "user_pages": 10, "page_ids": 10, "users": 7, "reports": 11}


def _cells(df, measure):
    return {(r["slot"], r["domain"].split(".")[0]): r[measure] for r in df.collect()}


def test_hourly_domain_pages(first, events):
    doc = _cells(reports.hourly_domain_pages(first, AS_OF), "pages")
    assert {k: v for k, v in doc.items() if k[0] == 1} == {(1, "de"): 1, (1, "en"): 1}
    assert {k: v for k, v in doc.items() if k[0] == 4} == {(4, "fr"): 2}
    assert {k: v for k, v in doc.items() if k[0] == 6} == {(6, "de"): 1, (6, "en"): 2}
    lit = _cells(reports.hourly_domain_pages_literal(tables.reports(events), AS_OF), "pages")
    assert lit == {(1, "en"): 1, (4, "fr"): 2, (6, "de"): 1, (6, "en"): 2}


def test_bot_reports(first, events):
    doc = _cells(reports.hourly_bot_pages(first, AS_OF), "created_by_bots")
    assert doc == {(1, "en"): 1, (6, "en"): 1}
    lit = _cells(reports.hourly_bot_pages_literal(tables.reports(events), AS_OF), "created_by_bots")
    assert lit == {(1, "en"): 1}
    total = reports.bot_pages_total(first, AS_OF).collect()
    assert [(r["domain"], r["created_by_bots"]) for r in total] == [("en.example.org", 2)]
    assert (total[0]["time_start"], total[0]["time_end"]) == ("2024-01-01 03:00:00",
                                                              "2024-01-01 09:00:00")


def test_top_creators(first, events):
    doc = [tuple(r) for r in reports.top_creators(first, AS_OF).orderBy("rank").collect()]
    assert doc == [
        (1, "7", "Ann", 2, ["Beta", "Gamma"]),
        (2, "9", "FixBot", 2, ["Alpha", "Delta"]),
        (3, "0", "192.0.2.1", 1, ["Lété"]),
        (4, "0", "192.0.2.2", 1, ['Say_"hi"']),
        (5, "7", "OAnn", 1, ["Zeta"]),
    ]
    lit = [tuple(r) for r in
           reports.top_creators_literal(tables.reports(events), AS_OF).orderBy("rank").collect()]
    assert lit == [
        (1, "7", "Ann", 3, ["Alpha", "Beta", "Gamma"]),
        (2, "0", "192.0.2.1", 1, ["Lété", 'Say_"hi"']),
        (3, "0", "192.0.2.2", 1, ["Lété", 'Say_"hi"']),
        (4, "9", "FixBot", 1, ["Alpha"]),
    ]


def test_top_k_tie_break(first):
    top2 = [tuple(r)[:3] for r in reports.top_creators(first, AS_OF, k=2).orderBy("rank").collect()]
    assert top2 == [(1, "7", "Ann"), (2, "9", "FixBot")]


def test_snapshots_are_valid_json(spark, first):
    span = reports.in_span(first, AS_OF)
    snaps = {(r["report"], r["id"]): json.loads(r["entry"])
             for r in reports.report_snapshots(spark, span, AS_OF).collect()}
    assert sorted(snaps) == [("a1", i) for i in range(1, 7)] + [("a2", i) for i in range(1, 7)] + [("a3", 0)]
    assert snaps[("a1", 1)] == {"time_start": "2024-01-01 08:00:00", "time_end": "2024-01-01 09:00:00",
                                "statistics": [{"de.example.org": 1}, {"en.example.org": 1}]}
    assert snaps[("a1", 2)]["statistics"] == []
    assert snaps[("a2", 6)]["statistics"] == [{"domain": "en.example.org", "created_by_bots": 1}]
    a3 = snaps[("a3", 0)]
    assert (a3["time_start"], a3["time_end"]) == ("2024-01-01 03:00:00", "2024-01-01 09:00:00")
    assert a3["statistics"][3] == {"user_id": "0", "user_text": "192.0.2.2", "pages_created": 1,
                                   "page_titles": ['Say_"hi"']}


def test_empty_input_gives_empty_slots(spark, first):
    empty = first.limit(0)
    rows = reports.report_snapshots(spark, reports.in_span(empty, AS_OF), AS_OF).collect()
    entries = {(r["report"], r["id"]): json.loads(r["entry"])["statistics"] for r in rows}
    assert len(entries) == 13 and all(v == [] for v in entries.values())


def test_redelivery_changes_nothing(spark, events, first):
    doubled = dedup.first_deliveries(events.unionByName(events))
    base = {tuple(r) for r in reports.hourly_domain_pages(first, AS_OF).collect()}
    assert {tuple(r) for r in reports.hourly_domain_pages(doubled, AS_OF).collect()} == base
