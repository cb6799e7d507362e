"""Hot keys: one event delivered hundreds of times and one creator with most
of the events still give exact answers.  All rows are made up for the test."""

from __future__ import annotations

import random

from pagecast.operators import dedup, ingest, reports, tables

from .fixtures import event_json, log_frame

AS_OF = "2024-01-01 10:00:00"


def _line(rid, minute, user, text):
    return "data: " + event_json(rid, f"2024-01-01T05:{minute:02d}:00Z", "en", 1000 + minute,
                                 f"P{rid}", user, text, user == 9)


def test_hot_copies_and_hot_creator(spark):
    rng = random.Random(3)
    lines = []
    # One event id delivered 500 times, arrivals spread over two hours.
    for k in range(500):
        lines.append((10_000 + k, f"0{5 + k // 300}:{(k // 5) % 60:02d}:{k % 5:02d}",
                      _line("hot", 0, 9, "BusyBot")))
    # The busy bot creates most other events; a few users one each.
    for i in range(300):
        lines.append((i, "05:59:59", _line(f"b{i}", i % 60, 9, "BusyBot")))
    for i in range(5):
        lines.append((400 + i, "05:59:59", _line(f"u{i}", i, 100 + i, f"User{i}")))
    rng.shuffle(lines)
    log = log_frame(spark, lines).repartition(7)
    events = ingest.page_events(log)
    first = dedup.first_deliveries(events)
    hot = first.where("report_id = 'hot'").collect()
    assert len(hot) == 1 and hot[0]["seq"] == 10_000
    assert first.count() == 306
    top = reports.top_creators(first, AS_OF).orderBy("rank").collect()
    assert (top[0]["user_text"], top[0]["pages_created"]) == ("BusyBot", 301)
    assert len(top[0]["page_titles"]) == 301
    assert [r["user_text"] for r in top[1:]] == [f"User{i}" for i in range(5)]
    users = tables.users(events).where("user_id = '9' AND created_at = '2024-01-01 05:00:00'")
    assert users.collect()[0]["user_text"] == "BusyBot"
    # Arrivals cover 60 minutes of 05:00 and 40 of 06:00.
    assert tables.reports(events).where("report_id = 'hot'").count() == 100
