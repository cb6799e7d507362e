"""Lost events: gaps at reconnects, a second reader's lines, and readable rejects.

All lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pagecast.functions.timefmt import parse_moment
from pagecast.operators import recovery, tables
from pagecast.plans import feed, jobs, repair
from pagecast.schemas import FEED_LINES_SCHEMA
from pagecast.session import run_dir
from pagecast.sources.log import read_log, read_numbered_feed_lines

from .compare import spark_rows
from .fixtures import event_json, log_frame


def at(second: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def lines_frame(spark, rows):
    """Feed lines from (conn_id, value) pairs, one second apart."""
    return spark.createDataFrame([(i, conn, at(i), value) for i, (conn, value) in enumerate(rows)],
                                 FEED_LINES_SCHEMA)


def ids(*offsets: int) -> str:
    return "id: " + json.dumps([{"topic": f"t{i}", "partition": 0, "offset": o}
                                for i, o in enumerate(offsets)])


@pytest.mark.parametrize("per_step", [1, 2, 10_000])
def test_gaps_replays_and_cut_lines(spark, monkeypatch, per_step):
    monkeypatch.setattr(recovery, "CONNECTIONS_PER_STEP", per_step)
    lines = lines_frame(spark, [
        (1, ids(10, -1)), (1, ids(11, -1)), (1, ids(11, 5)),
        (2, ids(11, -1)), (2, ids(15, -1)), (2, ids(16, -1)),      # 11 again, 12 to 14 lost
        (2, ids(16, 6)[:-3]), (2, "id: []"), (2, "id:"), (2, 'id: {"offset": 99}'),
        (3, "event: message"),                                     # a connection without events
        (4, ids(16, 6)), (4, ids(17, 6)), (4, ids(17, 6) + " x"), (4, 'id: [{"topic": "t0", "offset": 50}]'),
        (5, ids(14, -1)),                                          # nothing new
        (6, ids(20, 7)),
    ])
    rows = recovery.reconnect_gaps(lines).collect()
    got = {(r["conn_id"], r["topic"]): (r["last_offset"], r["next_offset"], r["lost_events"],
                                        r["stopped_at"].second, r["resumed_at"].second) for r in rows}
    assert len(got) == len(rows)
    assert got == {(2, "t0"): (11, 15, 3, 2, 4), (4, "t0"): (16, 17, 0, 5, 12),
                   (4, "t1"): (5, 6, 0, 2, 11), (6, "t0"): (17, 20, 2, 12, 16),
                   (6, "t1"): (6, 7, 0, 12, 16)}


def test_gaps_equal_a_plain_pass_over_the_lines(spark, data_root):
    folder = f"{data_root}/sf0.01"
    seen: dict = {}
    for row in read_numbered_feed_lines(spark, folder).orderBy("conn_id", "line_id").collect():
        if row["value"].startswith("id:"):
            try:
                found = json.loads(row["value"][3:])
            except ValueError:
                continue
            for p in found:
                if p["offset"] >= 0:
                    times = seen.setdefault((p["topic"], p["partition"]), {}).setdefault(row["conn_id"], {})
                    times.setdefault(p["offset"], []).append(row["captured_at"])
    expected = set()
    for source, connections in seen.items():
        for conn, times in connections.items():
            earlier = [(o, t) for c, other in connections.items() if c < conn
                       for o, all_t in other.items() for t in all_t]
            last = max((o for o, _ in earlier), default=None)
            new = [o for o in times if last is not None and o > last]
            if new:
                expected.add((conn, *source, last, min(new), min(new) - last - 1,
                              max(t for o, t in earlier if o == last), min(times[min(new)])))
    rows = feed.feed_reconnect_gaps(spark, folder).collect()
    assert len(rows) == len(expected) > 5 and {tuple(r) for r in rows} == expected


def test_moments(spark):
    texts = {"2024-02-29T23:30:00.123Z": "2024-02-29 23:30:00", "2024-01-01T03:00:00+00:00": "2024-01-01 03:00:00",
             "2024-01-01T03:00:00-05:30": "2024-01-01 08:30:00", "2024-01-01T03:00:00.999999999+18:00": "2023-12-31 09:00:00"}
    wrong = ["2023-02-29T03:00:00Z", "2024-01-01T03:00:00", "2024-01-01T03:00:00+18:01", "2024-01-01T03:00:00+0100",
             "2024-01-01T24:00:00Z", "2024-01-01T03:00:00Z\n", " 2024-01-01T03:00:00Z", "2024-01-01T03:00:00.Z", "", None]
    df = spark.createDataFrame([(t,) for t in [*texts, *wrong]], "t string")
    got = dict(df.select("t", parse_moment(F.col("t")).cast("string")).collect())
    assert got == {**texts, **dict.fromkeys(wrong)}


def event(report_id, time="2024-01-01T03:00:00Z", user="Ann", title="T"):
    return "data: " + event_json(report_id, time, "en", 1, title, 7, user, False)


def contents(spark, warehouse):
    """All rows of all tables of a warehouse, keyed tables resolved."""
    found = {name: spark_rows(jobs.read_keyed(spark, f"{warehouse}/{name}", name)) for name in tables.BUILDERS}
    for name in ("page_events", "first_events"):
        found[name] = spark_rows(jobs.read_page_events(spark, f"{warehouse}/{name}"))
    found["rejects"] = spark_rows(spark.read.parquet(f"{warehouse}/rejects").select("partition", "offset"))
    return found


def test_missed_events_are_added_once(spark):
    log = log_frame(spark, [(1, "03:00:05", event("known")), (2, "03:00:06", event("broken")[:-9])])
    warehouse = run_dir(spark, "recovery-test")
    jobs.ingest_log(spark, log, warehouse)
    lines = lines_frame(spark, [
        (1, event("known")), (1, event("broken", user="O'Neil")), (1, event("broken")), (1, event("cut")[:-5]),
        (1, event("lost", "2024-01-02T04:00:00Z")), (1, "event: message"), (1, event("odd", "2024-01-01T03:00:00.1Z"))])
    repair.add_missed_events(spark, lines, warehouse)
    after = contents(spark, warehouse)
    stored = jobs.read_page_events(spark, f"{warehouse}/page_events").collect()
    assert {(r["report_id"], r["partition"], r["seq"], r["user_text"]) for r in stored} == {
        ("known", 0, 1, "Ann"), ("broken", -1, 1, "ONeil"), ("lost", -1, 4, "Ann")}
    assert sorted(r[0] for r in after["first_events"]) == ["broken", "known", "lost"]
    assert len(after["reports"]) == 3
    repair.add_missed_events(spark, lines, warehouse)
    assert contents(spark, warehouse) == after


def test_readable_rejects_move_into_the_tables(spark):
    log = log_frame(spark, [
        (1, "03:00:05", event("fine")), (2, "03:00:06", event("fraction", "2024-01-01T02:59:59.7Z")),
        (3, "03:00:07", event("offset", "2024-01-01T05:00:00+02:00")), (4, "03:10:07", event("offset", "2024-01-01T05:00:00+02:00")),
        (5, "03:00:08", event("no time", "soon")), (6, "03:00:09", "event: message"),
        (7, "03:00:09", event("x", "2024-01-01T03:00:00.5Z").replace('"T"', "5"))])
    warehouse = run_dir(spark, "recovery-test")
    jobs.ingest_log(spark, log, warehouse)
    repair.add_reingested_rejects(spark, warehouse)
    after = contents(spark, warehouse)
    events = {r["seq"]: r for r in jobs.read_page_events(spark, f"{warehouse}/page_events").collect()}
    assert set(events) == {1, 2, 3, 4} and set(after["rejects"]) == {(0, 5), (0, 6), (0, 7)}
    assert (str(events[2]["event_ts"]), str(events[3]["created_at"])) == ("2024-01-01 02:59:59", "2024-01-01 03:00:00")
    assert len(after["first_events"]) == 3 and len(after["reports"]) == 4
    repair.add_reingested_rejects(spark, warehouse)
    assert contents(spark, warehouse) == after


def test_a_date_without_rejects_left_is_emptied(spark):
    log = log_frame(spark, [(1, "03:00:05", event("fraction", "2024-01-01T02:59:59.7Z"))])
    warehouse = run_dir(spark, "recovery-test")
    jobs.ingest_log(spark, log, warehouse)
    repair.add_reingested_rejects(spark, warehouse)
    assert spark.read.parquet(f"{warehouse}/rejects").count() == 0
    assert jobs.read_page_events(spark, f"{warehouse}/page_events").count() == 1


def test_recovery_covers_every_message_and_line(spark, data_root):
    folder = f"{data_root}/sf0.01"
    from pagecast.operators import ingest
    log = read_log(spark, folder)
    moved = repair.reingest_rejects(spark, folder)
    rejects = ingest.rejects(log, with_reason=True).toPandas()
    keys = {(r["partition"], r["seq"]) for r in moved.collect()}
    odd = rejects[rejects["reason"] == "bad_dt"]
    assert keys == set(zip(odd["partition"], odd["offset"])) and len(keys) > 5
    missed = {r["report_id"] for r in repair.recover_missed_events(spark, folder).collect()}
    known = {r[0] for r in ingest.page_events(log).select("report_id").collect()}
    lines = read_numbered_feed_lines(spark, folder).select(
        F.lit(0).alias("partition"), F.col("line_id").alias("offset"), F.col("captured_at").alias("timestamp"),
        F.to_json(F.array("value")).substr(F.lit(2), F.length(F.to_json(F.array("value"))) - 2)
        .cast("binary").alias("value"))
    valid = {r[0] for r in ingest.page_events(lines).select("report_id").collect()}
    assert missed == valid - known and missed
