"""Erasing creators leaves all tables as if their events had never been sent.

All events here are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from pagecast.operators import erasure
from pagecast.plans import jobs, store
from pagecast.plans.erasure import erase_from_snapshot, erase_from_tables
from pagecast.schemas import KEYED_TABLES
from pagecast.session import run_dir
from pagecast.sources import sinks

from .compare import spark_rows
from .fixtures import event_json, log_frame
from .test_recovery import contents


def line(report_id, user_id, title, time="2024-01-01T03:00:00Z", page_id=1, user="Ann"):
    return "data: " + event_json(report_id, time, "en", page_id, title, user_id, user, False)


LINES = [
    (1, "03:00:01", line("a", 7, "Shared")),
    (2, "03:00:02", line("b", 8, "Shared", page_id=2)),
    (3, "03:00:03", line("c", 7, "Own")),
    (4, "03:00:04", line("d", 7, "Other day", "2024-01-02T03:00:00Z", user="Ann B.")),
    (5, "03:00:05", line("e", 8, "Fixed")),
    (6, "03:00:06", line("e", 7, "Taken over")),            # the same id by another creator
    (7, "03:00:07", line("f", 7, "First", "2024-01-02T04:00:00Z")),
    (8, "03:00:08", line("f", 9, "Second", "2024-01-03T04:00:00Z")),
    (9, "03:00:09", line("g", 77, "Longer id")),
    (10, "03:00:10", line("h", None, "Anonymous")),
    (11, "03:00:11", line("i", 7, "Rejected", "soon")),
    (12, "03:00:12", line("j", 77, "Rejected", "soon")),
    (13, "03:00:13", "event: message"),
]
THEIRS = {1, 3, 4, 6, 7, 11}


def ingested(spark, lines):
    warehouse = run_dir(spark, "erasure-test")
    jobs.ingest_log(spark, log_frame(spark, lines), warehouse)
    return warehouse


def test_tables_equal_those_without_the_creator(spark):
    warehouse = ingested(spark, LINES)
    before = contents(spark, warehouse)
    expected = contents(spark, ingested(spark, [row for row in LINES if row[0] not in THEIRS]))
    lost = erase_from_tables(spark, warehouse, ["7", "unknown"])
    assert contents(spark, warehouse) == expected != before
    keys = {(r["table_name"], r["key_1"], r["key_2"].rsplit("/", 1)[-1]) for r in lost.collect()}
    assert ("domains", "en.example.org", "Own") in keys and ("page_ids", "1", "Shared") in keys
    assert ("domains", "en.example.org", "Shared") not in keys
    assert ("users", "2024-01-02 03:00:00", "7") in keys
    assert {k[2] for k in keys if k[0] == "reports"} == {"a", "c", "d"}
    assert erase_from_tables(spark, warehouse, ["7", "unknown"]).count() == 0
    assert contents(spark, warehouse) == expected


def test_unknown_creators_change_nothing(spark):
    warehouse = ingested(spark, LINES)
    before = contents(spark, warehouse)
    assert erase_from_tables(spark, warehouse, ["5"]).count() == 0
    assert contents(spark, warehouse) == before


def test_all_events_can_be_erased(spark):
    warehouse = ingested(spark, LINES[:1])
    assert erase_from_tables(spark, warehouse, ["7"]).count() == 5
    for name in KEYED_TABLES:
        assert jobs.read_keyed(spark, f"{warehouse}/{name}", name).isEmpty()
    for name in ("page_events", "first_events"):
        assert jobs.read_page_events(spark, f"{warehouse}/{name}").isEmpty()


def test_user_ids_in_rejected_lines(spark):
    texts = {'data: {"user_id":7,': True, '{"user_id" : "7"}': True, '{"user_id":7': True, "": False,
             '{"user_id":77}': False, '{"page_id":7}': False, None: False, '{"user_id":null}': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(df.select("t", erasure.names_user(F.col("t"), ["7"])).collect()) == texts


def test_creator_leaves_the_stored_report(spark):
    warehouse, path = ingested(spark, LINES), f"{run_dir(spark, 'erasure-test')}/reports"
    erase_from_snapshot(spark, path, ["7"])
    assert sinks.read_snapshot(spark, path, "a3").count() == 0
    store.refresh_reports(spark, warehouse, path, "2024-01-01 05:00:00")
    others = spark_rows(sinks.read_snapshot(spark, path, "a1"))
    before = json.loads(sinks.read_snapshot(spark, path, "a3").first()["entry"])
    for _ in range(2):
        erase_from_snapshot(spark, path, ["7"])
        after = json.loads(sinks.read_snapshot(spark, path, "a3").first()["entry"])
        before["statistics"] = [s for s in before["statistics"] if s["user_id"] != "7"]
        assert after == before and len(after["statistics"]) == 3
    assert spark_rows(sinks.read_snapshot(spark, path, "a1")) == others
