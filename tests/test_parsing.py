"""The message codec and the validation rules on single lines."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pagecast.functions.events import is_data_line
from pagecast.functions.json_codec import decode_json_string, encode_json_string
from pagecast.operators import ingest

from .fixtures import event_json, log_frame

# Odd text made up for the test: quotes, backslashes, control characters,
# accents in both normal forms, right-to-left and astral characters.
ODD_TEXTS = [
    "plain", "", 'with "quotes"', "back\\slash", "tab\tand\nnewline\u0001",
    "L'été", "Lé́té", "Ж中عא", "astral \U0001F600 \U00010348",
    "data: " + json.dumps({"a": 'x"y'}), "x" * 5000,
]


def test_encode_is_ascii_and_decodes_back(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "line string")
    rows = df.select("line", encode_json_string(F.col("line")).alias("v")).collect()
    for row in rows:
        raw = bytes(row["v"])
        raw.decode("ascii")
        assert json.loads(raw.decode("ascii")) == row["line"]


def test_decode_round_trip_and_rejects_non_strings(spark):
    values = [json.dumps(t).encode("ascii") for t in ODD_TEXTS]
    bad = [b"123", b'"a" "b"', b'"a"x', b'["a"]', b'"a","b"', b'"a"]', b"null", b'"unterminated', b"", b"{}"]
    df = spark.createDataFrame([(v,) for v in values + bad], "value binary")
    got = [r[0] for r in df.select(decode_json_string(F.col("value"))).collect()]
    assert got[:len(values)] == ODD_TEXTS
    assert got[len(values):] == [None] * len(bad)


def test_data_line_filter(spark):
    lines = ["data: {}", "data:{}", "data", "data: {\"meta\":", "", ":ok",
             "event: message", "id: [1]", "Data: {}", "retry: 3000", " data: x"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    kept = [r[0] for r in df.where(is_data_line(F.col("value"))).collect()]
    assert kept == ["data: {}", "data:{}", "data", "data: {\"meta\":"]


def _one(spark, line):
    log = log_frame(spark, [(0, "03:00:00", line)])
    events = ingest.page_events(log).collect()
    rejected = ingest.rejects(log, with_reason=True).collect()
    assert len(events) + len(rejected) == 1
    return (events[0] if events else None), (rejected[0]["reason"] if rejected else None)


VALID = event_json("e1", "2024-01-01T03:00:00Z", "en", 3, "Beta", 7, "Ann", False)


@pytest.mark.parametrize("line", ["data: " + VALID, "data:" + VALID,
                                  "data: " + VALID[:-1] + ', "extra": {"k": [1, 2]}}'])
def test_valid_lines(spark, line):
    event, reason = _one(spark, line)
    assert reason is None
    assert (event["report_id"], event["user_id"], event["page_id"]) == ("e1", "7", "3")


def test_anonymous_user_gets_zero(spark):
    absent = event_json("e2", "2024-01-01T03:00:00Z", "fr", 5, "L'été", None, "192.0.2.1", False)
    null = absent.replace('"user_text"', '"user_id": null, "user_text"')
    for line in ("data: " + absent, "data: " + null):
        event, reason = _one(spark, line)
        assert reason is None and event["user_id"] == "0"
        assert event["page_title"] == "Lété"
        assert event["uri"] == "https://fr.example.org/wiki/L'été"


@pytest.mark.parametrize("line, reason", [
    ("data", "not_data"),
    ("event: message", "not_data"),
    ("data:", "not_json"),
    ('data: {"meta":', "not_json"),
    ("data: [1, 2]", "not_json"),
    ("data: " + VALID[:-40], "not_json"),
    ("data: {}", "missing_field"),
    ("data: " + VALID.replace('"page_title"', '"title"'), "missing_field"),
    ("data: " + VALID.replace('"performer"', '"someone"'), "missing_field"),
    ("data: " + VALID.replace('"page_id": 3', '"page_id": "3"'), "missing_field"),
    ("data: " + VALID.replace('"user_is_bot": false', '"user_is_bot": "false"'), "missing_field"),
    ("data: " + VALID.replace('"2024-01-01T03:00:00Z"', 'null'), "missing_field"),
    ("data: " + VALID.replace('"Beta"', "123"), "missing_field"),
    ("data: " + VALID.replace('"Beta"', '{"a": 1}'), "missing_field"),
    ("data: " + VALID.replace('"Ann"', "true"), "missing_field"),
    ("data: " + VALID.replace('"e1"', "5"), "missing_field"),
    ("data: " + VALID.replace('"page_id": 3', '"page_id": 3.0'), "missing_field"),
    ("data: " + VALID + " x", "not_json"),
    ("data: " + VALID + VALID, "not_json"),
    ("data: " + VALID + "," + VALID, "not_json"),
    ("data: " + VALID + ', {"_end": "1"}', "not_json"),
    ("data: [" + VALID + "]", "not_json"),
    ("data: " + VALID.replace('"page_id": 3', '"page_id": NaN'), "not_json"),
    ("data: " + VALID.replace("03:00:00Z", "03:00:00.123Z"), "bad_dt"),
    ("data: " + VALID.replace("03:00:00Z", "03:00:00+00:00"), "bad_dt"),
    ("data: " + VALID.replace("03:00:00Z", "3:00:00Z"), "bad_dt"),
])
def test_rejected_lines(spark, line, reason):
    event, got = _one(spark, line)
    assert event is None
    assert got == reason


def test_non_string_value_is_rejected(spark):
    from pagecast.schemas import LOG_SCHEMA
    import datetime as dt
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(None, b"123", "t", 0, 0, ts, 0)], LOG_SCHEMA)
    assert [r["reason"] for r in ingest.rejects(log, with_reason=True).collect()] == ["not_string"]


def test_capture_from_raw_feed_text(spark):
    import datetime as dt
    import uuid

    from pagecast.operators import feed
    from pagecast.session import shared_dir
    from pagecast.sources.log import read_feed_text

    # A made-up server-sent-events capture.
    raw = [":ok", "", "event: message", 'id: [{"offset": 1}]', "data: " + VALID, "",
           "retry: 3000", "Data: {}", "data:{}", "data: L'été 😀"]
    path = f"{shared_dir(spark)}/feedtext-{uuid.uuid4().hex}"
    spark.createDataFrame([(v,) for v in raw], "value string").coalesce(1).write.text(path)
    stamp = F.to_timestamp(F.lit("2024-01-01 03:00:00"))
    rows = feed.capture_text_lines(read_feed_text(spark, path), stamp).collect()
    assert [json.loads(bytes(r["value"]).decode("ascii")) for r in rows] == \
        ["data: " + VALID, "data:{}", "data: L'été 😀"]
    assert {r["captured_at"] for r in rows} == {dt.datetime(2024, 1, 1, 3, 0)}
    default = feed.capture_text_lines(read_feed_text(spark, path)).collect()
    assert len(default) == 3 and all(r["captured_at"] is not None for r in default)


def test_each_message_is_parsed_once(spark):
    log = log_frame(spark, [(0, "03:00:00", "data: {}")])
    plan = ingest.parse_log(log)._jdf.queryExecution().optimizedPlan().toString()
    # One parse of the message and one of its payload; a mark is made and compared once for each.
    assert plan.lower().count("from_json(") + plan.lower().count("jsontostructs(") == 2
    assert plan.count("xxhash64(") == 4
