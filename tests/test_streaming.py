"""Streaming jobs on small made-up message files."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import functions as F

from pagecast.functions.json_codec import encode_json_string
from pagecast.schemas import PAGE_EVENT_COLUMNS
from pagecast.session import shared_dir
from pagecast.sources.log import PAGE_CREATE_LOG, stream_feed_text, stream_files
from pagecast.streaming import jobs, refresh

from .fixtures import edge_lines, event_json, log_frame


def _line(report_id, clock="03:00:00"):
    return "data: " + event_json(report_id, f"2024-01-01T{clock}Z", "en", 1, "T", 7, "Ann", False)


def test_dedup_keeps_earliest_copy_within_a_batch(spark):
    base = f"{shared_dir(spark)}/dedup-{uuid.uuid4().hex}"
    # Copies of e1 written latest first, in one file, so one micro-batch;
    # e2 has one copy more than an hour after its first and one within it.
    lines = [(9, "03:40:00", _line("e1")), (5, "03:20:00", _line("e1")),
             (2, "03:00:01", _line("e1")), (3, "03:05:00", _line("e2")),
             (4, "03:30:00", _line("e2"))]
    log_frame(spark, lines).coalesce(1).write.parquet(f"{base}/src")
    later = [(20, "05:30:00", _line("e2")), (21, "05:31:00", _line("e3"))]
    log_frame(spark, later).coalesce(1).write.mode("append").parquet(f"{base}/src")

    def run():
        events = jobs.valid_stream(stream_files(spark, f"{base}/src", PAGE_CREATE_LOG, 1))
        return jobs.start_dedup(events, f"{base}/out", f"{base}/ckpt")
    jobs.run_to_end(run)
    # A copy of e2 in the second batch, within the hour of the first one's only copy.
    again = [(30, "06:10:00", _line("e3")), (31, "06:20:00", _line("e4"))]
    log_frame(spark, again).coalesce(1).write.mode("append").parquet(f"{base}/src")
    jobs.run_to_end(run)
    rows = jobs.read_deduplicated(spark, f"{base}/out").drop("arrival_hour")
    got = {(r["report_id"], r["seq"]) for r in rows.collect()}
    assert got - {("e2", 20)} == {("e1", 2), ("e2", 3), ("e3", 21), ("e4", 31)}
    assert rows.columns == PAGE_EVENT_COLUMNS


def test_jobs_take_any_stream_of_messages(spark):
    base = f"{shared_dir(spark)}/any-{uuid.uuid4().hex}"
    # A made-up topic source: a rate stream whose rows are turned into messages.
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 5).load()
    line = F.concat(F.lit(_line("N").split("N")[0]), F.col("value").cast("string"),
                    F.lit(_line("N").split("N", 1)[1]))
    log = rows.select(
        F.lit(None).cast("binary").alias("key"), encode_json_string(line).alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("value").alias("offset"),
        F.col("timestamp"), F.lit(0).alias("timestampType"))
    query = jobs.start_ingest(log, f"{base}/tables", f"{base}/ckpt", available_now=False)
    try:
        while (query.lastProgress or {}).get("batchId", -1) < 2:
            assert query.isActive
            time.sleep(0.2)
    finally:
        query.stop()
    stored = jobs.read_ingested(spark, f"{base}/tables", "page_events")
    assert {"0", "1", "10", "14"} <= {r["report_id"] for r in stored.collect()}


def _refresh_by_chunks(spark, log, base, edges):
    """Feed messages to the ingest in files cut at the given times, with a restart."""
    cuts = [*edges, "9999-01-01 00:00:00"]
    for lo, hi in zip(["0001-01-01 00:00:00", *edges], cuts):
        log.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)).coalesce(1) \
            .write.mode("append").parquet(f"{base}/src")
        jobs.run_to_end(lambda: jobs.start_ingest(
            stream_files(spark, f"{base}/src", PAGE_CREATE_LOG, 1), f"{base}/tables",
            f"{base}/ckpt", reports_path=f"{base}/reports"))
    rows = refresh.read_report_history(spark, f"{base}/reports").collect()
    found = {(str(r["as_of"]), r["report"], r["id"]): json.loads(r["entry"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_full_hour_is_refreshed_from_what_had_arrived(spark):
    from pagecast.operators import dedup, ingest
    from pagecast.plans import jobs as batch
    from pagecast.sources import sinks

    # The second copy of e05 and a late event of 04:10 arrive after 08:00; nothing
    # arrives between 09:00 and 12:30, and the last message is no event at all.
    lines = [*edge_lines(), (20, "08:20:00", _line("late", "04:10:00")), (21, "12:30:00", "event: x")]
    log = log_frame(spark, lines).persist()
    base = f"{shared_dir(spark)}/refresh-{uuid.uuid4().hex}"
    found = _refresh_by_chunks(spark, log, f"{base}/a", ["2024-01-01 03:30:30", "2024-01-01 08:10:00"])
    hours = [f"2024-01-01 {h:02}:00:00" for h in range(3, 13)]
    assert sorted({as_of for as_of, _, _ in found}) == hours and len(found) == 13 * len(hours)
    assert found == _refresh_by_chunks(spark, log, f"{base}/b", ["2024-01-01 12:00:00"])
    for hour in hours:
        arrived = ingest.page_events(log.where(F.col("timestamp") < hour))
        batch.refresh_reports(spark, dedup.first_deliveries(arrived), hour, f"{base}/{hour[11:13]}")
        for report in ("a1", "a2", "a3"):
            for row in sinks.read_snapshot(spark, f"{base}/{hour[11:13]}", report).collect():
                assert found[hour, report, row["id"]] == json.loads(row["entry"]), (hour, report)
    current = sinks.read_snapshot(spark, f"{base}/a/reports/current", "a3").first()["entry"]
    assert json.loads(current) == found[hours[-1], "a3", 0]


def test_capture_text_stream_then_ingest(spark):
    from pagecast.operators import ingest
    base = f"{shared_dir(spark)}/textcap-{uuid.uuid4().hex}"
    # Made-up raw feed text in two files, one of them with a broken line.
    first = [":ok", "event: message", _line("t1"), ""]
    second = [_line("t2", "03:01:00"), "data: {\"meta\":", "Data: {}"]
    for i, chunk in enumerate((first, second)):
        (spark.createDataFrame([(v,) for v in chunk], "value string").coalesce(1)
         .write.mode("append").text(f"{base}/text"))
    jobs.run_to_end(lambda: jobs.start_capture_text(
        stream_feed_text(spark, f"{base}/text", 1), f"{base}/log", f"{base}/ckpt"))
    log = spark.read.parquet(f"{base}/log")
    assert log.count() == 3
    messages = log.select("key", "value", "topic", F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"), "timestamp",
                          F.lit(0).alias("timestampType"))
    assert sorted(r["report_id"] for r in ingest.page_events(messages).collect()) == ["t1", "t2"]
    assert ingest.rejects(messages).count() == 1
