"""Jobs and queries that have no reference SQL, checked against exact
versions, round trips and consistency between reports."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from pagecast.operators import  dedup, feed, ingest, tables
from pagecast.operators import reports as R
from pagecast.plans import jobs
from pagecast.plans.common import AS_OF
from pagecast.session import shared_dir
from pagecast.sources import sinks
from pagecast.sources.log import read_feed_lines, read_log

from .compare import spark_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return ingest.page_events(read_log(spark, data_dir)).cache()


@pytest.fixture(scope="module")
def first(events):
    return dedup.first_deliveries(events).cache()


def fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def test_capture_round_trip(spark, data_dir):
    lines = read_feed_lines(spark, data_dir)
    captured = {r["line_id"]: json.loads(bytes(r["value"]).decode("ascii"))
                for r in feed.capture_feed(lines).collect()}
    expected = {r["line_id"]: r["value"] for r in lines.collect()
                if r["value"].split(":", 1)[0] == "data"}
    assert captured == expected


def test_capture_then_ingest_round_trip(spark, data_dir):
    path = fresh(spark, "capture")
    jobs.publish_feed(read_feed_lines(spark, data_dir), path, "t")
    log = spark.read.parquet(path).select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.col("line_id").alias("offset"), "timestamp", F.lit(0).alias("timestampType"))
    decoded = ingest.decode_messages(log)
    lines = read_feed_lines(spark, data_dir).where("split_part(value, ':', 1) = 'data'")
    assert spark_rows(decoded.select("line")) == spark_rows(lines.select("value"))


def test_bot_total_is_sum_of_slots_and_bounded_by_all_pages(first):
    slots = R.hourly_bot_pages(first, AS_OF)
    pages = R.hourly_domain_pages(first, AS_OF)
    summed = {r[0]: r[1] for r in slots.groupBy("domain").agg(F.sum("created_by_bots")).collect()}
    total = {r["domain"]: r["created_by_bots"] for r in R.bot_pages_total(first, AS_OF).collect()}
    assert summed == total
    both = slots.join(pages, ["slot", "domain"], "left")
    assert both.where(F.col("pages").isNull() | (F.col("created_by_bots") > F.col("pages"))).count() == 0


def test_titles_length_equals_count(first):
    top = R.top_creators(first, AS_OF).collect()
    assert top and all(len(r["page_titles"]) == r["pages_created"] for r in top)
    assert [r["rank"] for r in sorted(top, key=lambda r: r["rank"])] == list(range(1, len(top) + 1))


def test_refresh_snapshot_matches_reports(spark, first):
    path = fresh(spark, "snapshots")
    jobs.refresh_reports(spark, first, AS_OF, path)
    a1 = {r["id"]: json.loads(r["entry"]) for r in sinks.read_snapshot(spark, path, "a1").collect()}
    assert sorted(a1) == list(range(1, 7))
    cells = {(r["slot"], r["domain"]): r["pages"] for r in R.hourly_domain_pages(first, AS_OF).collect()}
    stored = {(i, d): n for i, e in a1.items() for item in e["statistics"] for d, n in item.items()}
    assert stored == cells
    a3 = [json.loads(r["entry"]) for r in sinks.read_snapshot(spark, path, "a3").collect()]
    top = R.top_creators(first, AS_OF).orderBy("rank").collect()
    assert [s["user_id"] for s in a3[0]["statistics"]] == [r["user_id"] for r in top]
    # Refreshing again replaces, it does not add rows.
    jobs.refresh_reports(spark, first, AS_OF, path)
    assert sinks.read_snapshot(spark, path, "a2").count() == 6


def test_snapshot_read_before_refresh_is_empty(spark):
    assert sinks.read_snapshot(spark, fresh(spark, "none"), "a1").count() == 0


@pytest.mark.parametrize("split, first_writer", [
    ("2024-05-06 12:00:00", "ingest_log"), ("2024-05-07 00:00:00", "write_keyed_tables")])
def test_merge_matches_full_build_and_is_idempotent(spark, data_dir, events, split, first_writer):
    log = read_log(spark, data_dir)
    cut = F.to_timestamp(F.lit(split))
    base = fresh(spark, "merge")
    getattr(jobs, first_writer)(spark, log.where(F.col("timestamp") < cut), base)
    full = {name: spark_rows(tables.build(name, events)) for name in tables.BUILDERS}

    def files():
        return {row[0] for name in full for row in spark.read.parquet(f"{base}/{name}")
                .select(F.concat(F.input_file_name(), F.col("_metadata.file_modification_time")
                                 .cast("string"))).distinct().collect()}

    before = files()
    for _ in range(2):
        jobs.merge_log_into_tables(log.where(F.col("timestamp") >= cut), base)
        assert before < files()
        for name in full:
            assert spark_rows(jobs.read_keyed(spark, f"{base}/{name}", name)) == full[name], name
    date = dt.date(2024, 5, 7)
    other = {f for f in spark.read.parquet(f"{base}/users").inputFiles() if str(date) not in f}
    for name in full:
        jobs.compact_table(spark, base, name, [date] if name == "users" else None)
        assert spark_rows(jobs.read_keyed(spark, f"{base}/{name}", name)) == full[name], name
        if name != "users":
            assert spark.read.parquet(f"{base}/{name}").count() == sum(full[name].values())
    assert other and other <= set(spark.read.parquet(f"{base}/users").inputFiles())


def test_ingest_rerun_changes_nothing(spark, data_dir):
    out = fresh(spark, "ingest")
    log = read_log(spark, data_dir)
    paths = jobs.ingest_log(spark, log, out)
    before = {n: spark_rows(spark.read.parquet(p)) for n, p in paths.items()}
    jobs.ingest_log(spark, log, out)
    after = {n: spark_rows(spark.read.parquet(p)) for n, p in paths.items()}
    assert before == after
    valid = spark.read.parquet(paths["page_events"]).count()
    rejected = spark.read.parquet(paths["rejects"]).count()
    assert valid + rejected == log.count()


def test_json_export_round_trip(spark, first):
    from pagecast.operators import reports as reports_ops
    path = fresh(spark, "export")
    top = reports_ops.top_creators(first, AS_OF)
    sinks.write_json_export(top, path)
    back = spark.read.schema(top.schema).json(path)
    assert spark_rows(back) == spark_rows(top)


def test_arrival_delay_quantiles_match_exact_ranks(first):
    from pagecast.operators import monitoring
    got = {(r["hour_start"], r["domain"]): r for r in monitoring.arrival_delay_profile(first).collect()}
    rows = first.select(F.date_trunc("hour", "created_at").alias("h"), "domain",
                        ((F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / 1e6).alias("d")
                        ).collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["h"], r["domain"]), []).append(r["d"])
    assert got.keys() == groups.keys()
    for key, delays in groups.items():
        delays.sort()
        row = got[key]
        assert row["events"] == len(delays)
        assert row["max_delay_s"] == delays[-1]
        assert row["early"] == sum(1 for d in delays if d < 0)
        for q, col in zip((0.5, 0.9, 0.99), ("p50_delay_s", "p90_delay_s", "p99_delay_s")):
            # The estimate is an observed value whose rank is within the
            # allowed error of the exact rank.
            rank = delays.index(row[col])
            last = len(delays) - 1 - delays[::-1].index(row[col])
            target = q * len(delays)
            assert rank - 1 <= target <= last + 1 + len(delays) / 10_000
