"""Jobs that write stored tables: ingest, keyed-table merge, report refresh
and feed capture.

Every job overwrites its own output folders, so running it again on the same
input leaves the same files behind.  Outputs that later steps read are read
back from storage rather than recomputed, which cuts the lineage: a lost
executor costs the re-read of a file, not a re-parse of the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.functions.events import flat_event_columns, reject_reason
from pagecast.operators import dedup, feed, ingest, reports, tables
from pagecast.schemas import KEYED_TABLES, PAGE_EVENT_COLUMNS, PAGE_EVENT_SCHEMA
from pagecast.session import run_dir
from pagecast.sources import sinks

# Keyed tables partitioned by the date of a timestamp key.
DATE_OF = {"users": "created_at", "reports": "report_time"}


def ingest_log(spark: SparkSession, log: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse the log once and write page_events, rejects, first_events (the
    first delivery of each event) and the five keyed tables under
    ``out_dir``; returns the folder of each table.

    The parsed log is persisted (memory, spilling to disk) so that the fact
    table and the rejects come from one read of the log.  The other tables
    are then built from the written fact table.
    """
    out = out_dir.rstrip("/")
    paths = {"page_events": f"{out}/page_events", "rejects": f"{out}/rejects"}
    parsed = ingest.parse_log(log)
    flat = flat_event_columns(F.col("e"), F.col("timestamp"), F.col("partition"),
                              F.col("offset"))
    staged = parsed.select(
        "valid", "partition", "offset", "timestamp",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        F.when(~F.col("valid"), reject_reason(F.col("line"), F.col("e"))).alias("reason"),
        F.when(F.col("valid"), F.struct(*flat)).alias("event"))
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events = staged.where("valid").select("event.*").select(*PAGE_EVENT_COLUMNS)
        sinks.write_fact_table(events, paths["page_events"])
        rejected = staged.where(~F.col("valid")).select(
            "partition", "offset", "line", "reason", "timestamp",
            F.to_date("timestamp").alias("arrival_date"))
        rejected.write.mode("overwrite").partitionBy("arrival_date").parquet(paths["rejects"])
    finally:
        staged.unpersist()
    written = read_page_events(spark, paths["page_events"])
    paths["first_events"] = f"{out}/first_events"
    sinks.write_fact_table(dedup.first_deliveries(written), paths["first_events"])
    for name in KEYED_TABLES:
        paths[name] = f"{out}/{name}"
        write_keyed(tables.build(name, written, keep_order=True), paths[name], name)
    return paths


def write_keyed(df: DataFrame, path: str, name: str, mode: str = "overwrite") -> None:
    """Write one keyed table sorted on its key (and by date for time keys)."""
    keys, _ = KEYED_TABLES[name]
    sinks.write_keyed_table(df, path, keys, date_of=DATE_OF.get(name), mode=mode)


def read_page_events(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact table (page_events or first_events) in its columns."""
    return spark.read.schema(PAGE_EVENT_SCHEMA).parquet(path).select(*PAGE_EVENT_COLUMNS)


def read_keyed(spark: SparkSession, path: str, name: str,
               with_order: bool = False) -> DataFrame:
    """A stored keyed table in its public columns (plus write order).

    Batches are appended to the table, so a key can have several rows; the latest
    write is returned.  Filters on keys still reach the scan.
    """
    return tables.latest_per_key(spark.read.parquet(path), name, keep_order=with_order)


def write_keyed_tables(spark: SparkSession, log: DataFrame, out_dir: str) -> dict[str, str]:
    """Build only the five keyed tables from a log and write them under
    ``out_dir``, for callers that keep no fact table.  The parsed events are
    persisted so the log is parsed once for all five."""
    events = ingest.page_events(log).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {}
    try:
        for name in KEYED_TABLES:
            paths[name] = f"{out_dir.rstrip('/')}/{name}"
            write_keyed(tables.build(name, events, keep_order=True), paths[name], name)
    finally:
        events.unpersist()
    return paths


def merge_events_into_tables(events: DataFrame, tables_dir: str) -> None:
    """Upsert page events into the keyed tables in ``tables_dir``.

    The batch's latest row per key is appended, and no stored file is read or
    changed.  Readers resolve keys by the write order of the rows, so a repeated
    batch changes nothing, and neither does another split into batches.
    """
    for name in KEYED_TABLES:
        write_keyed(tables.build(name, events, keep_order=True),
                    f"{tables_dir.rstrip('/')}/{name}", name, mode="append")


def merge_log_into_tables(log: DataFrame, tables_dir: str) -> None:
    """Upsert a new batch of log messages into the keyed tables in ``tables_dir``."""
    events = ingest.page_events(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merge_events_into_tables(events, tables_dir)
    finally:
        events.unpersist()


def compact_table(spark: SparkSession, tables_dir: str, name: str,
                  dates: list[dt.date] | None = None) -> None:
    """Rewrite a keyed table with one row per key, so that reads have less to resolve.

    Tables with a time key take the ``dates`` to rewrite (all by default) and leave
    the files of others alone.  The new rows are written to the shared folder
    first, as a table can't be read and replaced at once.
    """
    path = f"{tables_dir.rstrip('/')}/{name}"
    stored = spark.read.parquet(path)
    staged = f"{run_dir(spark, 'compact')}/{name}"
    if name not in DATE_OF:
        write_keyed(tables.latest_per_key(stored, name), staged, name)
        write_keyed(spark.read.parquet(staged), path, name)
        return
    date_col = f"{DATE_OF[name]}_date"
    dates = dates or [row[0] for row in stored.select(date_col).distinct().collect()]
    write_keyed(tables.latest_per_key(stored.where(F.col(date_col).isin(dates)), name,
                                      keep_order=True), staged, name)
    sinks.replace_dates(spark.read.parquet(staged), path, date_col, dates)


def refresh_reports(spark: SparkSession, first: DataFrame, as_of: str | dt.datetime,
                    snapshot_path: str) -> None:
    """Recompute the three stored reports from one read of the span and
    replace their snapshots.  Run once per hour with that hour as ``as_of``."""
    span = reports.in_span(first, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_snapshot(reports.report_snapshots(spark, span, as_of), snapshot_path)
    finally:
        span.unpersist()


def publish_feed(lines: DataFrame, log_path: str, topic: str) -> None:
    """Write captured data lines to a message-log folder (keyless messages,
    capture time as the message timestamp)."""
    messages = feed.as_log_messages(feed.capture_feed(lines), topic)
    messages.write.mode("overwrite").parquet(log_path)


def publish_feed_to_topic(lines: DataFrame, servers: str, topic: str) -> None:
    """Write captured data lines to a Kafka topic (needs the connector)."""
    messages = feed.capture_feed(lines).select(F.lit(None).cast("binary").alias("key"), "value")
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
