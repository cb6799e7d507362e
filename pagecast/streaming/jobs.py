"""Structured Streaming jobs over the feed and the message log.

The transforms are the batch operators; only sources, sinks and state
differ.  Every job writes its progress to a checkpoint folder, so a stopped
job resumes after its last committed micro-batch, and every sink is
idempotent for a replayed batch:

* file sinks record committed batches in their metadata log;
* ``foreachBatch`` writers overwrite the ``batch=<id>`` partitions of that
  batch only (dynamic partition overwrite), so a replay rewrites the same
  files instead of adding copies.

Jobs take any streaming DataFrame with the columns of their source: files
(``sources.log.stream_files``) or a Kafka topic (``sources.log.read_topic``).

Ingest keeps every valid message however late it is (no watermark).  The
windowed counts use a one-hour watermark on event time, deduplicate event ids
within it, and emit each window once, when it closes.  The deduplicated event
stream keeps the earliest copy of each id and compares with what it published
within the hour before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagecast.functions.timefmt import format_bound, truncate_hour
from pagecast.operators import dedup, feed, ingest, tables
from pagecast.operators.reports import TOP_K
from pagecast.plans import jobs as batch_jobs
from pagecast.schemas import KEYED_TABLES, PAGE_EVENT_COLUMNS, PAGE_EVENT_SCHEMA
from pagecast.session import ensure_utc
from pagecast.sources import sinks
from pagecast.streaming import refresh

LATENESS = "1 hour"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_writer(df: DataFrame, path: str, batch_id: int,
                  partition_cols: tuple[str, ...] = ()) -> None:
    (df.withColumn("batch", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch", *partition_cols).parquet(path))


# Feed capture -------------------------------------------------------------

def start_capture(lines: DataFrame, log_path: str, checkpoint: str, topic: str = "page-creates",
                  available_now: bool = True) -> StreamingQuery:
    """Publish the data lines of a stream of feed lines to a message-log folder."""
    ensure_utc(lines.sparkSession)
    messages = feed.as_log_messages(feed.capture_feed(lines), topic)
    writer = messages.writeStream.format("parquet").option("path", log_path)
    return _start(writer, checkpoint, available_now)


def start_capture_text(lines: DataFrame, log_path: str, checkpoint: str,
                       topic: str = "page-creates", available_now: bool = True) -> StreamingQuery:
    """The same for raw feed text, stamped with the time its batch is processed."""
    ensure_utc(lines.sparkSession)
    messages = feed.as_log_messages(feed.capture_text_lines(lines), topic)
    writer = messages.writeStream.format("parquet").option("path", log_path)
    return _start(writer, checkpoint, available_now)


def start_capture_to_topic(lines: DataFrame, servers: str, topic: str,
                           checkpoint: str) -> StreamingQuery:
    """Publish captured data lines to a Kafka topic (needs the connector; the
    Kafka sink is at-least-once, so consumers deduplicate on the event id)."""
    ensure_utc(lines.sparkSession)
    messages = feed.capture_feed(lines).select(F.lit(None).cast("binary").alias("key"), "value")
    writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic))
    return _start(writer, checkpoint, False)


# Ingest ----------------------------------------------------------------------

def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str,
                 reports_path: str | None = None) -> None:
    """Write one micro-batch of log messages to the fact table, the rejects
    and the five keyed tables, each under its ``batch=<id>`` partition; with
    ``reports_path``, then refresh the hourly reports for every whole hour that
    the batch's arrival times pass."""
    out = out_dir.rstrip("/")
    parsed = ingest.parse_log(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events = ingest.flatten(parsed).select(*PAGE_EVENT_COLUMNS)
        _batch_writer(events, f"{out}/page_events", batch_id, ("event_date",))
        rejected = parsed.where(~F.col("valid")).select("partition", "offset", "line")
        _batch_writer(rejected, f"{out}/rejects", batch_id)
        for name in KEYED_TABLES:
            _batch_writer(tables.build(name, events, keep_order=True), f"{out}/{name}", batch_id)
        due = (refresh.advance_clock(batch.sparkSession, parsed, batch_id, f"{out}/clock")
               if reports_path else None)
    finally:
        parsed.unpersist()
    if due:
        stored = read_ingested(batch.sparkSession, out, "page_events")
        refresh.refresh_due_reports(batch.sparkSession, stored, *due, reports_path)


def start_ingest(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 reports_path: str | None = None) -> StreamingQuery:
    """Continuously ingest a stream of log messages into the stored tables, and
    with ``reports_path`` refresh the hourly reports as their hours pass."""
    ensure_utc(log.sparkSession)
    writer = log.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, out_dir, reports_path))
    return _start(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table written by the streaming ingest, with batches resolved.

    The fact table and rejects are the union of all batches.  Keyed tables
    keep the latest write per key over all batches (a distinct for the
    set-like ones), exactly as a single batch over the whole log would.
    """
    path = f"{out_dir.rstrip('/')}/{name}"
    stored = spark.read.parquet(path).drop("batch")
    if name == "page_events":
        return stored.select(*PAGE_EVENT_COLUMNS)
    if name == "rejects":
        return stored.select("partition", "offset", "line")
    return tables.latest_per_key(stored, name)


def compact_ingested(spark: SparkSession, out_dir: str, warehouse: str) -> dict[str, str]:
    """Resolve the streaming ingest's per-batch partitions into a warehouse
    folder laid out like the batch ingest job's, so readers of
    ``plans.store`` need not resolve keys themselves.  Run it between
    micro-batches or on a copy; the result does not depend on how the log
    was split into batches."""
    out = warehouse.rstrip("/")
    events = read_ingested(spark, out_dir, "page_events")
    paths = {"page_events": f"{out}/page_events", "first_events": f"{out}/first_events",
             "rejects": f"{out}/rejects"}
    sinks.write_fact_table(events, paths["page_events"])
    sinks.write_fact_table(dedup.first_deliveries(events), paths["first_events"])
    read_ingested(spark, out_dir, "rejects").write.mode("overwrite").parquet(paths["rejects"])
    for name in KEYED_TABLES:
        stored = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").drop("batch")
        paths[name] = f"{out}/{name}"
        batch_jobs.write_keyed(tables.latest_per_key(stored, name, keep_order=True),
                               paths[name], name)
    return paths


# Deduplication and windows ----------------------------------------------------

def valid_stream(log: DataFrame) -> DataFrame:
    """Valid page events of a stream of log messages."""
    ensure_utc(log.sparkSession)
    return ingest.flatten(ingest.parse_log(log)).select(*PAGE_EVENT_COLUMNS)


def start_dedup(events: DataFrame, path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Publish events without the copies that arrive within LATENESS of the first one.

    Within a micro-batch the earliest copy of an id counts, in whatever order
    the rows come.  What was published is the memory of the job: each batch is
    compared with the arrival hours that can still matter, and older ones are
    not read, so neither memory nor work grows with the age of the stream.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        once = dedup.first_deliveries(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            oldest = once.agg(format_bound(F.min("ingest_ts"))).first()[0]
            published = read_deduplicated(spark, path, before_batch=batch_id) if oldest else None
            fresh = once
            if published is not None:
                reach = F.to_timestamp(F.lit(oldest)) - F.expr(f"INTERVAL {LATENESS}")
                seen = (published.where(F.col("arrival_hour") >= truncate_hour(reach))
                        .select(F.col("report_id").alias("seen_id"), F.col("ingest_ts").alias("seen_ts")))
                fresh = once.join(seen, (F.col("report_id") == F.col("seen_id")) & (
                    F.col("ingest_ts") < F.col("seen_ts") + F.expr(f"INTERVAL {LATENESS}")), "left_anti")
            _batch_writer(fresh.withColumn("arrival_hour", truncate_hour(F.col("ingest_ts"))),
                          path, batch_id, ("arrival_hour",))
        finally:
            once.unpersist()

    return _start(events.writeStream.foreachBatch(publish), checkpoint, available_now)


def read_deduplicated(spark: SparkSession, path: str,
                      before_batch: int | None = None) -> DataFrame | None:
    """What :func:`start_dedup` published, with its ``arrival_hour``; None before the first batch."""
    schema = T.StructType([*PAGE_EVENT_SCHEMA, T.StructField("arrival_hour", T.TimestampType()),
                           T.StructField("batch", T.LongType())])
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    if before_batch is not None:
        stored = stored.where(F.col("batch") < before_batch)
    return stored.drop("batch")


def _windows_counted_once(events: DataFrame, length: str, slide: str | None = None,
                          bots_only: bool = False) -> DataFrame:
    """Assign each event to its event-time windows and keep one copy of each
    event id per window.

    The watermark trails the greatest event time by LATENESS.  Keying the
    deduplication on the window makes lateness a property of the window, as
    in the aggregation that follows: a copy is dropped, and its state freed,
    only once its window has closed (window end at or before the watermark).
    """
    rows = events.withWatermark("event_ts", LATENESS)
    if bots_only:
        # Other events are dropped before they take up state, but move the
        # watermark: Spark keeps a condition on event time above it.
        rows = rows.where(F.when(F.col("event_ts").isNotNull(), F.col("user_is_bot")))
    return (rows.withColumn("window", F.window("event_ts", length, slide))
            .dropDuplicates(["report_id", "window"]))


def hourly_domain_stream(events: DataFrame, bots_only: bool = False) -> DataFrame:
    """One-hour tumbling event-time counts per domain, emitted when closed."""
    rows = _windows_counted_once(events, "1 hour", bots_only=bots_only)
    measure = "created_by_bots" if bots_only else "pages"
    counts = rows.groupBy("window", "domain").agg(F.count(F.lit(1)).alias(measure))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "domain", measure)


def trailing_user_stream(events: DataFrame) -> DataFrame:
    """Six-hour event-time counts per creator, advancing hourly."""
    counts = (_windows_counted_once(events, "6 hours", "1 hour")
              .groupBy("window", "user_id", "user_text")
              .agg(F.count(F.lit(1)).alias("pages")))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"),
                         "user_id", "user_text", "pages")


def start_append(stream: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly once per batch)."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path)
    return _start(writer, checkpoint, available_now)


def top_of_closed_windows(batch: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank the creators of every window in a batch of closed windows.

    Append mode emits all keys of a window in the batch where it closes, so
    ranking within the batch ranks the whole window.
    """
    order = Window.partitionBy("window_start").orderBy(
        F.col("pages").desc(), F.col("user_id"), F.col("user_text"))
    return (batch.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("window_start", "window_end", F.col("rank").cast("int"),
                    "user_id", "user_text", "pages"))


def start_top_creators(events: DataFrame, path: str, checkpoint: str, k: int = TOP_K,
                       available_now: bool = True) -> StreamingQuery:
    """Publish the top-k creators of each closed six-hour window."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(top_of_closed_windows(batch, k), path, batch_id)
    writer = trailing_user_stream(events).writeStream.outputMode("append").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has processed everything available."""
    query = start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
