"""The live feed: capturing data lines into the message log, and feed health.

The feed is server-sent events: ``event:``, ``id:``, ``data:`` and empty
lines, plus heartbeats and retries.  Only lines whose text up to the first
colon is exactly ``data`` are published; each becomes a keyless message whose
value is the line as an ASCII JSON string literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.functions.events import (
    DATA_PREFIX,
    is_data_line,
    is_valid,
    payload_text,
)
from pagecast.functions.json_codec import (
    encode_json_string,
    json_text,
    parse_json_object,
    sole_object,
)
from pagecast.operators.ingest import materialize, with_event
from pagecast.schemas import EVENT_ID_FIELDS


def capture_feed(lines: DataFrame) -> DataFrame:
    """Data lines encoded as message values, keeping line id and capture time."""
    return (lines.where(is_data_line(F.col("value")))
            .select("line_id", "captured_at",
                    encode_json_string(F.col("value")).alias("value")))


def capture_text_lines(lines: DataFrame, arrival: Column | None = None) -> DataFrame:
    """Data lines of raw feed text as message values, stamped with their
    arrival time (by default the time the batch is processed)."""
    stamp = arrival if arrival is not None else F.current_timestamp()
    return (lines.where(is_data_line(F.col("value")))
            .select(encode_json_string(F.col("value")).alias("value"),
                    stamp.alias("captured_at")))


def as_log_messages(captured: DataFrame, topic: str) -> DataFrame:
    """Captured lines in the message-log layout: null key, the encoded value,
    and the capture time as the message timestamp.  A capture with line ids
    keeps them, and uses them as offsets of a single partition."""
    cols = [F.lit(None).cast("binary").alias("key"), F.col("value"),
            F.lit(topic).alias("topic"), F.col("captured_at").alias("timestamp"),
            F.lit(0).alias("timestampType")]
    if "line_id" in captured.columns:
        cols += [F.col("line_id"), F.lit(0).alias("partition"), F.col("line_id").alias("offset")]
    return captured.select(*cols)


def feed_connection_stats(lines: DataFrame) -> DataFrame:
    """Per connection: lines read, time span, data lines and invalid ones."""
    data = is_data_line(F.col("value"))
    checked = with_event(lines.select("conn_id", "captured_at", "value"), "value")
    bad = data & ~is_valid(F.col("value"), F.col("e"))
    return (checked.groupBy("conn_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("captured_at").alias("first_captured_at"),
                 F.max("captured_at").alias("last_captured_at"),
                 F.count(F.when(data, 1)).alias("data_lines"),
                 F.count(F.when(bad, 1)).alias("bad_data_lines")))


def feed_repeated_events(lines: DataFrame) -> DataFrame:
    """Event ids the feed sent on two or more data lines, such as replays
    after a reconnect."""
    candidates = lines.where(F.col("value").startswith(DATA_PREFIX))
    payload = payload_text(F.col("value"))
    parsed = materialize(candidates.select("line_id", "conn_id", "value"),
                         parsed=parse_json_object(payload, EVENT_ID_FIELDS))
    ids = parsed.withColumn("event_id", json_text(
        sole_object(F.col("parsed"), payload)["meta"]["id"])).where("event_id IS NOT NULL")
    return (ids.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("conn_id").alias("connections"),
                 F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"))
            .where(F.col("copies") >= 2))
