"""Schemas at every boundary: raw tables, the event payload, flat events and
the keyed tables.

The payload schema names only the fields the jobs read, so the JSON parser
skips everything else (comments of several thousand characters, user groups,
revision data) without materialising it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Message log as a topic source returns it (the Kafka source schema).
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Text lines read from the live feed.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("conn_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Request log of the lookup service.
REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("client_addr", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

# The fields of one page-creation event that the jobs read.  Fields that must
# be JSON strings are read as variants, which keep the JSON type.  user_id is
# read as text: a number becomes its decimal text, and absent or null becomes
# null.  page_id must be a JSON integer and user_is_bot a JSON boolean.
PAYLOAD_FIELDS = """
    meta: struct<id: variant, dt: variant, domain: variant, uri: variant>,
    performer: struct<user_id: string, user_text: variant, user_is_bot: boolean>,
    page_id: bigint, page_title: variant
"""

# Only the event id, for scanning feed lines for repeats.
EVENT_ID_FIELDS = "meta: struct<id: variant>"

# One valid delivery of a page-creation event (the page_events fact table).
PAGE_EVENT_COLUMNS = [
    "report_id", "domain", "uri", "page_id", "page_title", "user_id",
    "user_text", "user_is_bot", "event_ts", "created_at", "ingest_ts",
    "report_time", "partition", "seq", "event_date",
]

PAGE_EVENT_SCHEMA = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_text", T.StringType()),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("report_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("event_date", T.DateType()),
])

# Write order of deliveries: the message timestamp, then its log position.
WRITE_ORDER = ["ingest_ts", "partition", "seq"]

REJECT_COLUMNS = ["partition", "offset", "line"]

# The stored rejects; a table without any has no file to take the schema from.
REJECT_SCHEMA = """partition int, offset bigint, line string, reason string, timestamp timestamp,
    arrival_date date"""

# Keyed tables: name -> (key columns, value columns).
KEYED_TABLES = {
    "domains": (["domain", "uri"], []),
    "user_pages": (["user_id", "uri"], []),
    "page_ids": (["page_id", "uri"], []),
    "users": (["created_at", "user_id"], ["user_text", "uri"]),
    "reports": (["report_time", "report_id"],
                ["user_id", "user_text", "uri", "page_title", "user_is_bot", "domain"]),
}
