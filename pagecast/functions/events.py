"""Parsing feed lines into page-creation events.

A feed line is ``data:`` followed by a JSON event.  An event is valid when
the line starts with ``data:``, the rest is one JSON object and nothing else,
the required fields are present, not null and of the right JSON type, and
``meta.dt`` is exactly ``yyyy-MM-ddTHH:mm:ssZ``.  ``performer.user_id`` is
optional; anonymous creators get the shared id ``'0'``.

Everything here is a column expression, so the parse stays inside the JVM and
one ``from_json`` call reads each payload once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagecast.functions.json_codec import json_text, parse_json_object, sole_object
from pagecast.functions.timefmt import parse_event_time, truncate_minute
from pagecast.schemas import PAYLOAD_FIELDS

DATA_PREFIX = "data:"

# Reasons a message is quarantined, in the order they are tested.
REASONS = ["not_string", "not_data", "not_json", "missing_field", "bad_dt"]

_REQUIRED_FIELDS = [
    "meta.id", "meta.dt", "meta.domain", "meta.uri",
    "performer.user_text", "performer.user_is_bot", "page_id", "page_title",
]


def is_data_line(line: Column) -> Column:
    """The text before the first colon (all of it without one) is ``data``."""
    return F.substring_index(line, ":", 1) == F.lit("data")


def payload_text(line: Column) -> Column:
    """The line after its five-character ``data:`` prefix."""
    return F.substring(line, len(DATA_PREFIX) + 1, 1 << 30)


def parse_payload(line: Column) -> Column:
    """The payload as parsed JSON, to be read with :func:`payload_object`.

    This is the costly step; a job stores its result in a column once.
    """
    return parse_json_object(payload_text(line), PAYLOAD_FIELDS)


def payload_object(parsed: Column, line: Column) -> Column:
    """The object in a parsed payload, or null unless the payload is one JSON object.

    It looks at the whole line, so a job stores it in a column before it reads fields.
    """
    return sole_object(parsed, payload_text(line))


def event_fields(e: Column) -> Column:
    """The fields of a payload's object; a field of the wrong JSON type is null."""
    meta, performer = e["meta"], e["performer"]
    return F.when(e.isNotNull(), F.struct(
        F.struct(*[json_text(meta[name]).alias(name)
                   for name in ("id", "dt", "domain", "uri")]).alias("meta"),
        F.struct(performer["user_id"].alias("user_id"),
                 json_text(performer["user_text"]).alias("user_text"),
                 performer["user_is_bot"].alias("user_is_bot")).alias("performer"),
        e["page_id"].alias("page_id"), json_text(e["page_title"]).alias("page_title")))


def has_all_fields(e: Column) -> Column:
    """Whether all required fields are there and of the right JSON type."""
    present = e.isNotNull()
    for path in _REQUIRED_FIELDS:
        node = e
        for part in path.split("."):
            node = node[part]
        present = present & node.isNotNull()
    return present


def event_time(e: Column) -> Column:
    """The event time of a parsed payload, or null unless ``meta.dt`` is exact."""
    return parse_event_time(e["meta"]["dt"])


def is_valid(line: Column, e: Column) -> Column:
    """Whether a decoded line holds a valid event (``e`` is its parsed payload)."""
    return (line.isNotNull() & line.startswith(DATA_PREFIX)
            & has_all_fields(e) & event_time(e).isNotNull())


def reject_reason(line: Column, e: Column) -> Column:
    """The first reason that applies to an invalid line, else null."""
    return (F.when(line.isNull(), F.lit("not_string"))
            .when(~line.startswith(DATA_PREFIX), F.lit("not_data"))
            .when(e.isNull(), F.lit("not_json"))
            .when(~has_all_fields(e), F.lit("missing_field"))
            .when(event_time(e).isNull(), F.lit("bad_dt")))


def strip_apostrophes(text: Column) -> Column:
    """Remove every apostrophe, as stored names and titles do."""
    return F.translate(text, "'", "")


def flat_event_columns(e: Column, ingest_ts: Column, partition: Column, seq: Column,
                       event_ts: Column | None = None) -> list[Column]:
    """The flat page_events columns for a parsed, valid payload.

    ``event_ts`` stands for the event time of a payload that writes it in another form.
    """
    if event_ts is None:
        event_ts = event_time(e)
    return [
        e["meta"]["id"].alias("report_id"),
        e["meta"]["domain"].alias("domain"),
        e["meta"]["uri"].alias("uri"),
        e["page_id"].cast("string").alias("page_id"),
        strip_apostrophes(e["page_title"]).alias("page_title"),
        F.coalesce(e["performer"]["user_id"], F.lit("0")).alias("user_id"),
        strip_apostrophes(e["performer"]["user_text"]).alias("user_text"),
        e["performer"]["user_is_bot"].alias("user_is_bot"),
        event_ts.alias("event_ts"),
        truncate_minute(event_ts).alias("created_at"),
        ingest_ts.alias("ingest_ts"),
        truncate_minute(ingest_ts).alias("report_time"),
        partition.alias("partition"),
        seq.alias("seq"),
        F.to_date(event_ts).alias("event_date"),
    ]


def bot_text(flag: Column) -> Column:
    """The bot flag as stored text: ``'True'`` or ``'False'``."""
    return F.when(flag, F.lit("True")).when(~flag, F.lit("False"))
