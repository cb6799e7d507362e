"""From log messages to flat page events and quarantined rejects.

``parse_log`` is the one pass over the message log: it decodes each value,
parses the payload once with a narrow schema, and marks validity.  Valid rows
become page events; the rest become rejects with a reason.  Valid messages
and rejects partition the log exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.functions.events import (
    event_fields,
    flat_event_columns,
    is_valid,
    parse_payload,
    payload_object,
    reject_reason,
)
from pagecast.functions.json_codec import decode_json_string, parse_json_string, sole_string
from pagecast.functions.timefmt import truncate_hour
from pagecast.schemas import PAGE_EVENT_COLUMNS


def decode_messages(log: DataFrame) -> DataFrame:
    """Each message's feed line, with its log position and arrival time."""
    return log.select(
        "partition", "offset", "timestamp",
        decode_json_string(F.col("value")).alias("line"))


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are computed once per row.

    A filter on a plain derived column is pushed below the projection that
    defines it, with the expression copied into the filter, so a JSON parse
    would run once for the filter and again for the output.  Columns produced
    by a generator cannot be copied that way; a one-element ``inline`` is the
    cheapest generator and keeps the parse to a single evaluation.

    Within one call, an expression that ``columns`` name several times is also
    computed several times, so costly parts take a call of their own first.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def with_line(log: DataFrame) -> DataFrame:
    """Replace each message's ``value`` by the feed line it carries, as ``line``."""
    parsed = materialize(log, _strings=parse_json_string(F.col("value")))
    return (materialize(parsed, line=sole_string(F.col("_strings"), F.col("value")))
            .drop("_strings", "value"))


def with_event(lines: DataFrame, line_col: str) -> DataFrame:
    """Add ``e``: the event fields of each line's payload, null for other lines."""
    line = F.col(line_col)
    parsed = materialize(lines, _parsed=parse_payload(line))
    whole = materialize(parsed, _object=payload_object(F.col("_parsed"), line)).drop("_parsed")
    return materialize(whole, e=event_fields(F.col("_object"))).drop("_object")


def parse_log(log: DataFrame) -> DataFrame:
    """Decoded line, parsed payload ``e`` and a ``valid`` flag per message."""
    decoded = with_line(log.select("partition", "offset", "timestamp", "value"))
    return with_event(decoded, "line").withColumn("valid", is_valid(F.col("line"), F.col("e")))


def flatten(parsed: DataFrame) -> DataFrame:
    """Flat page_events columns for the valid rows of ``parse_log``."""
    cols = flat_event_columns(F.col("e"), F.col("timestamp"), F.col("partition"),
                              F.col("offset"))
    return parsed.where("valid").select(*cols)


def page_events(log: DataFrame) -> DataFrame:
    """Every valid delivery as one flat row; redeliveries are kept."""
    return flatten(parse_log(log)).select(*PAGE_EVENT_COLUMNS)


def rejects(log: DataFrame, with_reason: bool = False) -> DataFrame:
    """Every message that is not a valid event, with its decoded line."""
    parsed = parse_log(log).where(~F.col("valid"))
    cols = [F.col("partition"), F.col("offset"), F.col("line")]
    if with_reason:
        cols += [F.col("timestamp"), reject_reason(F.col("line"), F.col("e")).alias("reason")]
    return parsed.select(*cols)


def reject_counts(log: DataFrame) -> DataFrame:
    """Quarantined messages per arrival hour and first failing reason."""
    return (rejects(log, with_reason=True)
            .groupBy(truncate_hour(F.col("timestamp")).alias("hour_start"), "reason")
            .agg(F.count(F.lit(1)).alias("messages")))
