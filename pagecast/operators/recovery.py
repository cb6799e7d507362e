"""Finding and restoring events that ingestion lost.

Events get lost in two ways.  The feed goes on while its reader reconnects, so
the events in between are never read; the offsets on the feed's ``id:`` lines
tell how many.  And a message is quarantined if its event time is written in
another form than agreed, although it names a moment all the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagecast.functions.events import DATA_PREFIX, flat_event_columns, has_all_fields, is_valid
from pagecast.functions.json_codec import json_array, json_text
from pagecast.functions.timefmt import parse_moment
from pagecast.operators.ingest import materialize, with_event
from pagecast.schemas import PAGE_EVENT_COLUMNS

ID_PREFIX = "id:"

#: Stands for the log partition of events that came from a second reader's lines.
NOT_IN_LOG = -1

#: Connections in a row whose running offsets are found together.
CONNECTIONS_PER_STEP = 10_000

_SOURCE = ["topic", "partition"]


def feed_positions(lines: DataFrame) -> DataFrame:
    """Every position named on an ``id:`` line: conn_id, captured_at, topic, partition, offset.

    Lines whose rest is not one JSON array, and offsets below zero (nothing read
    yet), give no rows.
    """
    text = F.substring("value", len(ID_PREFIX) + 1, 1 << 30)
    parsed = materialize(
        lines.where(F.col("value").startswith(ID_PREFIX)).select("conn_id", "captured_at", "value"),
        positions=json_array(text))
    position = F.col("position")

    def whole(name: str) -> Column:
        number = F.try_variant_get(position, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(number) == "BIGINT",
                      F.try_variant_get(number, "$", "bigint"))

    return (parsed.select("conn_id", "captured_at", F.explode("positions").alias("position"))
            .select("conn_id", "captured_at",
                    json_text(F.try_variant_get(position, "$.topic", "variant")).alias("topic"),
                    whole("partition").cast("int").alias("partition"), whole("offset").alias("offset"))
            .where("topic IS NOT NULL AND partition IS NOT NULL AND offset >= 0"))


def _greatest_before(tops: DataFrame) -> DataFrame:
    """Add ``last_offset``, the greatest ``top`` of a source's earlier connections.

    A source's connections are taken in steps of CONNECTIONS_PER_STEP ids, so that
    no task has to sort all of them.
    """
    tops = tops.withColumn("step", F.floor(F.col("conn_id") / CONNECTIONS_PER_STEP))

    def before(keys: list[str], order: str) -> Window:
        return (Window.partitionBy(*keys).orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1))

    steps = (tops.groupBy(*_SOURCE, "step").agg(F.max("top").alias("step_top"))
             .withColumn("before_step", F.max("step_top").over(before(_SOURCE, "step"))))
    return (tops.withColumn("in_step", F.max("top").over(before([*_SOURCE, "step"], "conn_id")))
            .join(steps, [*_SOURCE, "step"])
            .withColumn("last_offset", F.greatest("in_step", "before_step"))
            .drop("step", "step_top", "in_step", "before_step"))


def reconnect_gaps(lines: DataFrame) -> DataFrame:
    """Events that each connection missed since all earlier ones, per source partition.

    A connection has a row for each source of which it read an event beyond all
    earlier connections, provided there are any.  The greatest offset of each
    connection and source is found before any row is shuffled; the running
    greatest over connections then takes one row for each.  Only offsets beyond
    it can follow a gap, and the least of them is the first event read again.
    """
    seen = (feed_positions(lines).groupBy("conn_id", *_SOURCE, "offset")
            .agg(F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at")))
    tops = seen.groupBy("conn_id", *_SOURCE).agg(F.max("offset").alias("top"))
    gaps = _greatest_before(tops).where("top > last_offset").drop("top")
    resumed = (seen.join(gaps, ["conn_id", *_SOURCE]).where("offset > last_offset")
               .groupBy("conn_id", *_SOURCE, "last_offset")
               .agg(F.min(F.struct("offset", "first_at")).alias("next")))
    # The connection itself never has last_offset among its new offsets, but it
    # may read that event again, so only earlier connections say when it stopped.
    stopped = (resumed.alias("r").join(
        seen.select(F.col("conn_id").alias("earlier"), *_SOURCE,
                    F.col("offset").alias("last_offset"), "last_at"),
        [*_SOURCE, "last_offset"]).where("earlier < conn_id")
        .groupBy("conn_id", *_SOURCE, "last_offset", "next")
        .agg(F.max("last_at").alias("stopped_at")))
    return stopped.select(
        "conn_id", *_SOURCE, "last_offset", F.col("next.offset").alias("next_offset"),
        (F.col("next.offset") - F.col("last_offset") - 1).alias("lost_events"),
        "stopped_at", F.col("next.first_at").alias("resumed_at"))


def missed_events(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Valid events of a second reader's feed lines that ``events`` does not hold.

    One row per event id, from the line with the least line_id.  The capture time
    stands for the arrival time.  ``partition`` is NOT_IN_LOG, and ``seq`` is the
    line's number.
    """
    parsed = with_event(lines.where(F.col("value").startswith(DATA_PREFIX)), "value")
    flat = parsed.where(is_valid(F.col("value"), F.col("e"))).select(
        *flat_event_columns(F.col("e"), F.col("captured_at"), F.lit(NOT_IN_LOG),
                            F.col("line_id")))
    others = [c for c in PAGE_EVENT_COLUMNS if c != "report_id"]
    first = (flat.groupBy("report_id").agg(F.min_by(F.struct(*others), "seq").alias("first"))
             .select("report_id", "first.*"))
    return first.join(events.select("report_id"), "report_id", "left_anti").select(*PAGE_EVENT_COLUMNS)


def reingested_rejects(rejects: DataFrame) -> DataFrame:
    """Quarantined messages whose only fault is how their event time is written.

    ``rejects`` has the partition, offset, timestamp and decoded line of each
    message.  The time must be a moment all the same: a date and time with an
    optional fraction of a second, and ``Z`` or an offset.  Every delivery of an
    event gives a row, with the columns of page_events.
    """
    e = F.col("e")
    whole = with_event(rejects.where(F.col("line").startswith(DATA_PREFIX)), "line").where(
        has_all_fields(e)).withColumn("moment", parse_moment(e["meta"]["dt"]))
    return whole.where("moment IS NOT NULL").select(*flat_event_columns(
        e, F.col("timestamp"), F.col("partition"), F.col("offset"),
        event_ts=F.col("moment"))).select(*PAGE_EVENT_COLUMNS)
