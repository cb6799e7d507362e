"""The hourly report refresh, driven by the arrival times of the message stream.

A refresh is due at each whole hour that the stream's clock (the greatest message
timestamp seen) passes, also if no message arrived in that hour.  It reads only
messages from before its hour, so how the stream is split into micro-batches
changes nothing.  A micro-batch that passes several hours refreshes them in one
pass over the stored events.

Under the folder of reports, ``history`` keeps the rows of each refresh and
``current`` the snapshots of the latest one.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.functions.timefmt import format_bound, to_datetime, ts_literal
from pagecast.operators import dedup
from pagecast.operators.report_history import REPORT_COLUMNS, report_history
from pagecast.operators.reports import HOUR
from pagecast.sources import sinks

HISTORY_SCHEMA = "report string, id int, entry string, as_of timestamp"
_CLOCK_SCHEMA = "least timestamp, greatest timestamp, batch long"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _hour_of(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def due_hours(clock_before: dt.datetime, clock_now: dt.datetime) -> tuple[dt.datetime, dt.datetime] | None:
    """First and last whole hour after ``clock_before`` and not after ``clock_now``."""
    first, last = _hour_of(clock_before) + HOUR, _hour_of(clock_now)
    return (first, last) if first <= last else None


def advance_clock(spark: SparkSession, messages: DataFrame, batch_id: int,
                  path: str) -> tuple[dt.datetime, dt.datetime] | None:
    """Store a micro-batch's time span and return the hours that it makes due.

    Invalid messages move the clock too.  A replayed batch finds the clock as it
    was before its first run, as only the batches before it count.
    """
    span = messages.agg(F.min("timestamp").alias("least"), F.max("timestamp").alias("greatest"))
    (span.where("least IS NOT NULL").withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))
    now, before = F.col("batch") == batch_id, F.col("batch") < batch_id
    times = (F.when(before, F.col("greatest")), F.when(now, F.col("least")),
             F.when(now, F.col("greatest")))
    row = _stored(spark, path, _CLOCK_SCHEMA).agg(*[format_bound(F.max(t)) for t in times]).first()
    last_seen, least, greatest = [text and to_datetime(text) for text in row]
    return due_hours(last_seen or least, greatest) if greatest else None


def refresh_due_reports(spark: SparkSession, events: DataFrame, first: dt.datetime,
                        last: dt.datetime, reports_path: str) -> None:
    """Store the refreshes from ``first`` to ``last``, and the last one as the current
    snapshots unless a later hour has been refreshed.

    ``events`` are the stored valid deliveries.  Each refresh replaces its own
    part of the history, so a repeated call changes nothing.
    """
    root = reports_path.rstrip("/")
    days = F.col("event_date").between(F.lit((first - 7 * HOUR).date()), F.lit(last.date()))
    arrived = events.where(days & (F.col("ingest_ts") < ts_literal(last)))
    once = dedup.first_deliveries(arrived, REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (report_history(spark, once, first, last).repartition("as_of")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(f"{root}/history"))
    finally:
        once.unpersist()
    history = read_report_history(spark, root)
    if not history.where(F.col("as_of") > ts_literal(last)).limit(1).count():
        sinks.write_snapshot(history.where(F.col("as_of") == ts_literal(last)), f"{root}/current")


def read_report_history(spark: SparkSession, reports_path: str) -> DataFrame:
    """The rows of every refresh so far: as_of, report, id, entry."""
    return _stored(spark, f"{reports_path.rstrip('/')}/history", HISTORY_SCHEMA).select(
        "as_of", "report", "id", "entry")
