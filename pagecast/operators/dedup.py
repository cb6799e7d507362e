"""Collapsing redelivered messages.

The topic delivers some events more than once.  Documented-mode lookups and
reports count each event once, keeping its first delivery: the copy with the
least (ingest_ts, partition, seq).

The collapse is a ``groupBy(report_id)`` with ``min_by``, not a window: the
aggregate runs a partial step before the shuffle, so even an id delivered
millions of times reaches the reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.schemas import PAGE_EVENT_COLUMNS, WRITE_ORDER


def first_deliveries(events: DataFrame,
                     columns: Sequence[str] = tuple(PAGE_EVENT_COLUMNS)) -> DataFrame:
    """One row per report_id: the first delivery, projected to ``columns``.

    Passing only the columns a query reads keeps the shuffled rows narrow.
    """
    kept = [c for c in columns if c != "report_id"]
    order = F.struct(*[F.col(c) for c in WRITE_ORDER])
    first = F.min_by(F.struct(*[F.col(c) for c in kept]), order)
    return (events.groupBy("report_id")
            .agg(first.alias("_first"))
            .select("report_id", *[F.col("_first")[c].alias(c) for c in kept]))


def redelivered_events(events: DataFrame) -> DataFrame:
    """Events delivered more than once: how often, when, and over how many
    arrival minutes (the literal reports table keeps one row per minute)."""
    return (events.groupBy("report_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("last_ingest_ts"),
                 F.count_distinct("report_time").alias("arrival_minutes"))
            .where(F.col("deliveries") >= 2))
