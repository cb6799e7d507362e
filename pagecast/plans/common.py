"""Shared inputs of the query plans: the raw log turned into valid events,
first deliveries and keyed tables, all lazily from one data folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.functions.timefmt import ts_literal
from pagecast.operators import dedup, ingest, reports, tables
from pagecast.schemas import PAGE_EVENT_COLUMNS
from pagecast.session import ensure_utc
from pagecast.sources.log import read_log

# Parameters the standard reports and lookups run with.
AS_OF = "2024-05-07 08:00:00"
RANGE_FROM = "2024-05-07 03:00:00"
RANGE_TO = "2024-05-07 05:00:00"
USER_ID = "5550001"
DOMAIN = "www.data.example.org"
PAGE_ID = "200001"


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid delivery in the message log of ``data_dir``."""
    ensure_utc(spark)
    return ingest.page_events(read_log(spark, data_dir))


def first_events(spark: SparkSession, data_dir: str,
                 columns: Sequence[str] = tuple(PAGE_EVENT_COLUMNS)) -> DataFrame:
    """One row per event (its first delivery), projected to ``columns``."""
    return dedup.first_deliveries(valid_events(spark, data_dir), columns)


def keyed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One keyed table built from the whole log."""
    return tables.build(name, valid_events(spark, data_dir))


def arrival_minutes(spark: SparkSession, data_dir: str,
                    starts: Sequence[dt.datetime]) -> DataFrame:
    """The messages that arrived within the given minutes.

    The condition is a set of ranges on the raw message timestamp, so it is
    pushed into the Parquet scan and row groups outside those minutes are
    neither read nor parsed.
    """
    log = read_log(spark, data_dir)
    minute = dt.timedelta(minutes=1)
    cond = None
    for start in starts:
        one = ((F.col("timestamp") >= ts_literal(start))
               & (F.col("timestamp") < ts_literal(start + minute)))
        cond = one if cond is None else cond | one
    return log.where(cond)


def literal_reports(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """The reports table restricted to the six arrival minutes that the
    literal reports read.  Its key holds the arrival minute, so restricting
    the messages first gives the same rows as restricting the table."""
    starts = reports.literal_slot_starts(as_of)
    return tables.reports(ingest.page_events(arrival_minutes(spark, data_dir, starts)))
