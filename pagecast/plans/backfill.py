"""Backfill queries: reports for every hour of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagecast.operators import backfill
from pagecast.plans.common import first_events

_CELL = ("report_id", "created_at", "domain", "user_is_bot")
_USER = ("report_id", "created_at", "event_ts", "user_id", "user_text")


def hourly_domain_pages_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (event hour, domain) for every hour."""
    return backfill.hourly_domain_pages_all_hours(first_events(spark, data_dir, _CELL))


def hourly_bot_pages_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot-created events per (event hour, domain) for every hour."""
    return backfill.hourly_bot_pages_all_hours(first_events(spark, data_dir, _CELL))


def top_creators_every_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-hour top-20 ranking of every possible hourly refresh."""
    return backfill.top_creators_every_hour(first_events(spark, data_dir, _USER))


def missed_by_first_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and domain, events that arrived after the first report."""
    cols = ("report_id", "created_at", "domain", "ingest_ts")
    return backfill.missed_by_first_report(first_events(spark, data_dir, cols))


def six_hour_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per creator in every hourly-advancing six-hour window."""
    return backfill.six_hour_user_counts(first_events(spark, data_dir, _USER))
