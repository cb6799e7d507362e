"""Hourly report queries over a data folder, with the standard ``as_of``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagecast.operators import dedup, reports
from pagecast.plans import jobs
from pagecast.plans.common import AS_OF, literal_reports, valid_events
from pagecast.schemas import PAGE_EVENT_COLUMNS
from pagecast.session import run_dir
from pagecast.sources import sinks

_SLOT_COLUMNS = ("report_id", "created_at", "domain", "user_is_bot")
_TOP_COLUMNS = ("report_id", "created_at", "user_id", "user_text", "page_title")


def _span_events(spark: SparkSession, data_dir: str, as_of: str,
                 columns: Sequence[str]) -> DataFrame:
    """First deliveries in the report span.  All deliveries of an event carry
    the same event time, so the span is cut out before they are compared."""
    events = reports.in_span(valid_events(spark, data_dir), as_of)
    return dedup.first_deliveries(events, columns)


def hourly_domain_pages(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Pages per domain in each of the six whole hours before ``as_of``."""
    return reports.hourly_domain_pages(
        _span_events(spark, data_dir, as_of, _SLOT_COLUMNS), as_of)


def hourly_bot_pages(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Bot-created pages per domain in each of the six whole hours."""
    return reports.hourly_bot_pages(_span_events(spark, data_dir, as_of, _SLOT_COLUMNS), as_of)


def bot_pages_total(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Bot-created pages per domain over the whole six-hour span."""
    return reports.bot_pages_total(_span_events(spark, data_dir, as_of, _SLOT_COLUMNS), as_of)


def top_creators(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 20 most active creators of the span, with their titles."""
    return reports.top_creators(_span_events(spark, data_dir, as_of, _TOP_COLUMNS), as_of)


def hourly_domain_pages_literal(spark: SparkSession, data_dir: str,
                                as_of: str = AS_OF) -> DataFrame:
    """Per-slot domain counts the way the stored reports table is read:
    one arrival minute per hour."""
    return reports.hourly_domain_pages_literal(literal_reports(spark, data_dir, as_of), as_of)


def hourly_bot_pages_literal(spark: SparkSession, data_dir: str,
                             as_of: str = AS_OF) -> DataFrame:
    """Per-slot bot counts over one arrival minute per hour."""
    return reports.hourly_bot_pages_literal(literal_reports(spark, data_dir, as_of), as_of)


def top_creators_literal(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Top creators over six arrival minutes, titles joined on user id only."""
    return reports.top_creators_literal(literal_reports(spark, data_dir, as_of), as_of)


def refresh_reports(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Run the hourly refresh into a fresh snapshot folder and return the
    stored snapshot rows (report, id, entry)."""
    path = f"{run_dir(spark, 'refresh')}/snapshots"
    events = _span_events(spark, data_dir, as_of, PAGE_EVENT_COLUMNS)
    jobs.refresh_reports(spark, events, as_of, path)
    return (spark.read.schema(sinks.SNAPSHOT_SCHEMA).parquet(path)
            .select("report", "id", "entry"))
