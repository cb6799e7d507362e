"""Lookups, reports and request answering served from the stored tables of
the ingest job.

``jobs.ingest_log`` leaves a warehouse folder holding ``page_events`` and
``first_events`` (partitioned by event date, sorted by event minute), the
keyed tables (range-partitioned and sorted on their keys) and the rejects.
Reading those instead of the raw log skips the JSON parse and the
deduplication, and every filter here reaches the Parquet scan: key lookups
skip files and row groups by their statistics, and time ranges prune
event-date partitions before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.functions.timefmt import anchor, to_datetime, ts_literal
from pagecast.operators import lookups, reports, requests, serving, tables
from pagecast.plans import jobs
from pagecast.plans.common import AS_OF, DOMAIN, PAGE_ID, RANGE_FROM, RANGE_TO, USER_ID
from pagecast.schemas import PAGE_EVENT_SCHEMA
from pagecast.session import ensure_utc


def _path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def first_events_between(spark: SparkSession, warehouse: str, lo: dt.datetime,
                         hi: dt.datetime) -> DataFrame:
    """First deliveries of the event dates that [lo, hi] touches."""
    ensure_utc(spark)
    stored = spark.read.schema(PAGE_EVENT_SCHEMA).parquet(_path(warehouse, "first_events"))
    return stored.where(F.col("event_date").between(F.lit(lo.date()), F.lit(hi.date())))


def keyed(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """One stored keyed table in its public columns."""
    ensure_utc(spark)
    return jobs.read_keyed(spark, _path(warehouse, name), name)


def keyed_between(spark: SparkSession, warehouse: str, name: str, lo: dt.datetime,
                  hi: dt.datetime) -> DataFrame:
    """A date-partitioned keyed table (users, reports) restricted to the
    dates of its time key that [lo, hi] touches, then to [lo, hi] itself."""
    ensure_utc(spark)
    time_key = jobs.DATE_OF[name]
    stored = spark.read.parquet(_path(warehouse, name))
    return tables.latest_per_key(
        stored.where(F.col(f"{time_key}_date").between(F.lit(lo.date()), F.lit(hi.date())))
        .where(F.col(time_key).between(ts_literal(lo), ts_literal(hi))), name)


def all_domains(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every domain with a created page, from the stored domains table."""
    return lookups.all_domains(keyed(spark, warehouse, "domains"))


def pages_by_user(spark: SparkSession, warehouse: str, user_id: str = USER_ID) -> DataFrame:
    """A user's distinct URIs; the key filter reaches the Parquet scan."""
    return lookups.pages_by_user(keyed(spark, warehouse, "user_pages"), user_id)


def domain_page_count(spark: SparkSession, warehouse: str, domain: str = DOMAIN) -> DataFrame:
    """A domain's distinct URIs; the key filter reaches the Parquet scan."""
    return lookups.domain_page_count(keyed(spark, warehouse, "domains"), domain)


def page_by_id(spark: SparkSession, warehouse: str, page_id: str = PAGE_ID) -> DataFrame:
    """Every page with a page id; the key filter reaches the Parquet scan."""
    return lookups.page_by_id(keyed(spark, warehouse, "page_ids"), page_id)


def active_users(spark: SparkSession, warehouse: str, start: str = RANGE_FROM,
                 end: str = RANGE_TO) -> DataFrame:
    """Users active in a range, reading only the event dates it touches."""
    lo, hi = anchor(start, "minute"), to_datetime(end)
    return lookups.active_users(first_events_between(spark, warehouse, lo, hi), start, end)


def active_users_literal(spark: SparkSession, warehouse: str, start: str = RANGE_FROM,
                         end: str = RANGE_TO) -> DataFrame:
    """The per-minute users table over a range, pruned by date."""
    users = keyed_between(spark, warehouse, "users", to_datetime(start), to_datetime(end))
    return lookups.active_users_literal(users, start, end)


def _span_first(spark: SparkSession, warehouse: str, as_of: str) -> DataFrame:
    lo, hi = reports.span_bounds(as_of, "hour")
    return first_events_between(spark, warehouse, lo, hi)


def hourly_domain_pages(spark: SparkSession, warehouse: str, as_of: str = AS_OF) -> DataFrame:
    """Pages per domain per slot, reading only the span's event dates."""
    return reports.hourly_domain_pages(_span_first(spark, warehouse, as_of), as_of)


def hourly_bot_pages(spark: SparkSession, warehouse: str, as_of: str = AS_OF) -> DataFrame:
    """Bot pages per domain per slot, reading only the span's event dates."""
    return reports.hourly_bot_pages(_span_first(spark, warehouse, as_of), as_of)


def bot_pages_total(spark: SparkSession, warehouse: str, as_of: str = AS_OF) -> DataFrame:
    """Bot pages per domain over the span, reading only its event dates."""
    return reports.bot_pages_total(_span_first(spark, warehouse, as_of), as_of)


def top_creators(spark: SparkSession, warehouse: str, as_of: str = AS_OF) -> DataFrame:
    """The span's top creators with titles, reading only its event dates."""
    return reports.top_creators(_span_first(spark, warehouse, as_of), as_of)


def _literal_reports(spark: SparkSession, warehouse: str, as_of: str) -> DataFrame:
    starts = reports.literal_slot_starts(as_of)
    return keyed_between(spark, warehouse, "reports", min(starts), max(starts))


def hourly_domain_pages_literal(spark: SparkSession, warehouse: str,
                                as_of: str = AS_OF) -> DataFrame:
    """Literal per-slot domain counts from the stored reports table."""
    return reports.hourly_domain_pages_literal(_literal_reports(spark, warehouse, as_of), as_of)


def top_creators_literal(spark: SparkSession, warehouse: str, as_of: str = AS_OF) -> DataFrame:
    """Literal top creators from the stored reports table."""
    return reports.top_creators_literal(_literal_reports(spark, warehouse, as_of), as_of)


def refresh_reports(spark: SparkSession, warehouse: str, snapshot_path: str,
                    as_of: str = AS_OF) -> None:
    """The hourly refresh reading only the span's event dates."""
    jobs.refresh_reports(spark, _span_first(spark, warehouse, as_of), as_of, snapshot_path)


def _first_events(spark: SparkSession, warehouse: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(PAGE_EVENT_SCHEMA).parquet(_path(warehouse, "first_events"))


def answer_user_page_requests(spark: SparkSession, warehouse: str,
                              requests_log: DataFrame) -> DataFrame:
    """URIs per logged user-pages request, from the stored user_pages table."""
    return requests.answer_user_page_requests(requests_log, keyed(spark, warehouse, "user_pages"))


def answer_domain_requests(spark: SparkSession, warehouse: str,
                           requests_log: DataFrame) -> DataFrame:
    """Distinct page counts per logged domain request, from stored domains."""
    return requests.answer_domain_requests(requests_log, keyed(spark, warehouse, "domains"))


def answer_page_requests(spark: SparkSession, warehouse: str,
                         requests_log: DataFrame) -> DataFrame:
    """Pages per logged page-by-id request, from the stored page_ids table."""
    return requests.answer_page_requests(requests_log, keyed(spark, warehouse, "page_ids"))


def answer_range_requests(spark: SparkSession, warehouse: str,
                          requests_log: DataFrame) -> DataFrame:
    """Active users per logged time-range request, from stored first deliveries."""
    return requests.answer_range_requests(requests_log, _first_events(spark, warehouse))


def serve_lookup_requests(spark: SparkSession, warehouse: str,
                          requests_log: DataFrame) -> DataFrame:
    """Every logged request's paged response body, from the stored tables."""
    return serving.serve_requests(
        requests_log, keyed(spark, warehouse, "domains"), keyed(spark, warehouse, "user_pages"),
        keyed(spark, warehouse, "page_ids"), _first_events(spark, warehouse))
