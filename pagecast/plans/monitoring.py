"""Monitoring queries over the message log and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagecast.operators import monitoring
from pagecast.plans.common import first_events
from pagecast.sources.log import read_requests


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay quantiles per event hour and domain."""
    cols = ("report_id", "created_at", "event_ts", "ingest_ts", "domain")
    return monitoring.arrival_delay_profile(first_events(spark, data_dir, cols))


def request_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests per hour and route."""
    return monitoring.request_route_counts(read_requests(spark, data_dir))
