"""Message-log queries: decoding, validation, quarantine and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagecast.operators import dedup, ingest
from pagecast.plans import jobs
from pagecast.plans.common import valid_events
from pagecast.session import ensure_utc, run_dir
from pagecast.sources.log import read_log


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's feed line with its partition, offset and arrival time."""
    ensure_utc(spark)
    return ingest.decode_messages(read_log(spark, data_dir))


def ingest_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder under the shared folder and
    return the page_events table it wrote."""
    ensure_utc(spark)
    paths = jobs.ingest_log(spark, read_log(spark, data_dir), run_dir(spark, "ingest"))
    return jobs.read_page_events(spark, paths["page_events"])


def page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid delivery as a flat page event, computed without writing."""
    return valid_events(spark, data_dir)


def reject_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that is not a valid event: position and decoded line."""
    ensure_utc(spark)
    return ingest.rejects(read_log(spark, data_dir))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per arrival hour and failure reason."""
    ensure_utc(spark)
    return ingest.reject_counts(read_log(spark, data_dir))


def dedup_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id: its first delivery."""
    return dedup.first_deliveries(valid_events(spark, data_dir))


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once, with counts and arrival span."""
    return dedup.redelivered_events(valid_events(spark, data_dir))
