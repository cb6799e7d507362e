"""Keyed-table queries: each builds one table from the whole log, writes it
as a keyed table under the shared folder, and returns what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagecast.operators import tables
from pagecast.plans import jobs
from pagecast.plans.common import valid_events
from pagecast.session import run_dir


def _build_and_write(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    built = tables.build(name, valid_events(spark, data_dir), keep_order=True)
    path = f"{run_dir(spark, 'table')}/{name}"
    jobs.write_keyed(built, path, name)
    return jobs.read_keyed(spark, path, name)


def table_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (domain, uri) pairs, sorted and range-partitioned by domain."""
    return _build_and_write(spark, data_dir, "domains")


def table_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, uri) pairs, filterable by user id."""
    return _build_and_write(spark, data_dir, "user_pages")


def table_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (page_id, uri) pairs, filterable by page id."""
    return _build_and_write(spark, data_dir, "page_ids")


def table_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest name and URI per (event minute, user id), partitioned by date."""
    return _build_and_write(spark, data_dir, "users")


def table_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest copy per (arrival minute, event id), partitioned by date."""
    return _build_and_write(spark, data_dir, "reports")
