"""On-demand lookups with their standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagecast.operators import dedup, lookups
from pagecast.plans.common import (
    DOMAIN,
    PAGE_ID,
    RANGE_FROM,
    RANGE_TO,
    USER_ID,
    keyed_table,
    valid_events,
)


def all_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every domain with at least one created page."""
    return lookups.all_domains(keyed_table(spark, data_dir, "domains"))


def pages_by_user(spark: SparkSession, data_dir: str, user_id: str = USER_ID) -> DataFrame:
    """Distinct URIs created by one user id."""
    return lookups.pages_by_user(keyed_table(spark, data_dir, "user_pages"), user_id)


def domain_page_count(spark: SparkSession, data_dir: str, domain: str = DOMAIN) -> DataFrame:
    """Distinct URIs (articles) created in one domain."""
    return lookups.domain_page_count(keyed_table(spark, data_dir, "domains"), domain)


def page_by_id(spark: SparkSession, data_dir: str, page_id: str = PAGE_ID) -> DataFrame:
    """Every page with a given page id, across domains."""
    return lookups.page_by_id(keyed_table(spark, data_dir, "page_ids"), page_id)


def domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URIs per domain for every domain."""
    return lookups.domain_page_counts(keyed_table(spark, data_dir, "domains"))


def user_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URIs per user id for every user."""
    return lookups.user_page_counts(keyed_table(spark, data_dir, "user_pages"))


def active_users(spark: SparkSession, data_dir: str, start: str = RANGE_FROM,
                 end: str = RANGE_TO) -> DataFrame:
    """Users active in a time range with their event counts."""
    # Deliveries of one event share its time, so the range is cut out first.
    first = dedup.first_deliveries(lookups.in_range(valid_events(spark, data_dir), start, end),
                                   ("report_id", "created_at", "user_id", "user_text"))
    return lookups.active_users(first, start, end)


def active_users_literal(spark: SparkSession, data_dir: str, start: str = RANGE_FROM,
                         end: str = RANGE_TO) -> DataFrame:
    """Users active in a time range as the per-minute users table answers."""
    return lookups.active_users_literal(keyed_table(spark, data_dir, "users"), start, end)
