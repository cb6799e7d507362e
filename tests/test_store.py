"""Lookups and reports served from the stored tables equal those computed
from the raw log, and their filters reach the Parquet scan."""

from __future__ import annotations

import uuid

import pytest

from pagecast.plans import jobs, lookups, reports, store
from pagecast.session import shared_dir
from pagecast.sources.log import read_log

from .compare import spark_rows

PAIRS = [
    (store.all_domains, lookups.all_domains),
    (store.pages_by_user, lookups.pages_by_user),
    (store.domain_page_count, lookups.domain_page_count),
    (store.page_by_id, lookups.page_by_id),
    (store.active_users, lookups.active_users),
    (store.active_users_literal, lookups.active_users_literal),
    (store.hourly_domain_pages, reports.hourly_domain_pages),
    (store.hourly_bot_pages, reports.hourly_bot_pages),
    (store.bot_pages_total, reports.bot_pages_total),
    (store.top_creators, reports.top_creators),
    (store.hourly_domain_pages_literal, reports.hourly_domain_pages_literal),
    (store.top_creators_literal, reports.top_creators_literal),
]


@pytest.fixture(scope="module")
def warehouse(spark, data_root):
    out = f"{shared_dir(spark)}/warehouse-{uuid.uuid4().hex}"
    jobs.ingest_log(spark, read_log(spark, f"{data_root}/sf0.01"), out)
    return out


@pytest.mark.parametrize("stored, raw", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_store_matches_raw(spark, data_root, warehouse, stored, raw):
    assert spark_rows(stored(spark, warehouse)) == spark_rows(raw(spark, f"{data_root}/sf0.01"))


def test_time_ranges_prune_partitions(spark, warehouse):
    plan = store.hourly_domain_pages(spark, warehouse)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    plan = store.pages_by_user(spark, warehouse)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,5550001)]" in plan
