"""The five keyed lookup tables and their upsert rule.

Each table is a projection of the valid deliveries.  A write to an existing
key overwrites it, so the latest write wins; the write order is the message
timestamp, then partition and offset.  Set-like tables (domains, user_pages,
page_ids) have no value columns, so for them the upsert is a distinct.

Stored copies of ``users`` and ``reports`` keep the write order of each row
(``ingest_ts``, ``partition``, ``seq``), so that batches can be appended to them
and resolved with the same rule on reading (``latest_per_key``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.functions.events import bot_text
from pagecast.schemas import KEYED_TABLES, WRITE_ORDER


def domains(events: DataFrame) -> DataFrame:
    """Every distinct page URI created in each domain."""
    return events.select("domain", "uri").distinct()


def user_pages(events: DataFrame) -> DataFrame:
    """Every distinct page URI created by each user id ('0' for anonymous)."""
    return events.select("user_id", "uri").distinct()


def page_ids(events: DataFrame) -> DataFrame:
    """Every distinct URI seen with each page id, across all domains."""
    return events.select("page_id", "uri").distinct()


def _latest(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
            keep_order: bool) -> DataFrame:
    carried = list(values) + (list(WRITE_ORDER) if keep_order else [])
    order = F.struct(*[F.col(c) for c in WRITE_ORDER])
    latest = F.max_by(F.struct(*[F.col(c) for c in carried]), order)
    return (rows.groupBy(*keys).agg(latest.alias("_last"))
            .select(*keys, *[F.col("_last")[c].alias(c) for c in carried]))


def users(events: DataFrame, keep_order: bool = False) -> DataFrame:
    """Per event minute and user id, the latest-written name and URI."""
    keys, values = KEYED_TABLES["users"]
    rows = events.select(*keys, *values, *WRITE_ORDER)
    return _latest(rows, keys, values, keep_order)


def reports(events: DataFrame, keep_order: bool = False) -> DataFrame:
    """Per arrival minute and event id, the latest-written copy; the bot flag
    is stored as the text 'True' or 'False'."""
    keys, values = KEYED_TABLES["reports"]
    rows = events.select(
        *keys, *[c for c in values if c != "user_is_bot"],
        bot_text(F.col("user_is_bot")).alias("user_is_bot"), *WRITE_ORDER)
    return _latest(rows, keys, values, keep_order)


BUILDERS = {
    "domains": domains,
    "user_pages": user_pages,
    "page_ids": page_ids,
    "users": users,
    "reports": reports,
}


def build(name: str, events: DataFrame, keep_order: bool = False) -> DataFrame:
    """Build one keyed table from page events."""
    if name in ("users", "reports"):
        return BUILDERS[name](events, keep_order=keep_order)
    return BUILDERS[name](events)


def latest_per_key(rows: DataFrame, name: str, keep_order: bool = False) -> DataFrame:
    """Resolve stored rows of one keyed table (several writes per key, each
    with its write order) to the latest write per key."""
    keys, values = KEYED_TABLES[name]
    if not values:
        return rows.select(*keys).distinct()
    return _latest(rows.select(*keys, *values, *WRITE_ORDER), keys, values, keep_order)
