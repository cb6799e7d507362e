"""Erasing creators from tables that were built from their events.

A key that only erased events wrote goes; a key that others wrote too gets the
value it would have had without the erased ones.  ``gone`` are the erased events
and ``kept`` all others, both as page events.  As ``gone`` is small, the joins
with ``kept`` need no shuffle of all events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.operators import dedup, tables
from pagecast.schemas import KEYED_TABLES, PAGE_EVENT_COLUMNS, WRITE_ORDER

_USER_ID = r'"user_id"\s*:\s*"?([^",}\s]*)'

_ENTRY = """time_start string, time_end string, statistics array<struct<
    user_id: string, user_text: string, pages_created: bigint, page_titles: array<string>>>"""


def lost_keys(name: str, gone: DataFrame, kept: DataFrame) -> DataFrame:
    """Keys of one keyed table that only erased events wrote."""
    keys, _ = KEYED_TABLES[name]
    touched = gone.select(*keys).distinct()
    still = kept.join(touched, keys, "left_semi").select(*keys).distinct()
    return touched.join(still, keys, "left_anti")


def keyed_without(name: str, stored: DataFrame, gone: DataFrame, kept: DataFrame) -> DataFrame:
    """The stored rows of one keyed table, with every key of ``gone`` written anew."""
    keys, values = KEYED_TABLES[name]
    columns = [*keys, *values, *(WRITE_ORDER if values else [])]
    touched = gone.select(*keys).distinct()
    anew = tables.build(name, kept.join(touched, keys, "left_semi"), keep_order=True)
    return stored.join(touched, keys, "left_anti").select(*columns).unionByName(anew.select(*columns))


def first_deliveries_of(gone: DataFrame, kept: DataFrame) -> DataFrame:
    """First deliveries left of the event ids that ``gone`` holds."""
    ids = gone.select("report_id").distinct()
    return dedup.first_deliveries(kept.join(ids, "report_id", "left_semi")).select(*PAGE_EVENT_COLUMNS)


def names_user(line: Column, user_ids: Sequence[str]) -> Column:
    """Whether a quarantined line carries one of the user ids.

    The line is searched as text, since it may be cut off or no JSON at all.  A
    null line, or one without a user id, carries none.
    """
    found = F.regexp_extract_all(line, F.lit(_USER_ID), F.lit(1))
    return F.coalesce(F.exists(found, lambda user: user.isin(list(user_ids))), F.lit(False))


def entry_without(entry: Column, user_ids: Sequence[str]) -> Column:
    """A stored top-creators entry without the given users.

    Others move up; the places left at the end stay free until the next refresh.
    """
    parsed = F.from_json(entry, _ENTRY)
    return F.to_json(F.struct(
        parsed["time_start"].alias("time_start"), parsed["time_end"].alias("time_end"),
        F.filter(parsed["statistics"], lambda s: ~s["user_id"].isin(list(user_ids)))
        .alias("statistics")))
