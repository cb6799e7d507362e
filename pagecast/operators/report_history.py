"""The three hourly reports as each refresh of a range of hours would store them.

A refresh at the whole hour H sees the messages that arrived before H.  An event
of hour c, first delivered in hour a, is thus in the reports of c + 2 h to c + 7 h
that are later than a.  Events are counted per (event hour, arrival hour, key)
first, and these counts are fanned out to at most six refreshes, so a range of
hours costs one pass over its events, and a hot domain or creator reaches the
shuffle as one row per hour and task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.functions.timefmt import format_bound, truncate_hour, ts_literal
from pagecast.operators.reports import HOUR, TOP_K, rank_top

_USER = ["user_id", "user_text"]

#: What the reports read of an event.
REPORT_COLUMNS = ["report_id", "created_at", "ingest_ts", "domain", "user_is_bot", *_USER, "page_title"]


def _hours_later(ts: Column, hours: Column | int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours) if isinstance(hours, int) else hours, ts)


def _refreshes(event_hour: Column, arrival_hour: Column, first: dt.datetime,
               last: dt.datetime) -> Column:
    """The refreshes from ``first`` to ``last`` that report events of these two hours."""
    all_six = F.transform(F.sequence(F.lit(2), F.lit(7)), lambda h: _hours_later(event_hour, h))
    return F.filter(all_six, lambda t: (t > arrival_hour) & t.between(ts_literal(first),
                                                                      ts_literal(last)))


def _bounds(start: Column, hours: int) -> list[Column]:
    return [format_bound(start).alias("time_start"),
            format_bound(_hours_later(start, hours)).alias("time_end")]


def _slot_entries(cells: DataFrame, slots: DataFrame, measure: str, as_map: bool) -> DataFrame:
    """One entry per refresh and slot; slots without events have empty statistics."""
    item = F.struct("domain", F.col(measure).alias("n"))
    found = (cells.where(F.col(measure) > 0).groupBy("as_of", "hour")
             .agg(F.sort_array(F.collect_list(item)).alias("items")))

    def written(x: Column) -> Column:
        return (F.create_map(x["domain"], x["n"]) if as_map
                else F.struct(x["domain"].alias("domain"), x["n"].alias(measure)))

    # Without events the left join gives no items, and the entry an empty array.
    statistics = F.transform(F.coalesce("items", F.array().cast(found.schema["items"].dataType)),
                             written)
    return (slots.join(found, ["as_of", "hour"], "left")
            .select("as_of", "id", F.to_json(F.struct(
                *_bounds(F.col("hour"), 1), statistics.alias("statistics"))).alias("entry")))


def _top_entries(rows: DataFrame, refreshes: DataFrame, first: dt.datetime, last: dt.datetime,
                 k: int) -> DataFrame:
    """One entry per refresh with its k most active creators and their titles."""
    def fanned(counted: DataFrame) -> DataFrame:
        return counted.withColumn("as_of", F.explode(
            _refreshes(F.col("hour"), F.col("arrival"), first, last)))

    counts = (fanned(rows.groupBy("hour", "arrival", *_USER).agg(F.count(F.lit(1)).alias("n")))
              .groupBy("as_of", *_USER).agg(F.sum("n").alias("pages_created")))
    top = rank_top(counts, k, partition_by=["as_of"])
    # Only events of creators that are in some ranking are fanned out with their titles.
    titled = fanned(rows.join(top.select(*_USER).distinct(), _USER, "left_semi"))
    ranked = (titled.join(top, ["as_of", *_USER])
              .groupBy("as_of", "rank", *_USER, "pages_created")
              .agg(F.sort_array(F.collect_list("page_title")).alias("page_titles"))
              .groupBy("as_of").agg(F.sort_array(F.collect_list(
                  F.struct("rank", *_USER, "pages_created", "page_titles"))).alias("ranked")))
    statistics = F.transform(
        F.coalesce("ranked", F.array().cast(ranked.schema["ranked"].dataType)),
        lambda x: F.struct(*[x[c].alias(c) for c in (*_USER, "pages_created", "page_titles")]))
    return refreshes.join(ranked, "as_of", "left").select(
        "as_of", F.lit(0).alias("id"), F.to_json(F.struct(
            *_bounds(_hours_later(F.col("as_of"), -7), 6),
            statistics.alias("statistics"))).alias("entry"))


def report_history(spark: SparkSession, first_deliveries: DataFrame, first: dt.datetime,
                   last: dt.datetime, k: int = TOP_K) -> DataFrame:
    """Rows (as_of, report, id, entry) of the refreshes at all whole hours from
    ``first`` to ``last``, as :func:`reports.report_snapshots` gives for one.

    ``first_deliveries`` needs the events of the seven hours before ``first`` on;
    those that arrived later than a refresh don't count in it.
    """
    n_hours = int((last - first) / HOUR) + 1
    refreshes = spark.range(n_hours).select(
        _hours_later(ts_literal(first), F.col("id").cast("int")).alias("as_of"))
    slots = refreshes.select("as_of", F.explode(F.sequence(F.lit(1), F.lit(6))).alias("id")).select(
        "as_of", "id", _hours_later(F.col("as_of"), -1 - F.col("id")).alias("hour"))
    rows = first_deliveries.where(
        F.col("created_at").between(ts_literal(first - 7 * HOUR), ts_literal(last))).select(
        truncate_hour(F.col("created_at")).alias("hour"),
        truncate_hour(F.col("ingest_ts")).alias("arrival"),
        "domain", "user_is_bot", *_USER, "page_title")
    cells = (rows.groupBy("hour", "arrival", "domain")
             .agg(F.count(F.lit(1)).alias("pages"), F.count_if("user_is_bot").alias("created_by_bots"))
             .withColumn("as_of", F.explode(
                 _refreshes(F.col("hour"), F.col("arrival"), first, last)))
             .groupBy("as_of", "hour", "domain")
             .agg(F.sum("pages").alias("pages"), F.sum("created_by_bots").alias("created_by_bots")))
    reports = {"a1": _slot_entries(cells, slots, "pages", as_map=True),
               "a2": _slot_entries(cells, slots, "created_by_bots", as_map=False),
               "a3": _top_entries(rows, refreshes, first, last, k)}
    named = [entries.select("as_of", F.lit(name).alias("report"), "id", "entry")
             for name, entries in reports.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])
