"""The hourly reports, in documented and literal form.

With anchor ``A``, slot ``h`` (1..6) covers ``[A-(h+1)h, A-h h)``, so slot 1
is the newest whole hour before the current one, and the whole span is
``[A-7h, A-1h)``.

* Documented mode counts first deliveries by event minute (``created_at``)
  over whole hours; ``A`` is ``as_of`` truncated to the hour.
* Literal mode reads the reports table and keeps only rows whose arrival
  minute (``report_time``) equals a slot start; ``A`` is ``as_of`` truncated
  to the minute.

The six slots are one range (or ``isin``) filter and one ``groupBy``, not six
separate scans.  Top creators are ranked with ``row_number() <= 20``, which
Spark plans as a per-partition group limit before the shuffle.  In literal
mode titles are joined back on the user id with a broadcast of at most 20
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagecast.functions.timefmt import (
    anchor,
    format_bound,
    text_bound,
    truncate_hour,
    ts_literal,
)

HOUR = dt.timedelta(hours=1)
SLOTS = range(1, 7)
TOP_K = 20


def _plus_hour(ts: Column) -> Column:
    return ts + F.expr("INTERVAL 1 HOUR")


def _slot_of(hour_start: Column, a: dt.datetime) -> Column:
    """Slot number of an hour that starts at ``hour_start``."""
    delta = F.unix_seconds(ts_literal(a)) - F.unix_seconds(hour_start)
    return (delta / 3600 - 1).cast("int")


def _with_slot_bounds(cells: DataFrame, a: dt.datetime) -> DataFrame:
    return (cells.withColumn("slot", _slot_of(F.col("_hour"), a))
            .withColumn("time_start", format_bound(F.col("_hour")))
            .withColumn("time_end", format_bound(_plus_hour(F.col("_hour")))))


def span_bounds(as_of: str | dt.datetime, unit: str = "hour") -> tuple[dt.datetime, dt.datetime]:
    """The report span ``[A-7h, A-1h)``."""
    a = anchor(as_of, unit)
    return a - 7 * HOUR, a - HOUR


def in_span(first: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """First deliveries whose event minute lies in the documented span."""
    lo, hi = span_bounds(as_of, "hour")
    return first.where((F.col("created_at") >= ts_literal(lo))
                       & (F.col("created_at") < ts_literal(hi)))


def hourly_domain_pages(first: DataFrame, as_of: str | dt.datetime,
                        bots_only: bool = False) -> DataFrame:
    """Events per (slot, domain) by event time over the last six whole hours."""
    a = anchor(as_of, "hour")
    rows = in_span(first, as_of)
    if bots_only:
        rows = rows.where(F.col("user_is_bot"))
    measure = "created_by_bots" if bots_only else "pages"
    cells = (rows.groupBy(truncate_hour(F.col("created_at")).alias("_hour"), "domain")
             .agg(F.count(F.lit(1)).alias(measure)))
    return _with_slot_bounds(cells, a).select("slot", "time_start", "time_end", "domain", measure)


def hourly_bot_pages(first: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Bot-created events per (slot, domain); domains without any are omitted."""
    return hourly_domain_pages(first, as_of, bots_only=True)


def literal_slot_starts(as_of: str | dt.datetime) -> list[dt.datetime]:
    """The six arrival minutes literal reports read: A-2h .. A-7h."""
    a = anchor(as_of, "minute")
    return [a - (h + 1) * HOUR for h in SLOTS]


def _literal_rows(reports: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    starts = [ts_literal(s) for s in literal_slot_starts(as_of)]
    return reports.where(F.col("report_time").isin(*starts))


def hourly_domain_pages_literal(reports: DataFrame, as_of: str | dt.datetime,
                                bots_only: bool = False) -> DataFrame:
    """Reports rows per (slot, domain), one arrival minute per slot."""
    a = anchor(as_of, "minute")
    rows = _literal_rows(reports, as_of)
    if bots_only:
        rows = rows.where(F.col("user_is_bot") == F.lit("True"))
    measure = "created_by_bots" if bots_only else "pages"
    cells = (rows.groupBy(F.col("report_time").alias("_hour"), "domain")
             .agg(F.count(F.lit(1)).alias(measure)))
    return _with_slot_bounds(cells, a).select("slot", "time_start", "time_end", "domain", measure)


def hourly_bot_pages_literal(reports: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Bot-created reports rows per (slot, domain), one arrival minute per slot."""
    return hourly_domain_pages_literal(reports, as_of, bots_only=True)


def bot_pages_total(first: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Bot-created events per domain over the whole six-hour span."""
    lo, hi = span_bounds(as_of, "hour")
    return (in_span(first, as_of).where(F.col("user_is_bot"))
            .groupBy("domain").agg(F.count(F.lit(1)).alias("created_by_bots"))
            .select(F.lit(text_bound(lo)).alias("time_start"),
                    F.lit(text_bound(hi)).alias("time_end"),
                    "domain", "created_by_bots"))


def rank_top(counts: DataFrame, k: int = TOP_K, partition_by: list[str] | None = None,
             count_col: str = "pages_created") -> DataFrame:
    """Keep ranks 1..k by count descending, then user_id and user_text."""
    order = [F.col(count_col).desc(), F.col("user_id"), F.col("user_text")]
    window = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return (counts.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= k))


def _titles(rows: DataFrame, top: DataFrame, join_keys: list[str]) -> DataFrame:
    # The top list has at most k rows, so broadcasting it is bounded.
    keyed = rows.select(*join_keys, "page_title")
    joined = keyed.join(F.broadcast(top), join_keys)
    return (joined.groupBy("rank", "user_id", "user_text", "pages_created")
            .agg(F.sort_array(F.collect_list("page_title")).alias("page_titles"))
            .select("rank", "user_id", "user_text", "pages_created", "page_titles"))


def top_creators(first: DataFrame, as_of: str | dt.datetime, k: int = TOP_K) -> DataFrame:
    """The k users with most events in the span, with their sorted titles.

    Users are ranked by their counts alone; titles are gathered for the k
    ranked users only.
    """
    rows = in_span(first, as_of)
    counts = rows.groupBy("user_id", "user_text").agg(F.count(F.lit(1)).alias("pages_created"))
    top = rank_top(counts, k).withColumn("rank", F.col("rank").cast("int"))
    return _titles(rows, top, ["user_id", "user_text"])


def top_creators_literal(reports: DataFrame, as_of: str | dt.datetime,
                         k: int = TOP_K) -> DataFrame:
    """Top creators over six arrival minutes; titles are joined back on the
    user id alone, so every anonymous creator gets all anonymous titles."""
    rows = _literal_rows(reports, as_of)
    counts = (rows.groupBy("user_id", "user_text")
              .agg(F.count(F.lit(1)).alias("pages_created")))
    top = rank_top(counts, k).select(F.col("rank").cast("int"), "user_id", "user_text",
                                      "pages_created")
    return _titles(rows, top, ["user_id"])


def _slots_frame(spark: SparkSession, a: dt.datetime) -> DataFrame:
    """The six report slots with their bounds (ids 1..6)."""
    slot = F.col("id").cast("int")
    start = F.timestamp_add("HOUR", -(slot + 1), ts_literal(a))
    return spark.range(1, 7).select(
        slot.alias("id"), format_bound(start).alias("time_start"),
        format_bound(F.timestamp_add("HOUR", F.lit(1), start)).alias("time_end"))


def _entry(statistics: Column) -> Column:
    return F.to_json(F.struct(F.col("time_start"), F.col("time_end"),
                              statistics.alias("statistics")))


def slot_snapshot(spark: SparkSession, cells: DataFrame, a: dt.datetime, measure: str,
                  as_map: bool) -> DataFrame:
    """Fold (slot, domain, count) cells into six (id, entry) rows.

    Empty slots keep an entry with an empty statistics array.  Items are
    sorted by domain; a1 items are one-key objects {domain: pages}, a2 items
    are {domain, created_by_bots}.
    """
    item = F.struct(F.col("domain"), F.col(measure))
    per_slot = (cells.groupBy(F.col("slot").alias("id"))
                .agg(F.sort_array(F.collect_list(item)).alias("_items")))
    slots = _slots_frame(spark, a)
    joined = slots.join(per_slot, "id", "left")
    items = F.coalesce(F.col("_items"), F.array().cast(per_slot.schema["_items"].dataType))
    if as_map:
        stats = F.transform(items, lambda x: F.create_map(x["domain"], x[measure]))
    else:
        stats = items
    return joined.select("id", _entry(stats).alias("entry"))


def top_snapshot(top: DataFrame, as_of: str | dt.datetime, unit: str = "hour") -> DataFrame:
    """Fold the ranked top creators into the single a3 row (id 0)."""
    lo, hi = span_bounds(as_of, unit)
    item = F.struct("rank", "user_id", "user_text", "pages_created", "page_titles")
    folded = top.agg(F.sort_array(F.collect_list(item)).alias("_ranked")).select(
        F.lit(0).alias("id"), F.lit(text_bound(lo)).alias("time_start"),
        F.lit(text_bound(hi)).alias("time_end"), F.col("_ranked"))
    stats = F.transform(F.col("_ranked"), lambda x: F.struct(
        x["user_id"].alias("user_id"), x["user_text"].alias("user_text"),
        x["pages_created"].alias("pages_created"), x["page_titles"].alias("page_titles")))
    return folded.select("id", _entry(stats).alias("entry"))


def report_snapshots(spark: SparkSession, span_first: DataFrame,
                     as_of: str | dt.datetime) -> DataFrame:
    """All three stored reports (documented mode) as (report, id, entry) rows.

    ``span_first`` is the first deliveries already restricted to the span; the
    caller reads and persists it once for all three reports.
    """
    a = anchor(as_of, "hour")
    a1 = slot_snapshot(spark, hourly_domain_pages(span_first, as_of), a, "pages", True)
    a2 = slot_snapshot(spark, hourly_bot_pages(span_first, as_of), a, "created_by_bots", False)
    a3 = top_snapshot(top_creators(span_first, as_of), as_of)
    return (a1.select(F.lit("a1").alias("report"), "id", "entry")
            .unionByName(a2.select(F.lit("a2").alias("report"), "id", "entry"))
            .unionByName(a3.select(F.lit("a3").alias("report"), "id", "entry")))
