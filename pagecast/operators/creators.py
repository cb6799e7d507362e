"""Per-creator analysis: the busiest hour of each creator, wherever it begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 3600

_CREATOR = ["user_id", "user_text"]


def peak_creation_hours(first: DataFrame) -> DataFrame:
    """Each creator's 60 minutes with the most created pages.

    Every event begins a span of 60 minutes; the earliest of the fullest ones
    counts.  Two steps keep a creator with a large share of all events out of a
    single task:

    1. Events are counted per creator and second, and each second is put into
       its own hour and, as what a span from the hour before can reach, into that
       hour too.  Windows then run within (creator, hour), so they are split by
       time and hold at most two hours.
    2. Each (creator, hour) keeps its best span only, and the creator's best of
       these is an aggregation that combines before the shuffle.

    The domains of the one span per creator are counted at last.
    """
    second = F.unix_seconds("event_ts")
    counts = (first.groupBy(*_CREATOR, second.alias("t"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("user_is_bot").alias("bot")))
    hour = F.floor(F.col("t") / SPAN_SECONDS)
    placed = counts.withColumn("hour", F.explode(F.array(hour, hour - 1)))
    reach = (Window.partitionBy(*_CREATOR, "hour").orderBy("t")
             .rangeBetween(Window.currentRow, SPAN_SECONDS - 1))
    spans = placed.withColumn("pages", F.sum("n").over(reach)).where(hour == F.col("hour"))
    best = (spans.groupBy(*_CREATOR)
            .agg(F.max(F.struct("pages", (-F.col("t")).alias("before"))).alias("best"),
                 F.max("bot").alias("flagged_bot"))
            .select(*_CREATOR, F.col("best.pages").alias("pages"),
                    (-F.col("best.before")).alias("start"), "flagged_bot"))
    within = second.between(F.col("start"), F.col("start") + SPAN_SECONDS - 1)
    return (first.select(*_CREATOR, "event_ts", "domain").join(best, _CREATOR).where(within)
            .groupBy(*_CREATOR, "pages", "start", "flagged_bot")
            .agg(F.count_distinct("domain").alias("domains"))
            .select(*_CREATOR, "pages", F.timestamp_seconds("start").alias("peak_start"),
                    "domains", "flagged_bot"))
