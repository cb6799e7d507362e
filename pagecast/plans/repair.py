"""Jobs that bring lost or quarantined events into the stored tables.

They work on the warehouse folder that ``jobs.ingest_log`` leaves.  Each can be
run again at any time, also after a run that was cut off: the fact table, by
which later runs tell what is known, is written after the tables built from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.operators import dedup, recovery
from pagecast.plans import jobs
from pagecast.schemas import PAGE_EVENT_COLUMNS, REJECT_SCHEMA
from pagecast.session import run_dir
from pagecast.sources import sinks
from pagecast.sources.log import read_log, read_numbered_feed_lines

_POSITION = ["partition", "seq"]


def add_events(spark: SparkSession, events: DataFrame, warehouse: str) -> None:
    """Add deliveries that the fact table lacks to it and to all tables built from it.

    The keyed tables get appended rows.  Of the first deliveries, only the
    event dates of the new rows are rewritten.
    """
    staged, root = run_dir(spark, "add-events"), warehouse.rstrip("/")
    known = jobs.read_page_events(spark, f"{root}/page_events")
    events.join(known.select(*_POSITION), _POSITION, "left_anti").write.parquet(f"{staged}/new")
    new = spark.read.parquet(f"{staged}/new").select(*PAGE_EVENT_COLUMNS)
    dates = [row[0] for row in new.select("event_date").distinct().collect()]
    if not dates:
        return
    jobs.merge_events_into_tables(new, root)
    same_dates = known.where(F.col("event_date").isin(dates)).unionByName(new)
    sinks.write_fact_table(dedup.first_deliveries(same_dates), f"{staged}/first_events")
    sinks.replace_dates(jobs.read_page_events(spark, f"{staged}/first_events"),
                        f"{root}/first_events", "event_date", dates)
    sinks.write_fact_table(new, f"{root}/page_events", mode="append")


def add_missed_events(spark: SparkSession, lines: DataFrame, warehouse: str) -> None:
    """Add the events of a second reader's feed lines that never reached the log."""
    known = jobs.read_page_events(spark, f"{warehouse.rstrip('/')}/page_events")
    add_events(spark, recovery.missed_events(lines, known), warehouse)


def add_reingested_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Move rejects with a readable but oddly written event time into the tables,
    and return them as page events."""
    path = f"{warehouse.rstrip('/')}/rejects"
    rejects = spark.read.schema(REJECT_SCHEMA).parquet(path)
    staged = run_dir(spark, "reingest")
    recovery.reingested_rejects(rejects).write.parquet(f"{staged}/events")
    events = spark.read.parquet(f"{staged}/events")
    add_events(spark, events, warehouse)
    moved = events.select("partition", F.col("seq").alias("offset"),
                          F.to_date("ingest_ts").alias("arrival_date"))
    dates = [row[0] for row in moved.select("arrival_date").distinct().collect()]
    (rejects.where(F.col("arrival_date").isin(dates))
     .join(moved, ["partition", "offset", "arrival_date"], "left_anti").write.parquet(f"{staged}/left"))
    if dates:
        sinks.replace_dates(spark.read.schema(rejects.schema).parquet(f"{staged}/left"), path,
                            "arrival_date", dates)
    return events


def _ingested(spark: SparkSession, data_dir: str, job: str) -> str:
    warehouse = run_dir(spark, job)
    jobs.ingest_log(spark, read_log(spark, data_dir), warehouse)
    return warehouse


def recover_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, add what only the second reader saw, and return those events."""
    warehouse = _ingested(spark, data_dir, "recover")
    add_missed_events(spark, read_numbered_feed_lines(spark, data_dir), warehouse)
    stored = jobs.read_page_events(spark, f"{warehouse}/page_events")
    return (stored.where(F.col("partition") == recovery.NOT_IN_LOG)
            .withColumnRenamed("seq", "line_id").drop("partition")
            .select(*[c for c in PAGE_EVENT_COLUMNS if c not in _POSITION], "line_id"))


def reingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, move the readable rejects into the tables, and return them."""
    warehouse = _ingested(spark, data_dir, "reingest")
    return add_reingested_rejects(spark, warehouse)
