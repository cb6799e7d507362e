"""The job that erases creators from every stored table on request.

It works on the warehouse folder that ``jobs.ingest_log`` leaves and on stored
reports.  It can be run again at any time, also after a run that was cut off:
the fact table, by which a run tells what to erase, is written last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.operators import erasure
from pagecast.plans import jobs, store
from pagecast.plans.common import AS_OF
from pagecast.schemas import KEYED_TABLES, PAGE_EVENT_COLUMNS, REJECT_SCHEMA
from pagecast.session import ensure_utc, run_dir
from pagecast.sources import sinks
from pagecast.sources.log import read_log

USER_IDS = ("3301876", "902113", "2810044")

_KEY_COLUMNS = "table_name string, key_1 string, key_2 string"


def _dates(rows: DataFrame, column: str) -> list:
    return [row[0] for row in rows.select(column).distinct().collect()]


def _replace(rows: DataFrame, staged: str, path: str, date_col: str, dates: list) -> None:
    """Write rows aside, then in place of the given dates of the table they came from."""
    rows.write.parquet(staged)
    sinks.replace_dates(rows.sparkSession.read.schema(rows.schema).parquet(staged), path, date_col, dates)


def _erase_keyed(name: str, gone: DataFrame, kept: DataFrame, staged: str, path: str) -> None:
    spark = gone.sparkSession
    stored = spark.read.parquet(path)
    if name not in jobs.DATE_OF:
        jobs.write_keyed(erasure.keyed_without(name, stored, gone, kept), staged, name)
        jobs.write_keyed(spark.read.parquet(staged), path, name)
        return
    time_key = jobs.DATE_OF[name]
    date_col = f"{time_key}_date"
    dates = _dates(gone.select(F.to_date(time_key).alias(date_col)), date_col)
    left = erasure.keyed_without(name, stored.where(F.col(date_col).isin(dates)), gone, kept)
    _replace(left.withColumn(date_col, F.to_date(time_key)), staged, path, date_col, dates)


def _erase_events(gone: DataFrame, kept: DataFrame, staged: str, root: str) -> None:
    """Erase from the keyed tables, the first deliveries and then the fact table."""
    spark = gone.sparkSession
    for name in KEYED_TABLES:
        _erase_keyed(name, gone, kept, f"{staged}/{name}", f"{root}/{name}")
    # Another creator's copy of an event may be the first one now, on any date.
    erasure.first_deliveries_of(gone, kept).write.parquet(f"{staged}/anew")
    anew = spark.read.parquet(f"{staged}/anew").select(*PAGE_EVENT_COLUMNS)
    gone_dates = _dates(gone, "event_date")
    dates = sorted({*gone_dates, *_dates(anew, "event_date")})
    first = jobs.read_page_events(spark, f"{root}/first_events").where(F.col("event_date").isin(dates))
    _replace(first.join(gone.select("report_id"), "report_id", "left_anti").unionByName(anew),
             f"{staged}/first_events", f"{root}/first_events", "event_date", dates)
    _replace(kept.where(F.col("event_date").isin(gone_dates)), f"{staged}/page_events",
             f"{root}/page_events", "event_date", gone_dates)


def _erase_rejects(spark: SparkSession, user_ids: Sequence[str], staged: str, path: str) -> None:
    rejects = spark.read.schema(REJECT_SCHEMA).parquet(path)
    theirs = erasure.names_user(F.col("line"), user_ids)
    dates = _dates(rejects.where(theirs), "arrival_date")
    if dates:
        _replace(rejects.where(F.col("arrival_date").isin(dates) & ~theirs), staged, path,
                 "arrival_date", dates)


def erase_from_tables(spark: SparkSession, warehouse: str, user_ids: Sequence[str]) -> DataFrame:
    """Erase creators from all tables of a warehouse, as if they had never sent a
    valid event, and drop quarantined lines that carry their ids.

    Returns the keys that the keyed tables have lost: table_name, key_1, key_2.
    Unknown ids change nothing, and neither does a second run.
    """
    ensure_utc(spark)
    staged, root = run_dir(spark, "erase"), warehouse.rstrip("/")
    events = jobs.read_page_events(spark, f"{root}/page_events")
    theirs = F.col("user_id").isin(list(user_ids))
    events.where(theirs).write.parquet(f"{staged}/gone")
    gone, kept = spark.read.parquet(f"{staged}/gone"), events.where(~theirs)
    lost = spark.createDataFrame([], _KEY_COLUMNS)
    for name, (keys, _) in KEYED_TABLES.items():
        lost = lost.unionByName(erasure.lost_keys(name, gone, kept).select(
            F.lit(name).alias("table_name"),
            *[F.col(key).cast("string").alias(f"key_{i}") for i, key in enumerate(keys, 1)]))
    lost.write.parquet(f"{staged}/lost")
    if not gone.isEmpty():
        _erase_events(gone, kept, staged, root)
    _erase_rejects(spark, user_ids, f"{staged}/rejects", f"{root}/rejects")
    return spark.read.schema(_KEY_COLUMNS).parquet(f"{staged}/lost")


def erase_from_snapshot(spark: SparkSession, snapshot_path: str, user_ids: Sequence[str]) -> None:
    """Take creators out of the stored top-creators report."""
    staged = f"{run_dir(spark, 'erase')}/a3"
    stored = sinks.read_snapshot(spark, snapshot_path, "a3")
    cleaned = stored.select(F.lit("a3").alias("report"), "id",
                            erasure.entry_without(F.col("entry"), user_ids).alias("entry"))
    cleaned.write.parquet(staged)
    rows = spark.read.schema(sinks.SNAPSHOT_SCHEMA).parquet(staged)
    if not rows.isEmpty():
        sinks.write_snapshot(rows, snapshot_path)


def erase_creators(spark: SparkSession, data_dir: str, user_ids: Sequence[str] = USER_IDS) -> DataFrame:
    """Ingest the log, refresh the reports, erase the creators from all of it, and
    return the keys that the keyed tables have lost."""
    warehouse, reports = run_dir(spark, "erasable"), f"{run_dir(spark, 'erasable')}/reports"
    jobs.ingest_log(spark, read_log(spark, data_dir), warehouse)
    store.refresh_reports(spark, warehouse, reports, AS_OF)
    lost = erase_from_tables(spark, warehouse, user_ids)
    erase_from_snapshot(spark, reports, user_ids)
    return lost
