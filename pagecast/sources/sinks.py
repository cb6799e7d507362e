"""Writers for the fact table, keyed tables, report snapshots and exports.

Keyed tables are range-partitioned on their full key before writing, so each
file holds a sorted, disjoint key range.  A reader filtering on the first key
column then skips files and row groups by their min/max statistics.  Range
partitioning on the whole key (not the first column alone) also splits a hot
key such as one large domain across several files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("entry", T.StringType()),
])


def write_keyed_table(df: DataFrame, path: str, keys: Sequence[str],
                      date_of: str | None = None, mode: str = "overwrite") -> None:
    """Write a keyed table sorted by its key, optionally partitioned by the
    date of one timestamp column (written as ``<column>_date``)."""
    out = df
    partition_cols: list[str] = []
    if date_of:
        date_col = f"{date_of}_date"
        out = out.withColumn(date_col, F.to_date(date_of))
        partition_cols = [date_col]
    order = [*partition_cols, *keys]
    out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = out.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def write_fact_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write page events partitioned by event date.

    Rows are range-partitioned on (event_date, created_at, report_id) so that
    a busy date, or even a single burst minute, is spread over several files
    while each file covers a short time span; time-range filters then prune
    both partitions and row groups.
    """
    order = ["event_date", "created_at", "report_id"]
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
       .write.mode(mode).partitionBy("event_date").parquet(path))


def replace_dates(df: DataFrame, path: str, date_col: str, dates: Sequence[dt.date]) -> None:
    """Replace the given dates of a table that is partitioned by ``date_col``.

    ``df`` holds their new rows and must not read from ``path``.  Files of other
    dates stay as they are; a date without rows ends up with an empty file.
    """
    spark = df.sparkSession
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))
    left = {row[0] for row in df.select(date_col).distinct().collect()}
    for date in sorted(set(dates) - left):
        (spark.createDataFrame([], df.drop(date_col).schema)
         .write.mode("overwrite").parquet(f"{path}/{date_col}={date}"))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace stored report snapshots.

    ``df`` has columns (report, id, entry).  Only the partitions of the
    reports present in ``df`` are replaced, so refreshing a1 leaves a2 alone.
    """
    (df.select("report", "id", "entry").repartition(1, "report")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("report").parquet(path))


def read_snapshot(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Stored rows of one report in slot order; empty before the first write."""
    try:
        stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    except AnalysisException as err:
        # A missing folder means no refresh has run yet.
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], T.StructType(SNAPSHOT_SCHEMA.fields[1:]))
    return (stored.where(F.col("report") == F.lit(report))
            .select("id", "entry").orderBy("id"))


def write_json_export(df: DataFrame, path: str) -> None:
    """Export a query result as JSON lines, one object per row."""
    df.write.mode("overwrite").json(path)
