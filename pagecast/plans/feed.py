"""Live-feed queries: capture into the message log and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.operators import feed, recovery
from pagecast.plans import jobs
from pagecast.session import ensure_utc, run_dir
from pagecast.sources.log import read_feed_lines, read_numbered_feed_lines

TOPIC = "page-creates"


def capture_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's data lines to a message-log folder and return the
    published messages as (line_id, captured_at, value)."""
    ensure_utc(spark)
    path = f"{run_dir(spark, 'capture')}/log"
    jobs.publish_feed(read_feed_lines(spark, data_dir), path, TOPIC)
    return spark.read.parquet(path).select(
        "line_id", F.col("timestamp").alias("captured_at"), "value")


def feed_connection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed connection: duration, lines, data lines and invalid ones."""
    ensure_utc(spark)
    return feed.feed_connection_stats(read_feed_lines(spark, data_dir))


def feed_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids the feed sent more than once."""
    ensure_utc(spark)
    return feed.feed_repeated_events(read_feed_lines(spark, data_dir))


def feed_reconnect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that the feed lost at each reconnect, per source partition."""
    return recovery.reconnect_gaps(read_numbered_feed_lines(spark, data_dir))
