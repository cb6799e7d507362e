"""Readers for the raw tables, in batch and as streams.

Tables are Parquet files named after the table inside a data folder.  The
message log can also be read straight from a Kafka topic with the same
columns (``read_topic``); that path needs the Kafka connector on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagecast.schemas import FEED_LINES_SCHEMA, LOG_SCHEMA, REQUESTS_SCHEMA
from pagecast.session import ensure_utc

PAGE_CREATE_LOG = "page_create_log"
FEED_LINES = "feed_lines"
NUMBERED_FEED_LINES = "numbered_feed_lines"
LOOKUP_REQUESTS = "lookup_requests"

_SCHEMAS = {
    PAGE_CREATE_LOG: LOG_SCHEMA,
    FEED_LINES: FEED_LINES_SCHEMA,
    NUMBERED_FEED_LINES: FEED_LINES_SCHEMA,
    LOOKUP_REQUESTS: REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Where a raw table lives inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference).

    Times in these tables are UTC instants and every job buckets them by UTC
    minute, hour and date, so reading pins the session time zone to UTC.
    """
    ensure_utc(spark)
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _spread(df: DataFrame, partitions: int | None) -> DataFrame:
    return df.repartition(partitions) if partitions else df


def read_log(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The message log.

    ``partitions`` deals the rows out anew before they are parsed.  That pays
    only for a small log in very few row groups; a large one would be shuffled.
    """
    return _spread(read_table(spark, data_dir, PAGE_CREATE_LOG), partitions)


def read_feed_lines(spark: SparkSession, data_dir: str,
                    partitions: int | None = None) -> DataFrame:
    """Captured feed lines; ``partitions`` as for :func:`read_log`."""
    return _spread(read_table(spark, data_dir, FEED_LINES), partitions)


def read_numbered_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of a second reader of the feed, whose ``id:`` lines number all events."""
    return read_table(spark, data_dir, NUMBERED_FEED_LINES)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup service's request log."""
    return read_table(spark, data_dir, LOOKUP_REQUESTS)


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw captured feed text (one SSE line per text line) as ``value``."""
    return spark.read.text(path)


def stream_feed_text(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly captured feed text files as a stream of ``value`` lines."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def stream_files(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw table's Parquet files under ``path``."""
    reader = spark.readStream.schema(_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """A stream of the message log from a Kafka topic (needs the connector)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "true")
            .load())
