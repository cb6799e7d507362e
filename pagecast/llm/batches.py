"""Session settings that bound the memory of workers and of the driver, and the disk of jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = 8_000_000

#: Characters kept of each plan's text.
PLAN_TEXT = 100_000


def limit_batch_bytes(spark: SparkSession, size: int = BATCH_BYTES) -> SparkSession:
    """Bound batches by bytes, as texts differ in length by a factor of thousands.

    Spark's own limit allows batches of which a Python worker, with its copies,
    would need several times the memory of a small executor's share.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return spark


def limit_plan_text(spark: SparkSession) -> SparkSession:
    """Keep only the start of the text in which the driver describes each plan.

    Spark stores that text for past queries, anew with each change that adaptive
    execution makes.  With a large literal or many stages in the plan, that adds
    up to hundreds of megabytes.
    """
    spark.conf.set("spark.sql.maxPlanStringLength", PLAN_TEXT)
    return spark


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def finished_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each step inside as soon as the step ends.

    Otherwise they stay until the driver's garbage collection finds them, and a
    job of many checkpointed steps holds the files of all of them at once.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
