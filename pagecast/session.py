"""Session settings the jobs rely on.

All event-time bucketing (minute, hour, date) is done in UTC, so every job
pins ``spark.sql.session.timeZone`` to UTC.  Adaptive execution is switched on
so that join strategies and shuffle partition counts follow measured sizes,
and skewed join partitions (a hot domain or the anonymous user id) are split
at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs; applied only where the session differs.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that help at scale but stay a choice of whoever owns the session.
_RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings for new sessions only: a streaming checkpoint records its state
# store, so the provider cannot change under an existing query.  RocksDB
# keeps large streaming state (event ids, open windows) off the JVM heap.
_NEW_SESSION = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; minute and hour buckets depend on it."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and recommended settings to an existing session."""
    ensure_utc(spark)
    for key, value in _RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "pagecast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**_REQUIRED, **_RECOMMENDED, **_NEW_SESSION}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for job outputs that cut lineage.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``).  On a cluster the jobs never fall back
    to a machine-local temporary folder, because other executors could not
    read it.  Only a local-mode session, where driver and executors share one
    machine, gets a private folder when none is configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagecast-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder every executor can read")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
