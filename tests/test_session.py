"""Session helpers: UTC pinning and the shared folder for intermediate tables."""

from __future__ import annotations

from pagecast.session import ensure_utc, run_dir, shared_dir


def test_ensure_utc_pins_the_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ensure_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shared_dir_is_the_folder_the_session_names(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    assert configured
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(f"{shared_dir(spark)}/job-") and first != second
