"""Operational monitoring of the feed and the lookup service.

``arrival_delay_profile`` shows how late events reach the log per hour and
domain, which is what the streaming watermark and the first hourly report
have to tolerate.  ``request_route_counts`` shows the lookup service's load
per route and hour, including requests that no route answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.functions.timefmt import truncate_hour
from pagecast.operators.serving import classify

# Quantiles of the arrival delay, and the relative rank error allowed.
DELAY_QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def arrival_delay_profile(first: DataFrame) -> DataFrame:
    """Per (event hour, domain): events, delay quantiles in seconds between
    event time and first arrival, the greatest delay, and how many events
    arrived before their own event time."""
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    quantiles = F.percentile_approx(delay, DELAY_QUANTILES, QUANTILE_ACCURACY)
    return (first.groupBy(truncate_hour(F.col("created_at")).alias("hour_start"), "domain")
            .agg(F.count(F.lit(1)).alias("events"), quantiles.alias("_q"),
                 F.max(delay).alias("max_delay_s"),
                 F.count(F.when(delay < 0, 1)).alias("early"))
            .select("hour_start", "domain", "events",
                    F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p90_delay_s"),
                    F.col("_q")[2].alias("p99_delay_s"), "max_delay_s", "early"))


def request_route_counts(requests: DataFrame) -> DataFrame:
    """Per (request hour, route): requests, distinct client addresses and
    HEAD requests; unknown paths count under the route 'unknown'."""
    asked = classify(requests)
    clients = requests.select("request_id", "client_addr", "method").dropDuplicates(["request_id"])
    joined = asked.join(clients, "request_id")
    return (joined.groupBy(truncate_hour(F.col("requested_at")).alias("hour_start"), "route")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("client_addr").alias("clients"),
                 F.count(F.when(F.col("method") == "HEAD", 1)).alias("head_requests")))
