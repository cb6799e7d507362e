"""Data-quality profiles of the event stream: re-created pages, page ids
shared between domains, renamed users and anonymous creators.

Each profile pre-aggregates on its finest key before folding into arrays, so
an array only ever holds distinct values of a naturally small set (page ids of
one URI, domains of one page id, names of one user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recreated_pages(first: DataFrame) -> DataFrame:
    """(domain, uri) pairs created by two or more events, with their page ids."""
    per_id = (first.groupBy("domain", "uri", "page_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi")))
    return (per_id.groupBy("domain", "uri")
            .agg(F.sum("n").alias("creations"),
                 F.sort_array(F.collect_list("page_id")).alias("page_ids"),
                 F.min("lo").alias("first_event_ts"), F.max("hi").alias("last_event_ts"))
            .where(F.col("creations") >= 2))


def shared_page_ids(events: DataFrame) -> DataFrame:
    """Page ids seen in two or more domains, with those domains and the
    number of distinct URIs carrying the id."""
    domains = (events.select("page_id", "domain").distinct()
               .groupBy("page_id")
               .agg(F.sort_array(F.collect_list("domain")).alias("domains"))
               .where(F.size("domains") >= 2))
    uris = (events.select("page_id", "uri").distinct()
            .groupBy("page_id").agg(F.count(F.lit(1)).alias("uris")))
    return domains.join(uris, "page_id").select("page_id", "domains", "uris")


def renamed_users(first: DataFrame) -> DataFrame:
    """Registered users seen under two or more names.  Names are ordered by
    the first event with each name, then by name."""
    per_name = (first.where(F.col("user_id") != F.lit("0"))
                .groupBy("user_id", "user_text")
                .agg(F.min("event_ts").alias("since"), F.count(F.lit(1)).alias("n")))
    folded = (per_name.groupBy("user_id")
              .agg(F.sort_array(F.collect_list(F.struct("since", "user_text"))).alias("_names"),
                   F.sum("n").alias("events"))
              .where(F.size("_names") >= 2))
    return folded.select("user_id", F.col("_names.user_text").alias("names"), "events")


def anonymous_creations(first: DataFrame) -> DataFrame:
    """Events by anonymous creators (shared id '0') per address name."""
    return (first.where(F.col("user_id") == F.lit("0"))
            .groupBy("user_text")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count_distinct("domain").alias("domains"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts")))
