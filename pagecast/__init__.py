"""Spark-native processing of a page-creation event feed.

The library turns a live feed of page-creation events into validated flat
events, keyed lookup tables, on-demand lookups and hourly reports, in batch
and in Structured Streaming.  Every job is a DataFrame plan; see README.md.
"""

__all__ = ["schemas", "session"]
