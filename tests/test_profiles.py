"""The busiest hour of creators and the profile of event fields against plain versions.

All lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from pagecast.operators.creators import peak_creation_hours

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def places(value, path=""):
    """(path, type) of a JSON value and of all values inside it."""
    yield path, KINDS.get(type(value), "number")
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from places(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for inner in value:
            yield from places(inner, f"{path}[]")


def test_peak_span_is_open_at_its_end_and_crosses_days(spark):
    rows = [("1", "A", dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s), d, False)
            for s, d in [(0, "x"), (1800, "y"), (3599, "x"), (3600, "z"), (3600, "z")]]
    first = spark.createDataFrame(
        rows, "user_id string, user_text string, event_ts timestamp, domain string, user_is_bot boolean")
    row = peak_creation_hours(first).first()
    assert (row["pages"], str(row["peak_start"]), row["domains"]) == (4, "2024-01-02 00:00:00", 3)
