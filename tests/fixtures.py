"""Small hand-built inputs for the tests.

All rows here are made up for the tests: invented users, titles and
addresses from documentation ranges.
"""

from __future__ import annotations

import datetime as dt
import json

from pagecast.schemas import LOG_SCHEMA

DAY = "2024-01-01"

# The edge fixture: (seq, report_id, event time, arrival time, lang, page_id,
# title, user_id or None for an absent key, user_text, is_bot).
EDGE_ROWS = [
    (1, "e01", "02:59:58", "02:59:59", "en", 1, "Early", 7, "Ann", False),
    (2, "e02", "02:59:59", "03:00:00", "en", 2, "Alpha", 7, "Ann", False),
    (3, "e03", "03:00:00", "03:00:11", "en", 3, "Beta", 7, "Ann", False),
    (4, "e04", "03:00:40", "03:00:41", "de", 3, "Gamma", 7, "Ann", False),
    (5, "e04", "03:00:40", "03:00:50", "de", 3, "Gamma", 7, "Ann", False),
    (6, "e05", "03:30:00", "03:30:01", "en", 4, "Delta", 9, "FixBot", True),
    (7, "e05", "03:30:00", "03:31:05", "en", 4, "Delta", 9, "FixBot", True),
    (8, "e06", "05:00:05", "05:00:06", "fr", 5, "L'été", None, "192.0.2.1", False),
    (9, "e07", "05:00:20", "05:00:21", "fr", 6, 'Say_"hi"', None, "192.0.2.2", False),
    (10, "e08", "08:00:00", "08:00:01", "en", 7, "Alpha", 9, "FixBot", True),
    (11, "e09", "08:59:59", "08:59:59", "de", 8, "Zeta", 7, "O'Ann", False),
    (12, "e10", "09:00:00", "09:00:00", "en", 9, "Late", 7, "O'Ann", False),
]


def event_json(report_id, event_time, lang, page_id, title, user_id, user_text, is_bot,
               extra=None) -> str:
    domain = f"{lang}.example.org"
    performer = {"user_text": user_text, "user_is_bot": is_bot}
    if user_id is not None:
        performer["user_id"] = user_id
    event = {
        "meta": {"id": report_id, "dt": event_time, "domain": domain,
                 "uri": f"https://{domain}/wiki/{title}"},
        "performer": performer, "page_id": page_id, "page_title": title,
    }
    event.update(extra or {})
    return json.dumps(event, ensure_ascii=False)


def encode(line: str) -> bytes:
    """A feed line as the producer publishes it: an ASCII JSON string."""
    return json.dumps(line).encode("ascii")


def arrival(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{DAY} {clock}").replace(tzinfo=dt.timezone.utc)


def edge_lines() -> list[tuple[int, str, str]]:
    """(seq, arrival clock, feed line) for the edge fixture."""
    out = []
    for seq, rid, ev, arr, lang, pid, title, uid, text, bot in EDGE_ROWS:
        out.append((seq, arr, "data: " + event_json(rid, f"{DAY}T{ev}Z", lang, pid, title,
                                                     uid, text, bot)))
    return out


def log_frame(spark, lines: list[tuple[int, str, str]], partition: int = 0):
    """Message-log rows for (offset, arrival clock, line) triples."""
    rows = [(None, encode(line), "page-creates", partition, seq, arrival(clock), 0)
            for seq, clock, line in lines]
    return spark.createDataFrame(rows, LOG_SCHEMA)
