"""Reference SQL for DuckDB that states what a query returns.

Each ``<query>.sql`` file beside this module is one final SELECT over the
views ``page_events`` (every valid delivery) and ``first_events`` (the first
delivery of each event), which ``valid_and_first_events.sql`` derives from the raw
``page_create_log`` view.  Queries over the feed or the request log read
``feed_lines`` and ``lookup_requests`` directly.  The SQL is a test of the
Spark plans, not part of them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "valid_and_first_events.sql"
# Views defined by the prelude that a query body may read.
_PRELUDE_VIEWS = ("page_events", "first_events", "_valid")


def _read(name: str) -> str:
    return (_HERE / name).read_text()


def compose(body: str) -> str:
    """Complete DuckDB SQL for one query body over the shared views."""
    prelude = _read(_PRELUDE).rstrip().rstrip(";")
    body = body.strip().rstrip(";")
    if not any(name in body for name in _PRELUDE_VIEWS):
        return body
    if body.startswith("WITH"):
        return f"{prelude},\n{body.removeprefix('WITH').strip()}"
    return f"{prelude}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    return {path.stem: compose(path.read_text())
            for path in sorted(_HERE.glob("*.sql")) if path.name != _PRELUDE}
