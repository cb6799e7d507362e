"""Token counts of whole texts under a sentencepiece model.

The counts come from an Arrow function that encodes in batches and returns
lengths only; no token list leaves the Python worker.  Batches are filled by
bytes, not by rows, so one batch of long texts costs no more memory than one
of short texts.  A long text is cut at safe boundaries first: a single space
between two ASCII letters.  No piece of the model holds a space after its
first character, and the model writes the same mark for a space as for the
start of a text, so the parts' counts add up to the count of the whole.

Null and empty texts have 0 tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pagecast.llm.batches import limit_batch_bytes

SEGMENT_CHARS = 2_000
BATCH_CHARS = 500_000

_SAFE = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Parts of a text whose token counts add up to that of the text.

    A part ends at the first safe boundary after ``size`` characters, so text
    without such a boundary stays whole.
    """
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def count_in_batches(texts: Iterator[str | None], encode: Callable[[list[str]], list],
                     batch_chars: int = BATCH_CHARS) -> list[int]:
    """Tokens per text; ``encode`` gets lists of about ``batch_chars`` characters."""
    totals: list[int] = []
    parts: list[str] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        for owner, ids in zip(owners, encode(parts)):
            totals[owner] += len(ids)
        parts.clear()
        owners.clear()

    for row, text in enumerate(texts):
        totals.append(0)
        for part in segments(text or ""):
            parts.append(part)
            owners.append(row)
            held += len(part)
            if held >= batch_chars:
                flush()
                held = 0
    if parts:
        flush()
    return totals


def token_counter(spark: SparkSession, model_path: str) -> Callable[[str], Column]:
    """A column function: text column to its number of tokens (long).

    The model file is read once here and sent to the executors (its size does
    not depend on the data), so they need no copy of it.
    """
    with open(model_path, "rb") as file:
        model = limit_batch_bytes(spark).sparkContext.broadcast(file.read())
    loaded: dict[str, object] = {}

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "model" not in loaded:
            import sentencepiece

            loaded["model"] = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        processor = loaded["model"]
        for batch in batches:
            texts = (value.as_py() for value in batch)
            yield pa.array(count_in_batches(
                texts, lambda part: processor.encode(part, num_threads=1)), pa.int64())

    return count
