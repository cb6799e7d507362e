"""Secrets in text: known forms, and random-looking strings by entropy.

Known forms are assignments to names such as ``password`` or ``api_key``,
access key ids, and long runs of lower-case hex digits.

Other secrets are found by how random they look.  A window of fixed length
slides over each candidate string (a long run of key characters that mixes
digits and letters, in one case or both); the counts of its characters change by one character in
and one out per step, and with them the window's Shannon entropy.  Windows at
or above the limit of the string's character class are joined into spans.
Titles, paths and class names of mixed case have the entropy of a key, but they
consist of words: a window counts only if letters and digits also alternate in it.
An allow list keeps well-known harmless strings, such as UUIDs, out of these
spans; it never hides a known form.

Offsets are in code points, end exclusive.  Null and empty texts have no
secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_ASSIGNED = 8
WINDOW = 20

#: Kinds of the known forms, in the order in which equal starts are listed.
KNOWN_KINDS = ("assign", "access", "hex")

#: Lowest entropy, in bits per character, of a random-looking window.
CLASS_LIMITS = {"entropy_hex": 2.9, "entropy_single": 3.2, "entropy_mixed": 3.7}

#: A random window of mixed case changes this often between kinds of characters.
MIN_BREAKS = 4

#: Characters of another kind than the one before, but for capitals that start a word.
_BREAK = re.compile(r"(?<=[a-z0-9])[A-Z](?![a-z]{2})|(?<=[A-Za-z])[0-9]|(?<=[0-9])[a-z]")

#: Strings that look random but are no secrets.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"(?i).*(example|0123456789|abcdefghij).*",
)

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ASSIGN_HINT = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{%d,}" % WINDOW)
_UNBROKEN = re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW)

_Span = tuple[str, int, int]


def known_forms(text: str) -> list[_Span]:
    """Spans of the known forms, by start and then kind."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINT):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KNOWN_KINDS.index(s[0])))


def window_entropies(value: str, window: int = WINDOW) -> Iterator[float]:
    """Shannon entropy of each window of a string, kept up by counts."""
    gain = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts = dict.fromkeys(value, 0)
    total = 0.0  # sum of n log n over the characters in the window
    for i, char in enumerate(value):
        total += gain[counts[char] + 1] - gain[counts[char]]
        counts[char] += 1
        if i >= window - 1:
            yield math.log2(window) - total / window
            gone = value[i - window + 1]
            total += gain[counts[gone] - 1] - gain[counts[gone]]
            counts[gone] -= 1


def window_breaks(value: str, window: int = WINDOW) -> list[int]:
    """How often the kind of character changes inside each window of a string."""
    marks = {m.start() for m in _BREAK.finditer(value)}
    before = list(accumulate((i in marks for i in range(len(value))), initial=0))
    return [before[i + window] - before[i + 1] for i in range(len(value) - window + 1)]


def character_class(value: str) -> str | None:
    """The class whose limit a string has to reach; None for plain words and numbers.

    Letters of one case with digits are plain where dashes or slashes part them,
    as in paths and titles of pages, whose entropy is that of a key.
    """
    digits = any(c.isdigit() for c in value)
    if not digits or not any(c.isalpha() for c in value):
        return None
    if re.fullmatch(r"[0-9a-fA-F]+", value):
        return "entropy_hex"
    if value != value.lower() and value != value.upper():
        return "entropy_mixed"
    return "entropy_single" if value.strip("=").isalnum() else None


def _candidates(text: str, allowed: Sequence[re.Pattern]) -> Iterator[re.Match]:
    """Strings to look at; one without a class is cut at its dashes and the like."""
    for match in _CANDIDATE.finditer(text):
        if character_class(match[0]):
            yield match
        elif not any(p.fullmatch(match[0]) for p in allowed):
            yield from _UNBROKEN.finditer(text, *match.span())


def random_spans(text: str, allowed: Sequence[re.Pattern]) -> Iterator[_Span]:
    """Spans of joined windows that reach the limit of their character class."""
    for match in _candidates(text, allowed):
        value = match[0]
        kind = character_class(value)
        if kind is None or any(p.fullmatch(value) for p in allowed):
            continue
        start = end = None
        breaks = window_breaks(value) if kind == "entropy_mixed" else None
        for i, entropy in enumerate(window_entropies(value)):
            if entropy < CLASS_LIMITS[kind] or breaks and breaks[i] < MIN_BREAKS:
                continue
            if end is not None and i > end:
                yield kind, match.start() + start, match.start() + end
                start = None
            start, end = i if start is None else start, i + WINDOW
        if start is not None:
            yield kind, match.start() + start, match.start() + end


def find_secrets(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All secrets of a text, as an array of (kind, start, end) by start."""

    @F.arrow_udf(SPANS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        patterns = [re.compile(p) for p in allowed]
        found = []
        for value in texts:
            plain = value.as_py() or ""
            spans = known_forms(plain) + list(random_spans(plain, patterns))
            spans.sort(key=lambda s: s[1])  # stable: known forms first
            found.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
        return pa.array(found, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
