"""Language of texts, also where a text mixes several.

A model holds, per language, the log-probability of each letter trigram, and
which scripts the language is written in.  To label a text:

1. the script of each word narrows its candidate languages,
2. each word gets a score per candidate: the sum over its trigrams,
3. the Viterbi path over the words, with a penalty for each switch of
   language, labels spans of the text.

The text's language is the one with the most letters in its spans, and the
score is their share of all letters.  ``known`` is the share of letters in scripts
that any known language uses, whichever language they got.  A text without letters (or null) is
``und`` with score 0.  A text whose scripts no known language uses gets the
first language, with score 0.

Most texts hold one language.  For them the path is known without a pass word
by word: if no stretch of words gains more than one penalty by another
language, no switch pays.  Only the others run through the Viterbi loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.llm.batches import limit_batch_bytes

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 20.0
ROUNDING = 0.5  # texts this close to a switch run through the Viterbi loop too
BATCH_CHARS = 400_000

#: A language uses a script that holds at least this share of its letters.
MIN_SCRIPT_SHARE = 0.01

#: First code points of script ranges; letters between two starts share a script.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian",
    0x0590: "hebrew", 0x0600: "arabic", 0x0900: "devanagari", 0x0980: "bengali",
    0x0A00: "gurmukhi", 0x0A80: "gujarati", 0x0B00: "oriya", 0x0B80: "tamil",
    0x0C00: "telugu", 0x0C80: "kannada", 0x0D00: "malayalam", 0x0D80: "sinhala",
    0x0E00: "thai", 0x0E80: "lao", 0x0F00: "tibetan", 0x1000: "burmese",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x1380: "other",
    0x1780: "khmer", 0x1800: "other", 0x1E00: "latin", 0x1F00: "greek",
    0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han",
    0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))

RESULT_TYPE = ("struct<lang:string,score:double,known:double,"
               "spans:array<struct<lang:string,start:int,end:int>>>")

_tables: dict[str, np.ndarray] = {}


def _script_of() -> np.ndarray:
    """Per code point: 0 if it is no letter, else 1 + the number of its script."""
    if "script" not in _tables:
        table = np.zeros(0x110000, np.uint8)
        starts = [*SCRIPT_STARTS, 0x110000]
        for start, end in zip(starts, starts[1:]):
            letters = np.fromiter((chr(c).isalpha() for c in range(start, end)), bool)
            table[start:end][letters] = 1 + SCRIPTS.index(SCRIPT_STARTS[start])
        _tables["script"] = table
    return _tables["script"]


@dataclass
class _Letters:
    """The letters of a batch of texts, in order: position, text, script, trigram."""

    position: np.ndarray
    text: np.ndarray
    script: np.ndarray
    trigram: np.ndarray
    word_start: np.ndarray


def _letters(texts: list[str]) -> _Letters:
    # Lower-casing letter by letter keeps offsets: one code point stays one.
    lowered = [t.lower() if len(t.lower()) == len(t)
               else "".join(c.lower()[0] for c in t) for t in texts]
    points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"),
                           np.uint32)
    sizes = np.array([len(t) + 1 for t in lowered])
    starts = np.cumsum(sizes) - sizes + 1
    script = _script_of()[points]
    chars = np.where(script > 0, points, np.uint32(32))
    at = np.flatnonzero(script)
    mixed = (chars[at - 1] * np.uint32(0x9E3779B1) ^ chars[at] * np.uint32(0x85EBCA77)
             ^ chars[at + 1] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    trigram = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[at - 1]
    return _Letters(at - starts[text], text, script[at] - 1, trigram, script[at - 1] == 0)


def _batches(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about BATCH_CHARS characters, with the first one's index."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= BATCH_CHARS:
            yield first, texts[first:i + 1]
            first, held = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


@dataclass
class LanguageModel:
    """Log-probabilities [trigram, language] and scripts in use [script, language]."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def label(self, texts: list[str | None]) -> list[dict]:
        """Language, score, known share and spans of each text."""
        out = [{"lang": UNKNOWN, "score": 0.0, "known": 0.0, "spans": []} for _ in texts]
        for first, batch in _batches([t or "" for t in texts]):
            letters = _letters(batch)
            if not len(letters.text) or not self.languages:
                continue
            starts = np.flatnonzero(letters.word_start)
            sizes = np.diff(np.append(starts, len(letters.text)))
            words = np.add.reduceat(self.scores[letters.trigram], starts, axis=0)
            allowed = self.scripts[letters.script[starts]]
            known = allowed.any(axis=1)
            words = np.where(known[:, None], np.where(allowed, words, words.min() - 1e3), 0.0)
            self._label_batch(out, first, letters, starts, sizes, words, known)
        return out

    def _label_batch(self, out, first, letters, starts, sizes, words, known) -> None:
        text = letters.text[starts]
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        ends = np.append(begins[1:], len(text))
        best = np.add.reduceat(words, begins, axis=0).argmax(axis=1)
        run = np.repeat(np.arange(len(begins)), ends - begins)
        gains = np.cumsum(words - words[np.arange(len(words)), best[run]][:, None], axis=0,
                          dtype=np.float64)
        # Each text starts far below the one before, so that the running least
        # sum never reaches back over a text's start.  Late in a batch the sums
        # are too large for single precision.
        gains -= run[:, None] * (4 * np.abs(gains).max() + 1)
        before = np.vstack([np.full(words.shape[1], np.inf), gains[:-1]])
        before[begins] = gains[begins] - (words[begins] - words[begins, best][:, None])
        rise = (gains - np.minimum.accumulate(before, axis=0)).max(axis=1)
        mixed = np.maximum.reduceat(rise, begins) > SWITCH_PENALTY - ROUNDING
        for i, (begin, end) in enumerate(zip(begins, ends)):
            path = _viterbi(words[begin:end]) if mixed[i] else np.full(end - begin, best[i])
            held = np.bincount(path[known[begin:end]], sizes[begin:end][known[begin:end]],
                               len(self.languages))
            turns = np.flatnonzero(np.diff(path, prepend=-1))
            last = np.append(turns[1:], end - begin) - 1
            out[first + text[begin]] = {
                "lang": self.languages[int(held.argmax())],
                "score": float(held.max() / sizes[begin:end].sum()),
                "known": float(held.sum() / sizes[begin:end].sum()),
                "spans": [{
                    "lang": self.languages[path[t]],
                    "start": int(letters.position[starts[begin + t]]),
                    "end": int(letters.position[starts[begin + z] + sizes[begin + z] - 1]) + 1,
                } for t, z in zip(turns, last)],
            }


def _viterbi(words: np.ndarray) -> np.ndarray:
    """The best language per word when each switch costs SWITCH_PENALTY."""
    rows = words.tolist()  # plain numbers: there are few languages a word
    totals = [rows[0]]
    for row in rows[1:]:
        switched = max(totals[-1]) - SWITCH_PENALTY
        totals.append([(total if total > switched else switched) + score
                       for total, score in zip(totals[-1], row)])
    language = totals[-1].index(max(totals[-1]))
    path = [language]
    for total in reversed(totals[:-1]):
        if total[language] <= max(total) - SWITCH_PENALTY:
            language = total.index(max(total))
        path.append(language)
    return np.array(path[::-1])


def learn_languages(labelled: DataFrame, text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Count trigrams and scripts per language over all labelled texts.

    Each task counts its own texts; Spark adds the counts.  The driver gets at
    most BUCKETS + len(SCRIPTS) numbers per language.  Rows without a text or
    a language are left out.
    """

    limit_batch_bytes(labelled.sparkSession)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, group in frame.groupby("lang"):
                held = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                for _, batch in _batches(group["text"].tolist()):
                    letters = _letters(batch)
                    held[:BUCKETS] += np.bincount(letters.trigram, minlength=BUCKETS)
                    held[BUCKETS:] += np.bincount(letters.script, minlength=len(SCRIPTS))
        for lang, held in counts.items():
            feature = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "feature": feature, "n": held[feature]})

    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("text is not null and lang is not null")
            .mapInPandas(count, "lang string, feature int, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    counts[rows["feature"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    trigrams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    return LanguageModel(
        languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
        scripts >= np.maximum(1, MIN_SCRIPT_SHARE * scripts.sum(axis=0)))


def identify_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of lang, score, known and labelled spans for each text."""
    shared = limit_batch_bytes(spark).sparkContext.broadcast(model)

    @F.arrow_udf(RESULT_TYPE)
    def identify(texts: pa.Array) -> pa.Array:
        span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(shared.value.label(texts.to_pylist()), pa.struct(
            [("lang", pa.string()), ("score", pa.float64()), ("known", pa.float64()),
             ("spans", pa.list_(span))]))

    return identify(text)
