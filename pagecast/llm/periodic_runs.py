"""Runs of words that repeat over and over, such as a generator caught in a loop.

A run is a stretch of words with smallest period q (words q apart are equal)
that has at least MIN_REPEATS periods and MIN_WORDS words, and that no
neighbouring word extends with the same period.

Candidates lie on a harmonic grid.  A run with period p holds at least
(MIN_REPEATS - 1) * p places whose word equals the one p places on, so it is
enough to test every (MIN_REPEATS - 1) * p-th place for each p; over all p that is
n log n tests for n words.  How far the equality reaches from there, in both
directions, is a longest common extension of two places of the same text.

:class:`Grammar` answers these queries exactly.  It shortens the words of many
texts by recompression: equal neighbours become one block, then pairs of
neighbours become one symbol, in turn, until one symbol is left.  Where blocks
and pairs begin depends on neighbouring symbols alone, so equal stretches are
cut alike, and a query climbs over them in few steps and descends to the word
where they differ.

Words are runs of anything but ASCII white space, compared as bytes.  Null and
empty texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pagecast.llm.batches import limit_batch_bytes

MIN_REPEATS = 4
MIN_WORDS = 6

#: Texts are searched together in batches of about so many bytes.
BATCH_BYTES = 4_000_000


class _Level:
    """Symbols, and how they were joined to those of the next level."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, blocks: bool):
        self.symbols = symbols
        self.blocks = blocks
        #: First and last symbol that each symbol of the next level stands for.
        self.starts = starts
        self.ends = np.append(starts[1:], len(symbols)) - 1
        self.parents = np.repeat(np.arange(len(starts), dtype=np.int32), self.ends - starts + 1)


class Grammar:
    """Run-length grammar over numbers; the first and the last must occur nowhere else."""

    def __init__(self, numbers: np.ndarray):
        self.levels: list[_Level] = []
        symbols = numbers.astype(np.int64)
        names = int(symbols.max()) + 1
        while len(symbols) > 1:
            blocks = len(self.levels) % 2 == 0
            if blocks:
                joined = symbols[1:] == symbols[:-1]
            else:
                left = self._halves(symbols, len(self.levels))
                joined = left[:-1] & ~left[1:]
            starts = np.flatnonzero(np.append(True, ~joined))
            self.levels.append(_Level(symbols, starts, blocks))
            sizes = np.diff(np.append(starts, len(symbols)))
            many = np.flatnonzero(sizes > 1)
            heads = symbols[starts]
            if len(many):
                rest = sizes[many] if blocks else symbols[starts[many] + 1]
                _, new = np.unique(heads[many] << 32 | rest, return_inverse=True)
                heads[many] = names + new
                names += int(new.max()) + 1
            symbols = heads

    @staticmethod
    def _halves(symbols: np.ndarray, level: int) -> np.ndarray:
        """Deal symbols into two halves, anew at each level; a pair is one of each."""
        mixed = (symbols.astype(np.uint64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(63)).astype(bool)

    def extension(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many numbers are equal from places x and y on, forward (step 1) or back (-1).

        The places of a pair must differ.
        """
        at = np.stack([x, y])
        stopped = np.full(len(x), -1)
        rows = np.arange(len(x))
        for number, level in enumerate(self.levels):
            here = at[:, rows]
            parents = level.parents[here]
            edges = level.starts[parents] if step > 0 else level.ends[parents]
            equal = level.symbols[here[0]] == level.symbols[here[1]]
            move = equal & (edges != here).any(axis=0)
            apart = ~equal
            if level.blocks:  # whole blocks of one symbol can wait for the next level
                far = level.ends[parents] if step > 0 else level.starts[parents]
                left = np.abs(far - here) + 1
                here[:, move] += step * left.min(axis=0)[move]
                apart |= move & (left[0] != left[1])
            else:
                here[:, move] += step
            at[:, rows] = here
            stopped[rows[apart]] = number
            going = ~apart
            rows = rows[going]
            if not len(rows):
                break
            at[:, rows] = level.parents[here[:, going]]
        for number in range(len(self.levels) - 1, 0, -1):
            rows = np.flatnonzero(stopped >= number)
            if not len(rows):
                continue
            below = self.levels[number - 1]
            here = (below.starts if step > 0 else below.ends)[at[:, rows]]
            equal = below.symbols[here[0]] == below.symbols[here[1]]
            if below.blocks:
                parents = at[:, rows]
                sizes = below.ends[parents] - below.starts[parents] + 1
                here[:, equal] += step * sizes.min(axis=0)[equal]
            else:
                here[:, equal] += step
            at[:, rows] = here
        return (at[0] - x) * step


def _candidates(numbers: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Places on the grid whose number recurs p places on, for each period p.

    ``sizes`` are the lengths of the texts that lie in ``numbers``, the longest
    first, so that only texts long enough for a period are looked at.
    """
    ends = np.cumsum(sizes)
    for p in range(1, int(sizes[0]) // MIN_REPEATS + 1):
        end = ends[np.searchsorted(-sizes, -MIN_REPEATS * p, side="right") - 1]
        grid = max(MIN_WORDS - p, (MIN_REPEATS - 1) * p)
        found = np.flatnonzero(numbers[:end - p:grid] == numbers[p:end:grid])
        if len(found):
            yield found * grid, p


def find_runs(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) of all runs, in order.

    ``numbers`` holds texts of ``sizes`` numbers, of which the last occurs nowhere
    else; the longest text comes first.
    """
    found = list(_candidates(numbers, sizes))
    if not found:
        return np.zeros((0, 3), np.int64)
    at = np.concatenate([places for places, _ in found])
    period = np.repeat([p for _, p in found], [len(places) for places, _ in found])
    grammar = Grammar(np.concatenate([[numbers.max() + 1], numbers]))
    after = grammar.extension(at + 1, at + 1 + period, 1)
    before = grammar.extension(at, at + period, -1)
    runs = np.stack([at - before, before + after + period, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]
    # Multiples of a period span the same stretch; only the smallest stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[str]) -> dict[str, list]:
    """Word counts, runs, and texts with one period left of each run."""
    words = [text.encode().split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(words[i]))
    flat = [word for i in order for word in (*words[i], None)]
    coded = pa.array(flat, pa.binary()).dictionary_encode()
    numbers = np.array(coded.indices.fill_null(-1), np.int64)
    ends = np.flatnonzero(numbers < 0)
    numbers[ends] = len(coded.dictionary) + np.arange(len(ends))
    sizes = np.diff(ends, prepend=-1)
    runs = find_runs(numbers, sizes)

    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    of_text = np.searchsorted(runs[:, 0], np.append(0, ends + 1))
    found: list[list[dict]] = [[] for _ in texts]
    left = [b" ".join(w) for w in words]
    for k in np.flatnonzero(np.diff(of_text)):
        i, start, end = order[k], ends[k] + 1 - sizes[k], ends[k]
        found[i] = [{"start": int(s - start), "length": int(n), "period": int(p)}
                    for s, n, p in runs[of_text[k]:of_text[k + 1]]]
        left[i] = b" ".join(words[i][j] for j in np.flatnonzero(kept[start:end]))
    return {"n_words": [len(w) for w in words], "runs": found,
            "collapsed": [text.decode() for text in left]}


_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of words, all runs, and the collapsed text of every row.

    Runs (start, length and period, in words from 0) come by start, then period.
    ``collapsed`` joins by single spaces the words that no run holds after its
    first period.  Repeated rows are each returned.
    """
    limit_batch_bytes(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(pc.binary_length(batch["text"]), np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES, prepend=0))
            for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
                if start < end:
                    part = batch.slice(start, end - start)
                    found = _search(part["text"].to_pylist())
                    yield pa.RecordBatch.from_arrays([
                        part["id"], pa.array(found["n_words"], pa.int64()),
                        pa.array(found["runs"], pa.list_(pa.struct(
                            [(name, pa.int64()) for name in ("start", "length", "period")]))),
                        pa.array(found["collapsed"], pa.string())],
                        ["id", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(search, StructType([
        rows.schema["id"], StructField("n_words", LongType()),
        StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType()),
    ])).withColumnRenamed("id", id_col)
