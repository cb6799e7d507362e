"""Hashes of word runs, for many texts at once.

Words are runs of anything but ASCII white space.  The hash of a run depends on
its words alone, not on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd

BATCH_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone


def text_batches(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Parts of a frame with about BATCH_CHARS characters of text each."""
    part = frame["text"].str.len().cumsum() // BATCH_CHARS
    yield from (group for _, group in frame.groupby(part))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts in a row: sums of their hashes, and first word per text."""

    sums: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        coded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join([*coded, b""]) or b" ", np.uint8)
        space = (data == 32) | (data >= 9) & (data <= 13)
        inside = np.flatnonzero(~space)
        starts = np.flatnonzero(~space & np.append(True, space[:-1]))
        begins = np.searchsorted(inside, starts)
        sizes = np.diff(np.append(begins, len(inside)))
        offsets = np.arange(len(inside)) - np.repeat(begins, sizes)
        powers = _powers(_BASE, 1 << max(10, int(offsets.max(initial=0)).bit_length()))
        letters = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[offsets]
        hashes = mix_bits(np.add.reduceat(letters, begins)) if len(begins) else letters
        room = 1 << max(10, len(hashes).bit_length())
        text_starts = np.cumsum([0] + [len(c) + 1 for c in coded])
        return cls(np.append(np.uint64(0), np.cumsum(hashes * _powers(_BASE, room)[:len(hashes)])),
                   np.searchsorted(starts, text_starts))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the words from ``start`` to ``end`` (exclusive), at any place."""
        room = 1 << max(10, len(self.sums).bit_length())
        undo = _powers(pow(_BASE, -1, 1 << 64), room)
        return mix_bits((self.sums[end] - self.sums[start]) * undo[start]
                    + (end - start).astype(np.uint64))
