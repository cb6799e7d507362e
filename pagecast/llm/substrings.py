"""Remove long passages that an earlier document already has.

A window is WINDOW consecutive words of one document.  Every word covered by a
window that also occurs in a document with a smaller id is removed.

Seeds: of the shorter word runs inside a window, the one with the least hash is
the window's anchor (winnowing).  Equal windows have equal anchors, so
documents can only share a window if they share an anchor, and one anchor
stands for a stretch of consecutive windows.

Extension: where two documents agree on an anchor's whole stretch, a hash of
the stretch settles all its windows at once.  Where they agree on the anchor
only, as at the ends of a repeat, the windows of the stretch are compared one
by one.  Joined together, the repeated windows are the maximal repeats.

Anchors and windows are compared by the least document id that holds them, so
a passage that many documents share costs one row for each, not one for each
pair.  Null ids count as greater than all others; null texts have no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.llm.batches import limit_batch_bytes
from pagecast.llm.word_hashes import Words, mix_bits, text_batches
from pagecast.session import shared_dir

WINDOW = 50
ANCHOR = 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LAST_ID = (1 << 63) - 1


def _stretches(words: Words) -> pd.DataFrame:
    """Text, anchor, whole (hash of the stretch), first and last window of each stretch."""
    runs = np.arange(max(0, len(words.sums) - ANCHOR))
    starts = runs[:max(0, len(runs) - (WINDOW - ANCHOR))]
    text = np.searchsorted(words.firsts, starts, side="right") - 1
    inside = starts + WINDOW <= words.firsts[np.minimum(text + 1, len(words.firsts) - 1)]
    hashes = words.hashes(runs, runs + ANCHOR)
    least = (sliding_window_view(hashes, WINDOW - ANCHOR + 1).argmin(axis=1)
             if len(starts) else starts)
    starts, text, anchors = starts[inside], text[inside], (starts + least)[inside]
    begins = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    ends = np.append(begins[1:], len(starts))[:len(begins)] - 1
    first, last, anchor = starts[begins], starts[ends], anchors[begins]
    whole = mix_bits(words.hashes(first, last + WINDOW) + (anchor - first).astype(np.uint64))
    base = words.firsts[text[begins]]
    return pd.DataFrame({
        "text": text[begins], "anchor": hashes[anchor].view(np.int64), "whole": whole.view(np.int64),
        "first": first - base, "last": last - base})


def _find_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in text_batches(frame):
            found = _stretches(Words.of(part["text"].tolist()))
            at = found.pop("text").to_numpy()
            yield found.assign(doc=part["doc"].to_numpy()[at], row=part["row"].to_numpy()[at])


def _find_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of the stretches listed with each text."""
    for frame in frames:
        for part in text_batches(frame):
            words = Words.of(part["text"].tolist())
            for base, row in zip(words.firsts, part.itertuples()):
                listed = np.array([(s["first"], s["last"], s["anchor"]) for s in row.stretches],
                                  np.int64)
                sizes = listed[:, 1] - listed[:, 0] + 1
                steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = np.repeat(listed[:, 0], sizes) + steps
                yield pd.DataFrame({
                    "anchor": np.repeat(listed[:, 2], sizes),
                    "window": words.hashes(base + at, base + at + WINDOW).view(np.int64),
                    "doc": row.doc, "row": row.row, "first": at})


def _without(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Words outside the repeated windows, joined by one space."""
    out = []
    for text, found in zip(texts, repeats.to_pylist()):
        words = _WORD.findall(text.as_py() or "")
        covered = np.zeros(len(words) + 1, np.int64)
        for repeat in found or ():
            covered[repeat["first"]] += 1
            covered[repeat["last"] + WINDOW] -= 1
        kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
        if len(kept) < len(words):
            words, total = [words[i] for i in kept], len(words)
        else:
            total = len(words)
        out.append({"n_words": total, "n_removed": total - len(words), "text": " ".join(words)})
    return pa.array(out, pa.struct(
        [("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_words, n_removed and the text that is left of each document."""
    shared_dir(limit_batch_bytes(docs.sparkSession))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row"),
                       text.alias("text"))
    doc = F.coalesce(F.col("id").cast("long"), F.lit(_LAST_ID)).alias("doc")
    stretches = rows.select(doc, "row", "text").mapInPandas(
        _find_stretches, "anchor long, whole long, first int, last int, doc long, row long")

    shared = (stretches.groupBy("anchor").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
              .where("least < most").select("anchor"))
    seeds = stretches.join(shared, "anchor").checkpoint()

    wholes = seeds.groupBy("anchor", "whole").agg(F.min("doc").alias("holder"))
    several = wholes.groupBy("anchor").agg(F.count("*").alias("wholes")).where("wholes > 1")
    held = seeds.join(wholes, ["anchor", "whole"])
    repeated = held.where("holder < doc").select("row", "first", "last")

    # Among equal stretches, the one in the least document stands for all.
    open_ends = (held.where("holder = doc").join(several, "anchor", "left_semi")
                 .groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor"))
                                     .alias("stretches")))
    # The last join below needs the same columns by the same key, so Spark
    # shuffles the texts once for both.
    windows = (rows.join(open_ends, "row").select(doc, "row", "text", "stretches")
               .mapInPandas(_find_windows, "anchor long, window long, doc long, row long, first int"))
    holders = (windows.groupBy("anchor", "window")
               .agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most"))
    more = (windows.join(holders, ["anchor", "window"]).where("least < doc")
            .select("row", "first", F.col("first").alias("last")))

    repeats = (repeated.union(more).groupBy("row")
               .agg(F.collect_list(F.struct("first", "last")).alias("repeats")))
    without = F.arrow_udf(_without, "struct<n_words:long,n_removed:long,text:string>")
    left = rows.join(repeats, "row", "left").select(
        "id", without("text", "repeats").alias("left"))
    return left.select(F.col("id").alias(id_col), "left.*")
