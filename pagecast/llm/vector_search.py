"""Exact top-k search by inner product over a bit-sliced index.

Vector components are quantised to integers.  A block of candidate vectors
keeps its highest component bits as bit slices: one bitmap per component and
bit, with one bit per vector.  For a query:

1. the slices are added, weighted by the query's components, with bitmap
   arithmetic (carry-save adders), which gives the bit slices of a coarse
   score for the whole block at once;
2. the rows with the k highest coarse scores are selected from the most
   significant slice downward;
3. the bits that the slices left out can raise or lower a score by a known
   amount at most.  All rows within that distance of the k-th coarse score
   are resolved exactly, so the result is exact.

Every query meets every block.  Blocks and groups of queries have fixed sizes;
only their numbers grow with the data.

Vectors that are null or hold null or non-finite components take no part.  A
query is compared with vectors of its own length only, and never with rows of
its own id.  Where a query id repeats, its least vector is the query.
Quantised components must be below 2**24 in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_GROUP_ROWS = 1024
COARSE_BITS = 5


def quantise(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if any component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * F.lit(float(scale)))))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bitmaps along the last axis, in 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., :bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


@dataclass
class BitSlicedBlock:
    """Vectors [row, component] with bit slices [component, bit, word] of their top bits."""

    ids: np.ndarray
    vectors: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        raised = vectors - vectors.min()
        dropped = max(0, int(raised.max()).bit_length() - COARSE_BITS)
        coarse = (raised >> dropped).T[:, None, :]
        bits = coarse >> np.arange(COARSE_BITS)[None, :, None] & 1
        return cls(ids, vectors, _pack(bits.astype(bool)))

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of at least the k best rows of the block, ties included."""
        others = _pack(self.ids != query_id)
        score = self._coarse_scores(query)
        kth = _kth_highest(score, others, k)
        # The bits left out of a component are worth less than one coarse step.
        slack = int(np.abs(query).sum())
        rows = _rows(_at_least(score, others, kth - slack))
        return self.ids[rows], self.vectors[rows] @ query

    def _coarse_scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bit slices of the weighted sum, from the least significant.

        A negative weight w on a slice adds as -w on the inverted slice; the
        difference is the same for every row.
        """
        weights = np.abs(query)
        turned = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        columns: list[list[np.ndarray]] = [[] for _ in range(64)]
        for bit in range(int(weights.max(initial=0)).bit_length()):
            chosen = turned[(weights >> bit & 1).astype(bool)]
            for place in range(COARSE_BITS):
                columns[bit + place].append(chosen[:, place])
        total = []
        for place in range(63):
            if not columns[place]:
                continue
            maps = np.concatenate(columns[place])
            while len(maps) > 1:
                third = -(-len(maps) // 3)
                a, b, c = maps[:third], maps[third:2 * third], maps[2 * third:]
                if len(c) < third:
                    c = np.concatenate([c, np.zeros((third - len(c), maps.shape[1]), np.uint64)])
                if len(b) < third:
                    b = np.concatenate([b, np.zeros((third - len(b), maps.shape[1]), np.uint64)])
                either = a ^ b
                columns[place + 1].append(a & b | either & c)
                maps = either ^ c
            total += [np.zeros(maps.shape[1], np.uint64)] * (place - len(total))
            total.append(maps[0] if len(maps) else np.zeros(maps.shape[1], np.uint64))
        return total


def _kth_highest(score: list[np.ndarray], among: np.ndarray, k: int) -> int:
    """The k-th highest score among the rows (the lowest, if there are fewer)."""
    wanted, value = min(k, _count(among)), 0
    for place in range(len(score) - 1, -1, -1):
        having = among & score[place]
        if (found := _count(having)) >= wanted:
            among, value = having, value | 1 << place
        else:
            among, wanted = among & ~score[place], wanted - found
    return value


def _at_least(score: list[np.ndarray], among: np.ndarray, limit: int) -> np.ndarray:
    """Rows whose score is ``limit`` or more."""
    if limit <= 0:
        return among
    above, equal = np.zeros_like(among), among
    for place in range(len(score) - 1, -1, -1):
        if limit >> place & 1:
            equal = equal & score[place]
        else:
            above, equal = above | equal & score[place], equal & ~score[place]
    return above | equal


def top_k(candidates: DataFrame, queries: DataFrame, k: int, id_col: str,
          vector_col: str, scale: int) -> DataFrame:
    """The k candidates of highest inner product for each query.

    Returns query_id, rank (from 1), vec_id and score; equal scores rank by
    the smaller vec_id.
    """

    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"),
                          quantise(F.col(vector_col), scale).alias("vector"))
                .where("id is not null and size(vector) > 0")
                .withColumn("width", F.size("vector")))

    def packed(df: DataFrame, part: str, parts: int) -> DataFrame:
        """One row per part and width: its ids and vectors as binary."""

        def pack(frame: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({
                part: frame["part"].iloc[:1], "width": frame["width"].iloc[:1],
                f"{part}_ids": [frame["id"].to_numpy(np.int64).tobytes()],
                f"{part}_vectors": [np.stack(frame["vector"]).astype(np.int64).tobytes()]})

        return (df.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .groupBy("part", "width").applyInPandas(
                    pack, f"{part} int, width int, {part}_ids binary, {part}_vectors binary"))

    wanted = usable(queries).groupBy("id", "width").agg(F.min("vector").alias("vector"))
    blocks = -(-max(1, candidates.count()) // BLOCK_ROWS)
    groups = -(-max(1, queries.count()) // QUERY_GROUP_ROWS)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                def matrix(data: bytes) -> np.ndarray:
                    return np.frombuffer(data, np.int64).reshape(-1, row.width)

                block = BitSlicedBlock.build(
                    np.frombuffer(row.block_ids, np.int64), matrix(row.block_vectors))
                for query_id, query in zip(np.frombuffer(row.asked_ids, np.int64),
                                           matrix(row.asked_vectors)):
                    ids, scores = block.top(query_id, query, k)
                    best = np.lexsort((ids, -scores))[:k]
                    yield pd.DataFrame(
                        {"query_id": query_id, "vec_id": ids[best], "score": scores[best]})

    pairs = (packed(usable(candidates), "block", blocks)
             .withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
             .join(packed(wanted, "asked", groups), ["asked", "width"])
             .repartition(F.col("block"), F.col("asked")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
