"""Byte-level BPE: whole texts to token ids and back.

Texts split into words by the vocabulary's pattern, and equal words get equal
tokens.  So each block of texts lists its distinct words once; Spark's
higher-order functions merge these words' bytes, and the ids are put back in
the order of the text.  All steps run in one stage: no text is shuffled, and no
table of all words is held anywhere.

Most words of a text are common ones.  The distinct words of at most
COMMON_FROM_DOCS documents are merged once, in the same way, and their ids sent
to all tasks, so that blocks merge only the words that are missing there.  This
saves time and has no effect on the result.

The merge is a fold over a word.  Its state is the list of places where the
tokens start, at first every byte.  Each step looks up the rank of every two
neighbours joined, and removes the start between the pair of lowest rank,
until no pair has a rank.  Ranks come from a literal: an array of small maps,
in which a hash of the bytes names the map to look in (a lookup in one large
map would walk through all of it).  Bytes are written in hex, two digits each.

The fold looks at the whole word in each step, so the few words beyond
MAX_FOLD_BYTES (such as a page of letters without a space) are merged in the
splitting step, with a heap.

Token ids are packed as little-endian unsigned 32-bit integers.  Null and
empty texts have no tokens.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pagecast.llm.batches import limit_batch_bytes, limit_plan_text
from pagecast.session import shared_dir

#: Splits texts into the words that are encoded separately.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

BLOCK_BYTES = 2_000_000
COMMON_FROM_DOCS = 8_000
MAX_FOLD_BYTES = 64

_MAPS = 1 << 15
_PLACES = 1 << 20  # a rank times this, plus a place in the word, is one number

_WORDS_TYPE = "struct<word:binary,ids:array<int>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file with lines of base64 token and rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in file if line.strip())}


def rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal, some megabytes large: make it once for all plans of a job."""
    maps: list[dict[str, int]] = [{} for _ in range(_MAPS)]
    for token, rank in ranks.items():
        key = token.hex().upper()
        maps[zlib.crc32(key.encode()) % _MAPS][key] = rank
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,bigint>>")


def with_ranks(literal: Column, body: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``body`` gets a column function: bytes in hex to rank, null for bytes that are no token.

    The literal of :func:`rank_table` stands in the plan once, however often ``body``
    looks up a rank.
    """
    def rank_of(table: Column, token: Column) -> Column:
        place = F.crc32(token.cast("binary")).bitwiseAND(_MAPS - 1).cast("int")
        return F.get(table, place)[token]

    return F.get(F.transform(F.array(literal), lambda table: body(partial(rank_of, table))), F.lit(0))


def merge_word(word: Column, rank_of: Callable[[Column], Column]) -> Column:
    """Token ids of one word (binary, not empty), by a fold of ranked merges."""
    def fold(digits: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return rank_of(F.substring(digits, start, end - start))

        def step(starts: Column, _: Column) -> Column:
            lowest = F.array_min(F.transform(starts, lambda start, i: (
                between(start, F.get(starts, i + 2)) * _PLACES + F.get(starts, i + 1))))
            return F.coalesce(
                F.array_remove(starts, lowest.bitwiseAND(_PLACES - 1).cast("int")), starts)

        return F.aggregate(
            F.sequence(F.lit(1), F.length(word)),
            F.sequence(F.lit(1), F.length(digits) + 1, F.lit(2)), step,
            lambda starts: F.transform(
                F.slice(starts, F.lit(1), F.size(starts) - 1),
                lambda start, i: between(start, F.get(starts, i + 1)).cast("int")))

    whole = F.array_compact(F.array(rank_of(F.hex(word)).cast("int")))
    # As a lambda's argument, the hex text is made once and not in every look-up.
    folded = F.get(F.transform(F.array(F.hex(word)), fold), F.lit(0))
    return F.when(F.size(whole) > 0, whole).otherwise(folded)


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same token ids with a heap of pairs, in n log n steps."""
    size = len(word)
    ends = list(range(1, size + 1))  # end of the token that starts here
    before = list(range(-1, size))  # start of the token before
    heap = [(rank, i, i + 2) for i in range(size - 1)
            if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    alive = [True] * size + [False]
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start] if alive[start] else size
        if middle >= size or ends[middle] != end:
            continue  # one of the two tokens has changed
        alive[middle] = False
        ends[start] = end
        if end < size:
            before[end] = start
        for a, b in ((before[start], end), (start, ends[end] if end < size else size + 1)):
            if a >= 0 and b <= size and (rank := ranks.get(word[a:b])) is not None:
                heapq.heappush(heap, (rank, a, b))
    return [ranks[word[i:ends[i]]] for i in range(size) if alive[i]]


@dataclass
class _Common:
    """Words whose ids are known: the words, all ids in a row, and ids per word."""

    words: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """The words of a text in order; (?U) makes white space that of Unicode."""
    return F.regexp_extract_all(text, F.lit(f"(?U){pattern}"), F.lit(0))


def _to_merge(words: pa.Array, ranks: dict[bytes, int]) -> pa.Array:
    """Words for the fold; long ones come with their ids instead."""
    long = np.flatnonzero(pc.greater(pc.binary_length(words), MAX_FOLD_BYTES)
                          .to_numpy(zero_copy_only=False))
    ids: list[list[int] | None] = [None] * len(words)
    for i in long:
        ids[i] = merge_long_word(words[int(i)].as_py(), ranks)
    return pa.StructArray.from_arrays(
        [words, pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])


def _lists(values: np.ndarray, sizes: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The lists number ``picked``, in a row; lists lie in ``values`` by ``sizes``."""
    n = sizes[picked]
    shift = (np.cumsum(sizes) - sizes)[picked] - (np.cumsum(n) - n)
    return values[np.repeat(shift, n) + np.arange(n.sum())]


def _common_words(rows: DataFrame, merged: Callable[[Column], Column]) -> _Common:
    """The short words of at most about COMMON_FROM_DOCS documents, picked by a hash.

    They are stored before they are merged: adaptive execution describes a plan with
    shuffles over and over, and the ranks in it would fill the driver's memory.
    """
    shared_dir(rows.sparkSession)
    share = max(1, -(-rows.count() // COMMON_FROM_DOCS))
    words = (rows.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
             .select(F.explode(split_words(F.col("text"))).alias("word")).distinct()
             .select(F.col("word").cast("binary").alias("word"))
             .where(F.length("word") <= MAX_FOLD_BYTES).checkpoint())
    found = words.select("word", merged(F.col("word")).alias("ids")).toArrow().combine_chunks()
    if not found.num_rows:
        return _Common(pa.array([], pa.binary()), np.zeros(0, "<u4"), np.zeros(0, np.int64))
    ids = found["ids"].combine_chunks()
    return _Common(found["word"].combine_chunks(), ids.flatten().to_numpy().astype("<u4"),
                   ids.value_lengths().to_numpy().astype(np.int64))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text", pattern: str = WORD_PATTERN,
                 decode: bool = False) -> DataFrame:
    """The id column and ``token_ids`` (packed) of each row.

    With ``decode``, also ``decoded``: the bytes that the ids stand for.  That
    saves a Python worker per task against :func:`decode_tokens` afterwards.
    """
    context = limit_plan_text(limit_batch_bytes(docs.sparkSession, BLOCK_BYTES)).sparkContext
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_field = StructField("id", rows.schema["id"].dataType)
    literal = rank_table(ranks)
    shared = context.broadcast((ranks, _common_words(
        rows, lambda word: with_ranks(literal, partial(merge_word, word)))))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of ids, word numbers per text, and the words that are not common."""
        ranks, common = shared.value
        for batch in batches:
            sizes = np.array(batch["n_bytes"], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES, prepend=0))
            for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
                if start == end:
                    continue
                block = batch.slice(start, end - start)
                coded = block["words"].flatten().cast(pa.binary()).dictionary_encode()
                known = pc.index_in(coded.dictionary, value_set=common.words)
                numbers = np.array(known.fill_null(-1), np.int64)
                missing = np.flatnonzero(numbers < 0)
                numbers[missing] = len(common.words) + np.arange(len(missing))
                places = numbers[np.array(coded.indices, np.int64)].astype(np.int32)
                ends = np.cumsum(np.array(block["words"].value_lengths(), np.int64))
                new_words = _to_merge(coded.dictionary.take(pa.array(missing)), ranks)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block["id"]),
                    pa.array([places.tobytes()], pa.binary()), pa.array([ends.tolist()]),
                    pa.ListArray.from_arrays(pa.array([0, len(new_words)], pa.int32()), new_words),
                ], ["ids", "places", "ends", "words"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Token ids per text, from the ids of common and newly merged words."""
        ranks, common = shared.value
        pieces = token_bytes(ranks) if decode else {}
        for batch in batches:
            for row in range(batch.num_rows):
                merged = batch["merged"][row].values
                tokens = np.append(common.ids, merged.flatten().to_numpy().astype("<u4"))
                sizes = np.append(common.sizes, merged.value_lengths().to_numpy())
                places = np.frombuffer(batch["places"][row].as_buffer(), np.int32)
                ends = np.append(0, np.cumsum(sizes[places]))[np.array(batch["ends"][row].values)]
                packed = _lists(tokens, sizes, places).tobytes()
                texts = [packed[4 * a:4 * b] for a, b in zip([0, *ends], ends)]
                columns = {"id": batch["ids"][row].values, "token_ids": pa.array(texts, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(
                        (join_pieces(ids, pieces) for ids in texts), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    id_type = id_field.dataType.simpleString()
    blocks = rows.select("id", F.octet_length("text").alias("n_bytes"),
                         split_words(F.col("text"), pattern).alias("words")).mapInArrow(
        number, f"ids array<{id_type}>, places binary, ends array<long>, words array<{_WORDS_TYPE}>")
    merged = blocks.select("ids", "places", "ends", with_ranks(
        literal, lambda rank_of: F.transform("words", lambda w: F.coalesce(
            w["ids"], merge_word(w["word"], rank_of)))).alias("merged"))
    results = ["token_ids", "decoded"] if decode else ["token_ids"]
    return merged.mapInArrow(join, StructType([
        id_field, *[StructField(name, BinaryType()) for name in results]
    ])).withColumnRenamed("id", id_col)


def token_bytes(ranks: dict[bytes, int]) -> dict[int, bytes]:
    """The bytes of each token id."""
    return {rank: token for token, rank in ranks.items()}


def join_pieces(token_ids: bytes, pieces: dict[int, bytes]) -> bytes:
    """Concatenate the bytes of packed token ids."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(token_ids, "<u4").tolist()))


def decode_tokens(spark: SparkSession, token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes (binary) that packed token ids stand for."""
    shared = spark.sparkContext.broadcast(token_bytes(ranks))

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([None if ids is None else join_pieces(ids, shared.value)
                         for ids in packed.to_pylist()], pa.binary())

    return decode(token_ids)
