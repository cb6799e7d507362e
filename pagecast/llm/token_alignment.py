"""How two tokenizers cut the same texts.

Tokenizer A (byte-level BPE) encodes a space and the text, tokenizer B (a
sentencepiece model) the text, before which it puts that space itself.  The
byte offsets where tokens of both end cut a text into groups, the smallest
stretches that both write with whole tokens.  A link is a pair of an A and a B
token that end together.

:func:`align_tokens` merges the two sorted lists of ends along merge paths:
a binary search on evenly spaced diagonals cuts the merge into pieces of equal
work that need nothing from each other, however the tokens are spread over
texts.  Each piece gives the overlaps of its tokens; a running count of the
shared ends joins what lies on both sides of a piece's edge to groups.

:func:`score_links` counts for each pair of ids how often the corpus links them.

A text without tokens on either side has no groups and no links: null and empty
texts, and those of which a tokenizer changes or loses bytes (sentencepiece
turns the sign U+2581 into a space, for example).  Repeated rows are each
returned, and a null id is an id like others.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pagecast.llm.batches import limit_batch_bytes
from pagecast.llm.byte_bpe import WORD_PATTERN
from pagecast.session import run_dir

#: Texts are encoded in batches of about so many bytes.
BATCH_BYTES = 1_000_000

#: Token ends merged in one piece.
PIECE_ENDS = 1 << 16

#: Links sent to all tasks: the most frequent ones, 24 bytes each.
FREQUENT_LINKS = 100_000

#: In longer white space than this, the pattern of the fast encoder runs out of stack.
MAX_GAP = 50_000

_GAP = re.compile(r"\s{100,}")


class Tokenizer(NamedTuple):
    """A function from texts to their token ids, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


def byte_level_tokenizer(file: bytes) -> Tokenizer:
    """Tokenizer from the JSON file of a byte-level BPE vocabulary.

    It encodes by ranks, so ids must follow the order of the merges.
    """
    import tiktoken
    from tokenizers import Tokenizer as Tokenizers

    model = json.loads(file)["model"]
    vocabulary = sorted(model["vocab"].items(), key=lambda entry: entry[1])
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [token for token, _ in vocabulary[-len(merges):]] != merges:
        raise ValueError("token ids are not in the order of the merges")
    # Bytes that are no visible Latin-1 sign are written as the signs from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    pieces = [bytes(map(byte_of.__getitem__, token)) for token, _ in vocabulary]
    ranks = {piece: rank for piece, (_, rank) in zip(pieces, vocabulary)}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})

    def encode(text: str) -> list[int]:
        if max(map(len, _GAP.findall(text)), default=0) < MAX_GAP:
            return encoding.encode_ordinary(text)
        slow = Tokenizers.from_buffer(file)
        slow.encode_special_tokens = True
        return slow.encode(text, add_special_tokens=False).ids

    return Tokenizer(lambda texts: [encode(" " + text) for text in texts], pieces)


def sentencepiece_tokenizer(file: bytes) -> Tokenizer:
    """Tokenizer from a sentencepiece model that puts a space before a text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(i)
              else piece.replace("▁", " ").encode()
              for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


def merge_paths(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> np.ndarray:
    """Cuts of a merge of two sorted lists into pieces of ``piece`` steps.

    Row k says how many ends of ``a`` and of ``b`` lie before piece k.  Ends
    shared by both lists are never cut apart.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(diagonals), bool)
        taken[open_] = a[middle[open_]] <= b[diagonals[open_] - 1 - middle[open_]]
        low = np.where(open_ & taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    i, j = low, diagonals - low
    inside = np.flatnonzero((i > 0) & (j < len(b)))
    j[inside] += a[i[inside] - 1] == b[j[inside]]
    return np.stack([i, j], axis=1)


@dataclass
class Overlaps:
    """Pairs of places in the lists of A and B whose tokens share bytes."""

    a: np.ndarray
    b: np.ndarray
    end_together: np.ndarray


def piece_overlaps(a: np.ndarray, b: np.ndarray, start: np.ndarray, end: np.ndarray) -> Overlaps:
    """Overlaps that end within one piece of the merge of two lists of ends.

    A token at the edge may overlap the first one behind the piece.
    """
    (i0, j0), (i1, j1) = start, end
    part_a, part_b = a[i0:i1], b[j0:j1]
    at_b = np.searchsorted(part_b, part_a)
    shared = np.zeros(len(part_a), bool)
    within = at_b < len(part_b)
    shared[within] = part_b[at_b[within]] == part_a[within]
    only_b = np.ones(len(part_b), bool)
    only_b[at_b[shared]] = False
    rest = np.flatnonzero(only_b)
    return Overlaps(np.concatenate([i0 + np.arange(len(part_a)),
                                    i0 + np.searchsorted(part_a, part_b[rest])]),
                    np.concatenate([j0 + at_b, j0 + rest]),
                    np.concatenate([shared, np.zeros(len(rest), bool)]))


def linked_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the ends that both lists share, in order."""
    cuts = merge_paths(a, b, piece)
    found = [piece_overlaps(a, b, start, end) for start, end in zip(cuts, cuts[1:])]
    none = np.zeros(0, np.int64)
    return (np.concatenate([none, *[o.a[o.end_together] for o in found]]),
            np.concatenate([none, *[o.b[o.end_together] for o in found]]))


def _groups_before(linked: np.ndarray, size: int) -> np.ndarray:
    """For each token, how many groups end before it."""
    ends = np.zeros(size + 1, np.int64)
    ends[linked + 1] = 1
    return np.cumsum(ends)[:size]


class _Side:
    """Tokens of several texts in a row, and ids written as text."""

    def __init__(self, tokenizer: Tokenizer, last_mark: str):
        self.tokenizer = tokenizer
        self.sizes = np.array([len(p) for p in tokenizer.pieces], np.int64)
        ids = range(len(tokenizer.pieces))
        self.written = np.array([f"{i}," for i in ids] + [f"{i}{last_mark}" for i in ids], object)

    def encode(self, texts: list[str], spaced: list[bytes]) -> list[np.ndarray]:
        """Ids per text; none for a text that the tokens don't spell out."""
        pieces = self.tokenizer.pieces
        return [np.array(ids if b"".join(map(pieces.__getitem__, ids)) == text else [], np.int64)
                for ids, text in zip(self.tokenizer.encode(texts), spaced)]


def _align(texts: list[str], a: _Side, b: _Side) -> dict[str, list]:
    """Columns of :func:`align_tokens` for texts that are not empty."""
    spaced = [b" " + text.encode() for text in texts]
    ids = [a.encode(texts, spaced), b.encode(texts, spaced)]
    whole = [len(x) > 0 and len(y) > 0 for x, y in zip(*ids)]
    ids = [[x if ok else x[:0] for x, ok in zip(side, whole)] for side in ids]
    counts = [np.array([len(x) for x in side]) for side in ids]
    flat_a, flat_b = (np.concatenate(side) for side in ids)
    at_a, at_b = linked_ends(np.cumsum(a.sizes[flat_a]), np.cumsum(b.sizes[flat_b]))

    # Tokens in the order in which groups write them: those of A, then those of B.
    groups_a, groups_b = _groups_before(at_a, len(flat_a)), _groups_before(at_b, len(flat_b))
    ends_a, ends_b = np.append(at_a + 1, len(flat_a)), np.append(0, at_b + 1)
    written = np.empty(len(flat_a) + len(flat_b), object)
    last_a, last_b = np.zeros(len(flat_a), np.int64), np.zeros(len(flat_b), np.int64)
    last_a[at_a], last_b[at_b] = len(a.sizes), len(b.sizes)
    written[np.arange(len(flat_a)) + ends_b[groups_a]] = a.written[flat_a + last_a]
    written[np.arange(len(flat_b)) + ends_a[groups_b]] = b.written[flat_b + last_b]

    until_a, until_b = np.cumsum(counts[0]), np.cumsum(counts[1])
    starts, ends = (until_a - counts[0]) + (until_b - counts[1]), until_a + until_b
    owner = np.searchsorted(until_a, at_a, side="right")
    pair = flat_a[at_a] << 32 | flat_b[at_b]
    order = np.lexsort((pair, owner))
    owner, pair = owner[order], pair[order]
    first = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(pair) != 0))[:len(pair)])
    times = np.diff(np.append(first, len(pair)))
    of_text = np.searchsorted(owner[first], np.arange(len(texts) + 1))
    spans = list(zip(of_text, of_text[1:]))
    return {
        "n_a": counts[0].tolist(), "n_b": counts[1].tolist(),
        "n_groups": np.bincount(owner, minlength=len(texts)).tolist(),
        "groups": ["".join(written[s:e])[:-1] for s, e in zip(starts, ends)],
        "links": [pair[first[s:e]] for s, e in spans],
        "times": [times[s:e] for s, e in spans],
    }


_COLUMNS = [
    *[StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups")],
    StructField("groups", StringType()),
    *[StructField(name, ArrayType(LongType())) for name in ("links", "times")],
]


def align_tokens(docs: DataFrame, byte_level_path: str, sentencepiece_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of each text under two tokenizers.

    ``groups`` writes each group as the ids of A, ``|`` and those of B, with
    commas between ids and semicolons between groups.  ``links`` holds each
    linked pair once (the id of A times 2**32, plus that of B), and ``times`` how
    often the text links it.  The vocabulary files are read here and sent to
    the executors; their size does not depend on the data.
    """
    files = []
    for path in (byte_level_path, sentencepiece_path):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = limit_batch_bytes(docs.sparkSession).sparkContext.broadcast(files)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = _Side(byte_level_tokenizer(shared.value[0]), "|")
        b = _Side(sentencepiece_tokenizer(shared.value[1]), ";")
        for batch in batches:
            sizes = np.array(pc.binary_length(batch["text"]), np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES, prepend=0))
            for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
                if start < end:
                    part = batch.slice(start, end - start)
                    found = _align(part["text"].to_pylist(), a, b)
                    yield pa.RecordBatch.from_pydict({"id": part["id"], **found})

    return rows.mapInArrow(align, StructType([rows.schema["id"], *_COLUMNS])) \
        .withColumnRenamed("id", id_col)


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to aligned texts how their links fare in the whole corpus.

    The count of a linked pair of ids is the number of its links in all texts.
    ``count_sum`` adds up the counts of a text's links; ``n_best`` is the number
    of links whose count is the highest that their B id has with any A id.

    The texts are stored once, in the shared folder.  The FREQUENT_LINKS most
    frequent pairs, which nearly every text holds, are sent to all tasks; only
    the other ones are shuffled to meet their counts.
    """
    spark = aligned.sparkSession
    base = run_dir(spark, "token-links")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{base}/texts")
    texts = spark.read.parquet(f"{base}/texts")
    links = (texts.select("_row", F.explode(F.arrays_zip("links", "times")).alias("link"))
             .select("_row", F.col("link.links").alias("pair"), F.col("link.times").alias("times")))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    piece = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = (counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("highest")))
    (counts.withColumn("piece", piece).join(highest, "piece")
     .select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
     .write.parquet(f"{base}/counts"))
    scored = spark.read.parquet(f"{base}/counts")
    frequent = F.broadcast(scored.orderBy(F.desc("count"), "pair").limit(FREQUENT_LINKS))
    rare = links.join(frequent, "pair", "left_anti").join(scored, "pair")
    sums = (links.join(frequent, "pair").unionByName(rare).groupBy("_row")
            .agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return (texts.join(sums, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
