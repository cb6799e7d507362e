"""Near-duplicate documents by a Jaccard join on word n-grams.

Two texts are linked if their sets of NGRAM-word runs have a Jaccard similarity
of THRESHOLD or more.

1. Texts with equal sets are one node, so copies are never compared.
2. MinHash signatures are cut into bands; nodes that agree on a band share a
   bucket.  :func:`choose_bands` sets the numbers of bands and rows so that a
   pair at the threshold shares a bucket with the target probability.
3. Nodes of a bucket are first compared with its least and its greatest node
   only, and verified on their full sets.  In a bucket of near copies this
   links them all at the cost of two pairs each.
4. Nodes of a bucket that are still outside its largest group are compared with
   all its nodes, block by block.  A task gets two blocks of sets and returns
   one link for each node and group that it finds.  Now all groups that a link
   can join are joined; a class holds all documents connected by links.
5. Links never leave a class, so the links of a node are counted by comparing all
   nodes of its class, again block by block.  Only counts are returned, so no
   class is expanded into rows of pairs.

Texts shorter than NGRAM words have one run, the whole text.  Null texts and
texts without words are in no class but their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.llm.batches import finished_shuffles_removed, limit_batch_bytes
from pagecast.llm.components import connected_components
from pagecast.llm.word_hashes import Words, mix_bits, text_batches
from pagecast.session import shared_dir

NGRAM = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
MAX_HASHES = 64

#: Blocks of sets that are compared with each other hold about this much.
BLOCK_NODES = 2048
BLOCK_BYTES = 4_000_000

#: Different n-grams that are counted in one matrix product.
COUNTED = 2048


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band with the most rows (fewest false candidates) in the budget."""
    options = []
    for rows in range(1, max_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))
        if bands * rows <= max_hashes:
            options.append((bands, rows))
    return options[-1]


def ngram_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted hashes of the different n-grams of each text."""
    words = Words.of(texts)
    out = []
    for begin, end in zip(words.firsts, words.firsts[1:]):
        starts = np.arange(begin, max(end - NGRAM, begin) + 1) if end > begin else np.arange(0)
        out.append(np.unique(words.hashes(starts, np.minimum(starts + NGRAM, end))))
    return out


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature."""
    seeds = mix_bits(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for part in np.array_split(ngrams, -(-len(ngrams) // 4096)):
        np.minimum(least, ((part ^ (part >> np.uint64(29))) * seeds[:, None]).min(axis=1), out=least)
    powers = mix_bits(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    return mix_bits((mix_bits(least).reshape(bands, rows) * powers).sum(axis=1, dtype=np.uint64)
                    + np.arange(bands, dtype=np.uint64))


def _signatures(bands: int, rows: int):
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in text_batches(frame):
                found = [(row, int(mix_bits(np.uint64(len(s)) + s.sum(keepdims=True)).view(np.int64)[0]),
                          band_hashes(s, bands, rows).view(np.int64))
                         for row, s in zip(part["row"], ngram_sets(part["text"].tolist())) if len(s)]
                yield pd.DataFrame(found, columns=["row", "node", "buckets"])
    return sign


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in text_batches(frame):
            yield pd.DataFrame({"node": part["node"], "ngrams": [
                s.tobytes() for s in ngram_sets(part["text"].tolist())]})


def _similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        keep = []
        for a, b in zip(frame["a_ngrams"], frame["b_ngrams"]):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            least, most = sorted((len(a), len(b)))
            common = (len(np.intersect1d(a, b, assume_unique=True))
                      if least >= THRESHOLD * most else 0)
            keep.append(common >= THRESHOLD * (least + most - common))
        yield frame.loc[keep, ["a", "b"]]


def _columns_of(sets: list[np.ndarray], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sets hold a shared n-gram: its place in ``shared``, ascending, and the set."""
    ngrams = np.concatenate(sets)
    at = np.minimum(np.searchsorted(shared, ngrams), len(shared) - 1)
    found = shared[at] == ngrams
    at, owner = at[found], np.repeat(np.arange(len(sets)), [len(x) for x in sets])[found]
    order = np.argsort(at, kind="stable")
    return at[order], owner[order]


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of two lists of sets."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    if not len(shared):
        return counts
    sides = [(len(side), *_columns_of(side, shared)) for side in (left, right)]
    for first in range(0, len(shared), COUNTED):
        holds = []
        for n, at, owner in sides:
            begin, end = np.searchsorted(at, (first, first + COUNTED))
            matrix = np.zeros((n, COUNTED), np.float32)
            matrix[owner[begin:end], at[begin:end] - first] = 1
            holds.append(matrix)
        counts += holds[0] @ holds[1].T
    return counts


def _similar_pairs(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Which pairs of two lists of sets reach the threshold."""
    left, right = ([np.frombuffer(x, np.uint64) for x in side] for side in (left, right))
    common = _common_counts(left, right)
    sizes = np.array([len(x) for x in left])[:, None] + [len(x) for x in right]
    return common >= THRESHOLD * (sizes - common)


def _links_between_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            similar = _similar_pairs(row.a_ngrams, row.b_ngrams)
            similar &= row.a_groups[:, None] != row.b_groups
            i, j = np.nonzero(similar)
            yield pd.DataFrame({"a": row.a_nodes[i], "b": row.b_nodes[j],
                                "group": row.b_groups[j]}).drop_duplicates(["a", "group"])[["a", "b"]]


def _block_count(nodes: Column) -> Column:
    """Blocks for a number of nodes whose sets have the sum of ``bytes``."""
    return F.greatest(F.ceil(nodes / BLOCK_NODES),
                      F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("blocks")


def _block_pairs(a: DataFrame, b: DataFrame, key: str, first: Column | None,
                 columns: dict[str, str]) -> DataFrame:
    """Blocks of the nodes in ``a`` beside blocks of those in ``b`` with the same key.

    Nodes are dealt out once, by key and block of ``b``, so a large group is shared
    by as many tasks as it has blocks.  Comparing takes longer than the size of the
    blocks suggests, so the number of tasks is set and not left to be lowered.
    ``first`` is the least block of ``b`` that a block of ``a`` meets, all by default.
    """
    tasks, keys = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions")), [key, "b_block"]
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    if first is None:
        first = F.lit(0).cast("long")
    a = a.withColumn("a_block", own).withColumn(
        "b_block", F.explode(F.sequence(first, F.col("blocks") - 1)))

    def listed(rows: DataFrame, side: str, blocks: list[str]) -> DataFrame:
        nodes = rows.repartition(tasks, *keys).groupBy(*blocks).agg(
            F.collect_list(F.struct(*columns)).alias("nodes"))
        return nodes.select(*blocks, *[F.col("nodes")[c].alias(f"{side}_{name}")
                                       for c, name in columns.items()])

    return listed(a, "a", [*keys, "a_block"]).join(
        listed(b.withColumn("b_block", own), "b", keys), keys)


def _links_between_groups(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links from nodes outside the largest group of their bucket to other groups in it.

    ``placed`` has rows (bucket, node, component, bytes).
    """
    groups = placed.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    mixed = (groups.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"),
        F.sum("n").alias("nodes"), _block_count(F.sum("n")))
        # With up to three nodes, all pairs have been compared by way of the least and greatest.
        .where("groups > 1 AND nodes > 3"))
    members = placed.join(mixed, "bucket").join(sets, "node")
    columns = {"node": "nodes", "component": "groups", "ngrams": "ngrams"}
    apart = members.where("component <> largest.component")
    return (_block_pairs(apart, members, "bucket", None, columns)
            .mapInPandas(_links_between_blocks, "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _count_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            similar = _similar_pairs(row.a_ngrams, row.b_ngrams)
            if row.a_block == row.b_block:
                yield pd.DataFrame({"node": row.a_nodes, "n_links": similar.sum(axis=1) - 1})
            else:
                yield pd.DataFrame({"node": np.append(row.a_nodes, row.b_nodes),
                                    "n_links": np.append(similar.sum(axis=1), similar.sum(axis=0))})


def _link_counts(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (node, n_links): the similar nodes of each node in its class.

    ``classes`` has rows (node, component).
    """
    sized = classes.join(sets.withColumn("bytes", F.octet_length("ngrams")), "node")
    members = sized.join(sized.groupBy("component").agg(_block_count(F.count("*"))), "component")
    return (_block_pairs(members, members, "component", F.col("a_block"),
                         {"node": "nodes", "ngrams": "ngrams"})
            .mapInPandas(_count_links, "node long, n_links long")
            .groupBy("node").agg(F.sum("n_links").alias("n_links")))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that reach the threshold on their full sets."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    joined = pairs.distinct()
    for side in ("a", "b"):
        joined = joined.join(sets.select(F.col("node").alias(side),
                                         F.col("ngrams").alias(f"{side}_ngrams")), side)
    return joined.mapInPandas(_similar, "a long, b long")


def row_hash(id_col: str, text_col: str) -> Column:
    """A hash of id and text, for rows whose id may repeat or be null."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``row``, ``class``, class_id and n_links.

    ``row`` is :func:`row_hash`; ``class`` is equal in a class and nowhere else.
    class_id is the least id in the class (ids may repeat); n_links counts the
    links between the row's text and different ones.
    """
    shared_dir(limit_batch_bytes(docs.sparkSession))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), row_hash(id_col, text_col).alias("row"),
                       text.alias("text"))
    with finished_shuffles_removed(docs.sparkSession):
        signed = (rows.select("row", "text").mapInPandas(
            _signatures(*choose_bands(THRESHOLD, TARGET_RECALL)),
            "row long, node long, buckets array<long>").dropDuplicates(["row"]).checkpoint())
        nodes = signed.groupBy("node").agg(F.min("row").alias("row"), F.first("buckets").alias("buckets"))
        members = nodes.select("node", "row", F.explode("buckets").alias("bucket"))
        ends = (members.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"))
                .where("least < most"))
        met = members.join(ends, "bucket").checkpoint()

        compared = met.select("node", "row").distinct()
        sets = (rows.select("row", "text").join(compared, "row").select("node", "text")
                .dropDuplicates(["node"]).mapInPandas(_sets, "node long, ngrams binary").checkpoint())
        links = _verified(met.select(F.col("node").alias("a"), F.explode(F.array("least", "most"))
                                     .alias("b")), sets).checkpoint()

        groups = connected_components(links)
        sizes = sets.select("node", F.octet_length("ngrams").alias("bytes"))
        placed = (met.select("bucket", "node").join(sizes, "node").join(groups, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
        more = _links_between_groups(placed, sets).checkpoint()

        groups = connected_components(links.union(more))
    degrees = _link_counts(groups, sets)
    labelled = (signed.select("row", "node").join(groups, "node", "left")
                .join(degrees, "node", "left")
                .select("row", F.coalesce("component", "node").alias("component"), "n_links"))
    out = rows.select("id", "row").join(labelled, "row", "left")
    least = (out.where("component is not null").groupBy("component")
             .agg(F.min("id").alias("class_id")))
    return out.join(least, "component", "left").select(
        F.col("id").alias(id_col), "row", F.coalesce("component", "row").alias("class"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
