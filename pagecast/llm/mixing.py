"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end, and their
words are cut into blocks of equal size.  The mix is a row of slots, one block
each.  Slot i has the point frac(i * golden ratio) in [0, 1); the sources
divide that interval by the blocks that their targets need, so every stretch of
the schedule holds the sources in proportion.  A source's n-th slot takes its n-th block, and
starts over after the last, up to MAX_PASSES times.

Targets follow from weights: sources share ``total_share`` of all words by
weight, and no target exceeds MAX_PASSES times its source's size; what is cut
off is shared out again by weight.

All sources have one row each in one task; documents and slots never meet in
one place.  Running totals over documents or slots of a source come from sums
over SPANS ranges first, so one source may hold most rows.

The corpus is cut into about BLOCKS blocks at any size.  A source whose target is
less than SOURCE_BLOCKS of them has smaller blocks, down to one word, so that
small sources reach their targets in a large corpus too.  A null text has no
words, and a null source is a source like others.  Documents without words
are never taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagecast.session import shared_dir

BLOCKS = 500_000
SOURCE_BLOCKS = 2000
SPANS = 4096
MAX_PASSES = 2
GOLDEN = 0.6180339887498949
CELLS = 1024

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def total_before(df: DataFrame, group: str, span: str, order: Sequence[str],
                 value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group.

    ``span`` numbers ranges of the order; rows of a range meet in one task,
    rows of a group do not.
    """
    earlier = (df.groupBy(group, span).agg(F.sum(value).alias("_sum"))
               .withColumn("_base", F.coalesce(F.sum("_sum").over(
                   Window.partitionBy(group).orderBy(span)
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_sum"))
    within = (Window.partitionBy(group, span).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(earlier, [group, span])
            .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_base"))


def source_targets(sizes: DataFrame, weights: Sequence[int], total_share: float) -> DataFrame:
    """Target words per source, from one row (source, source_size) each.

    Sources take the weights in turn, ordered by name, null last.  A source
    is full if its cap is below its share of what the sources that fill up
    sooner leave.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fuller_first = Window.orderBy("fill", "number").rowsBetween(Window.unboundedPreceding, -1)
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = (sizes.withColumn("number", number)
              .withColumn("weight", F.get(F.array(*map(F.lit, weights)),
                                          F.col("number") % len(weights)).cast("double"))
              .withColumn("cap", F.col("source_size") * float(MAX_PASSES))
              .withColumn("fill", F.col("cap") / F.col("weight"))
              .withColumn("wanted", F.sum("source_size").over(everything) * total_share)
              .withColumn("weight_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(fuller_first), F.lit(0.0)))
              .withColumn("words_left", F.col("wanted")
                          - F.coalesce(F.sum("cap").over(fuller_first), F.lit(0.0)))
              .withColumn("full", F.col("fill") * F.col("weight_left") <= F.col("words_left")))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return ranked.select(
        "number", "source", "source_size",
        F.when(F.col("full"), F.col("cap"))
        .otherwise(left * F.col("weight") / open_weight).alias("target"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The source (number) of each slot and the slot's rank among that source's slots.

    Sources get slots in proportion to ``needed``.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("needed").over(everything)
    shares = (targets.where("needed > 0")
              .select("number", (F.coalesce(F.sum("needed").over(before), F.lit(0.0)) / total)
                      .alias("low"), (F.col("needed") / total).alias("share"))
              .withColumn("high", F.col("low") + F.col("share")))
    # A slot looks only at the sources that reach into the cell of its point.
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    points = (targets.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    placed = (points.join(cells, "cell").where("point >= low and point < high")
              .select("number", "slot", F.lit(1).alias("one"),
                      F.floor(F.col("slot") * SPANS / slots).alias("span")))
    return total_before(placed, "number", "span", ["slot"], "one", "rank").select(
        "number", "slot", "rank")


def mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), total_share: float = 1.5,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Words taken from each document by the mix.

    Returns the id, size, source_size, target and taken.  Documents are cut
    where a block ends, so part of one may be taken.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"))
    shared_dir(docs.sparkSession)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    words = sizes.agg(F.sum("source_size")).first()[0] or 0
    block = F.col("block_size")
    targets = (source_targets(sizes, weights, total_share)
               .withColumn("block_size", F.greatest(F.lit(1), F.least(
                   F.lit(-(-words // BLOCKS)), F.floor(F.col("target") / SOURCE_BLOCKS))))
               .withColumn("needed", F.col("target") / block))
    slots = targets.agg(F.sum("needed")).first()[0] or 0
    turns = (schedule(targets, max(1, round(slots)))
             .join(targets.select("number", F.ceil(F.col("source_size") / block).alias("blocks")),
                   "number")
             .where(F.col("rank") < F.col("blocks") * MAX_PASSES)
             .groupBy("number", (F.col("rank") % F.col("blocks")).alias("block"))
             .agg(F.count("*").alias("turns")))

    numbered = sized.join(targets.withColumnRenamed("source", "_source"),
                          F.col("source").eqNullSafe(F.col("_source")))
    placed = total_before(
        numbered.withColumn("spread", F.xxhash64("id", "size"))
        .withColumn("span", F.shiftright("spread", 52)),
        "number", "span", ["spread", "id"], "size", "start")
    # Documents without words share their start, so rows are told apart by number.
    placed = placed.withColumn("row", F.row_number().over(
        Window.partitionBy("number", "span").orderBy("spread", "id")))
    end = F.col("start") + F.col("size")
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / block), F.floor((end - 1) / block)))))
    words_in_block = (F.least(end, (F.col("block") + 1) * block)
                      - F.greatest(F.col("start"), F.col("block") * block))
    return (pieces.join(turns, ["number", "block"], "left")
            .groupBy("number", "span", "row", "id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(words_in_block * F.col("turns")), F.lit(0)).alias("taken"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken"))
