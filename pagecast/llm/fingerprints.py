"""Fingerprints of texts that can be added, subtracted and compared.

A text is the multiset of its passages: paragraphs, cut again after each
sentence, and long sentences cut into phrases.  Each passage hashes to a wide vector of LANES signs, +1 or -1.  The
text's vector is their sum, lane by lane, modulo MODULUS.

* The order of passages has no effect, and equal texts have equal vectors.
* Inserting or deleting a passage adds or subtracts its vector, so a
  fingerprint follows an edit without a look at the rest of the text.
* Signs of different passages are independent, so the cosine of two vectors
  estimates which share of their passages two texts have in common.

Sums stay far below MODULUS, as signs cancel out, so a lane above half of it
stands for a negative sum.  An empty or null text has the vector of zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
MODULUS = 1 << 16

#: Ends a passage: line breaks, white space after a full stop or similar, and
#: the full stops of scripts that put no space after them.
_PASSAGE_END = r"\n+|(?<=[.!?])\s+|(?<=[。！？।؟۔])\s*"

#: Passages of more characters than this are cut again, after commas and the
#: like and after words of five characters: places that move along with the text.
LONG_PASSAGE = 200
_PHRASE_END = r"(?<=[,;:，、；：،])\s*|(?<=\s\S{5})\s+"

# Two lanes are counted in one number, as its lower and its upper half.
_HALF = 32
_PAIR = (1 << _HALF) + 1


def text_key(text: Column) -> Column:
    """A key that equal texts share; null counts as empty."""
    plain = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b"))


def fingerprint_texts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row (key, lanes) per different text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    short = F.flatten(F.transform(F.split(text, _PASSAGE_END), lambda passage: F.when(
        F.length(passage) > LONG_PASSAGE, F.split(passage, _PHRASE_END)).otherwise(F.array(passage))))
    passages = texts.select(text_key(text).alias("key"), F.posexplode(short).alias("at", "passage"))
    hashed = passages.select(
        "key", (F.col("at") == 0).cast("long").alias("first"),
        (F.col("passage") != "").cast("long").alias("one"),
        *[F.when(F.col("passage") != "", F.xxhash64(F.lit(seed), "passage")).otherwise(F.lit(0))
          .alias(f"h{seed}") for seed in range(LANES // 64)])
    sums = hashed.groupBy("key").agg(
        F.sum("first").alias("texts"), F.sum("one").alias("passages"),
        *[F.sum(F.shiftright(f"h{seed}", bit).bitwiseAND(_PAIR)).alias(f"s{seed}_{bit}")
          for seed in range(LANES // 64) for bit in range(_HALF)])
    # A text that occurs several times has been summed as often.
    ones = [half for seed in range(LANES // 64) for bit in range(_HALF)
            for half in (F.col(f"s{seed}_{bit}").bitwiseAND((1 << _HALF) - 1),
                         F.shiftrightunsigned(f"s{seed}_{bit}", _HALF))]
    return sums.select("key", F.transform(F.array(*ones), lambda n: F.pmod(
        ((n * 2 - F.col("passages")) / F.col("texts")).cast("long"), F.lit(MODULUS))
        .cast("int")).alias("lanes"))


def combine(lanes: Column, other: Column, sign: int = 1) -> Column:
    """Fingerprint after inserting (1) or deleting (-1) the passages of ``other``."""
    return F.zip_with(lanes, other, lambda a, b: F.pmod(a + b * sign, F.lit(MODULUS)))


def as_text(lanes: Column) -> Column:
    """The vector as hexadecimal text, four digits a lane."""
    return F.array_join(F.transform(lanes, lambda n: F.lpad(F.lower(F.hex(n)), 4, "0")), "")


def likeness(lanes: Column, other: Column) -> Column:
    """Estimated share of common passages: 1 for equal vectors, 0 for unrelated texts."""

    def dot(a: Column, b: Column) -> Column:
        half = MODULUS // 2
        products = F.zip_with(a, b, lambda x, y: (
            (F.pmod(x + half, F.lit(MODULUS)) - half) * (F.pmod(y + half, F.lit(MODULUS)) - half))
            .cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    size = F.sqrt(dot(lanes, lanes) * dot(other, other))
    return (F.when(lanes == other, F.lit(1.0)).when(size == 0, F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(lanes, other) / size))))


def compare_texts(rows: DataFrame, text_col: str, other_cols: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and compare it with others.

    ``other_cols`` maps columns to what their results are called.  A column
    holds texts, or keys of texts (see :func:`text_key`) of ``text_col`` in any
    row.  Adds ``fingerprint``, and ``<name>_fingerprint`` and ``near_<name>``
    for each; the texts are dropped.
    """
    is_text = {c: dict(rows.dtypes)[c] == "string" for c in (text_col, *other_cols)}
    sources = F.array(*[F.coalesce(F.col(c), F.lit("")) for c, yes in is_text.items() if yes])
    known = fingerprint_texts(rows.select(F.explode(sources).alias("text")))
    out = rows.select(
        *[c for c in rows.columns if c not in is_text],
        *[(text_key(F.col(c)) if yes else F.col(c)).alias(f"_{c}") for c, yes in is_text.items()])
    for c in is_text:
        out = out.join(known.select(F.col("key").alias(f"_{c}"), F.col("lanes").alias(f"_{c}_lanes")),
                       f"_{c}", "left").drop(f"_{c}")
    own = F.col(f"_{text_col}_lanes")
    return out.select(
        *[c for c in rows.columns if c not in is_text], as_text(own).alias("fingerprint"),
        *[column for c, name in other_cols.items() for column in (
            as_text(F.col(f"_{c}_lanes")).alias(f"{name}_fingerprint"),
            likeness(own, F.col(f"_{c}_lanes")).alias(f"near_{name}"))])
