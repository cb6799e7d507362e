"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns token ids.  :func:`run` applies them to
the documents table of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.llm import byte_bpe, language, line_templates, mixing, near_duplicates
from pagecast.llm.batches import finished_shuffles_removed, limit_plan_text
from pagecast.session import shared_dir

#: A document stays if known languages together hold at least this share of its letters.
MIN_LANGUAGE_SHARE = 0.5

RANKS = "byte_bpe_multi_50k.tiktoken"


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars (where there is one) fitted to the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its key, so that no names can clash."""
    return docs.select(near_duplicates.row_hash("doc_id", "text").alias("row"),
                       F.struct("*").alias("doc"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in languages that the labels teach; others and those without letters go.

    Without any label there is nothing to judge by, and all documents stay.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("doc"), language.identify_language(
        spark, model, F.col("text")).alias("found"))
    return found.where((F.col("found.lang") != language.UNKNOWN)
                       & (F.col("found.known") >= MIN_LANGUAGE_SHARE)).select("doc.*")


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts; null texts stay null."""
    return _with_text(line_templates.drop_recurring_lines(docs), docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates.

    A document without words is a class of its own; of repeated rows one stays.
    """
    found = near_duplicates.near_duplicates(docs)
    first = (found.groupBy("class").agg(F.min(F.struct("doc_id", "row")).alias("first"))
             .select(F.col("first.row").alias("row")))
    return (_keyed(docs).join(first, "row", "left_semi").dropDuplicates(["row"])
            .select("doc.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents as the mix of sources asks.

    A document appears as often as the mix takes its words, rounded; one without words goes.
    """
    keyed = _keyed(docs)
    turns = (mixing.mix(keyed.select("row", "doc.text", "doc.source"), id_col="row")
             .where("size > 0").groupBy("row")
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("turns"))
             .where("turns > 0"))
    return (keyed.join(turns, "row")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("turns"))))
            .select("doc.*"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    keyed = docs.select(F.struct("doc_id", F.sha2("text", 256).alias("sha256")).alias("doc"), "text")
    coded = byte_bpe.encode_texts(keyed, ranks, id_col="doc", decode=True)
    return coded.select(
        "doc.doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.sha2("decoded", 256) == F.coalesce("doc.sha256", F.sha2(F.lit(""), 256))).alias("decodes"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_recurring_lines),
    ("n-gram Jaccard join", one_of_each_class),
    ("mixing sources to target weights", mixed_sources),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn; each one's result is stored before the next reads it."""
    limit_plan_text(spark)
    shared_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        with finished_shuffles_removed(spark):
            docs = stage(spark, docs, sf_dir).checkpoint()
    return STAGES[-1][1](spark, docs, sf_dir)
