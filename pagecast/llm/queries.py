"""The operators applied to the corpus tables of one folder.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, works on every row and whole texts, and returns one
summary row per document or per result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.llm import (
    byte_bpe,
    language,
    line_templates,
    mixing,
    near_duplicates,
    periodic_runs,
    secrets,
    substrings,
    token_alignment,
    token_counts,
    vector_search,
    warc_archive,
)
from pagecast.llm.batches import limit_batch_bytes
from pagecast.session import run_dir

TOKEN_LIMIT = 4096

#: Pages come without a time of capture; records need one, the same in each run.
CAPTURE_DATE = "2024-01-01T00:00:00Z"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a hash of their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them.

    ``held_out`` marks the fifth left for judging the accuracy.
    """
    docs = _documents(spark, data_dir)
    model = language.learn_languages(
        docs.where(F.col("doc_id").isNotNull() & ~_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language.identify_language(
        spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score",
                        F.size("found.spans").alias("n_spans"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context length."""
    count = token_counts.token_counter(spark, _tokenizer("piece_bpe_32k.model"))
    counted = _documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the known forms and all spans.

    ``base_sha256`` hashes the known forms alone, to compare runs.
    """
    found = _documents(spark, data_dir).select(
        "doc_id", secrets.find_secrets(F.col("text")).alias("found"))

    def known(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(known(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KNOWN_KINDS],
        F.sha2(secrets.spans_text(known(*secrets.KNOWN_KINDS)), 256).alias("base_sha256"),
        secrets.spans_text(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and hash both."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.encode_texts(_documents(spark, data_dir), ranks, decode=True)
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10,
                               id_col="vec_id", vector_col="embedding", scale=1024)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources at weights 3, 1, 2 takes."""
    return mixing.mix(_documents(spark, data_dir))


def documents_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    cleaned = line_templates.drop_recurring_lines(_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    left = substrings.remove_repeats(_documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir)).drop("row", "class")


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """The longest run of each document, and hashes of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(
        a["length"] != b["length"], a["length"] - b["length"]).when(
        a["start"] != b["start"], b["start"] - a["start"]).otherwise(
        b["period"] - a["period"]).cast("int")), -1)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    aligned = token_alignment.align_tokens(
        _documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    hashed = aligned.withColumn("groups_sha256", F.when(
        F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return token_alignment.score_links(hashed).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new archive, and list the records read back from it."""
    path = run_dir(spark, "warc")
    warc_archive.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path, CAPTURE_DATE)
    return warc_archive.read_archive(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"))
