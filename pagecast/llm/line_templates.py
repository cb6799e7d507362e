"""Drop lines whose template recurs across documents.

Lines are parsed down a tree of fixed depth, as log lines are: first by their
number of tokens (parted by a space), then by their leading LEADING tokens.  Tokens with a digit
and everything after the leading tokens are variable fields, so a licence line
with another year or a greeting with another name at its end has the same
template.

A template recurs if at least ``min_docs`` different documents hold it.  Copies
of a document count once, however many there are: they share all their lines,
which is a matter for document deduplication.  Two documents count as copies if
all their lines have the same templates in the same order.

Only hashes of lines are shuffled for the counts.  Lines of spaces stay
and count for nothing.  Null texts stay null, and a document of recurring lines
only keeps its row with an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEADING = 10
MIN_DOCS = 5

_LINE_BREAK = "\n"
_VARIABLE = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*"  # a token with a digit, looked at once


def template(line: Column) -> Column:
    """Hash of a line's place in the tree; null for a line without tokens."""
    line = F.trim(line)
    n_spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    leading = F.regexp_replace(F.substring_index(line, " ", LEADING), _VARIABLE, "0")
    return F.when(line != "", F.xxhash64(n_spaces, leading))


def row_key(*columns: str) -> Column:
    """A key for rows whose id may repeat or be null; equal rows share it."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"))


def recurring_templates(lines: DataFrame, min_docs: int) -> DataFrame:
    """Templates of (template, kin) rows that recur; kin is equal for copies."""
    return (lines.select("template", "kin").distinct()
            .groupBy("template").agg(F.count("*").alias("kins"))
            .where(F.col("kins") >= min_docs).select("template"))


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents with new texts, plus their n_lines and n_dropped."""
    key = row_key(id_col, text_col)
    found = docs.select(key.alias("doc"), F.transform(
        F.split(text_col, _LINE_BREAK), template).alias("templates"))
    lines = found.select(
        "doc", F.xxhash64("templates").alias("kin"),
        F.posexplode("templates").alias("line", "template")).where("template is not null")
    dropped = (lines.join(recurring_templates(lines, min_docs), "template")
               .groupBy("doc").agg(F.collect_set("line").alias("_dropped")))
    kept = F.filter(F.split(text_col, _LINE_BREAK),
                    lambda line, i: ~F.array_contains("_dropped", i))
    joined = docs.join(dropped.withColumnRenamed("doc", "_doc"), key == F.col("_doc"), "left")
    n_breaks = F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit(_LINE_BREAK), F.lit("")))
    n_dropped = F.coalesce(F.size("_dropped"), F.lit(0))
    return joined.select(
        *[c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")],
        F.when(F.col("_dropped").isNull(), F.col(text_col))
        .otherwise(F.array_join(kept, _LINE_BREAK)).alias(text_col),
        F.coalesce(n_breaks + 1, F.lit(0)).alias("n_lines"),
        n_dropped.alias("n_dropped"))
