"""The stages of the corpus pipeline on small rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "row string, doc string, turns int, found string")


def test_stages_keep_clean_documents_and_clashing_columns(spark):
    clash = ("r", "d", 7, "f")
    texts = {i: " ".join(prose(i, 60)) for i in range(12)}
    rows = [(i, f"{text}\nAll rights kept {i}", "aa", None if i == 3 else f"s{i % 2}", 0, *clash)
            for i, text in texts.items()]
    rows += [rows[0], (50, rows[1][1], "aa", "s1", 0, *clash), (51, None, None, None, None, *clash),
             (52, "", "aa", "s0", 0, *clash)]
    docs = spark.createDataFrame(rows, COLUMNS)

    known = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in known.collect()) == sorted([*texts, 0, 50])
    lines = corpus_pipeline.without_recurring_lines(spark, docs, "").checkpoint()
    assert all(r["text"] == texts[r["doc_id"]] and r["n_chars"] == len(r["text"])
               for r in lines.where("doc_id < 50").collect())
    single = corpus_pipeline.one_of_each_class(spark, lines, "").checkpoint()
    assert sorted(r["doc_id"] for r in single.collect()) == [*texts, 51, 52]
    mixed = corpus_pipeline.mixed_sources(spark, single, "").checkpoint()
    assert {r["doc_id"] for r in mixed.collect()} <= set(texts) and mixed.count() >= len(texts)
    for stage in (known, lines, single, mixed):
        assert stage.columns == docs.columns
        assert {tuple(r)[5:] for r in stage.collect()} == {clash}
