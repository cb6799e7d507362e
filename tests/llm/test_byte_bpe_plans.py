"""The ranks are large, so the driver should hold and describe them seldom."""

from __future__ import annotations

from pagecast.llm import byte_bpe


def test_ranks_are_made_once_and_stay_out_of_plans_with_shuffles(spark, monkeypatch, capsys):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b" ab": 257}
    docs = spark.createDataFrame([(1, "ab abc"), (2, None), (3, "cab ab")], "doc_id long, text string")
    tables, plans = [], []
    table, to_arrow = byte_bpe.rank_table, type(docs).toArrow

    def counted(given):
        tables.append(given)
        return table(given)

    def described(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return to_arrow(df)

    monkeypatch.setattr(byte_bpe, "rank_table", counted)
    monkeypatch.setattr(type(docs), "toArrow", described)
    coded = byte_bpe.encode_texts(docs, ranks, decode=True)
    found = {row["doc_id"]: bytes(row["decoded"]).decode() for row in coded.collect()}
    assert found == {1: "ab abc", 2: "", 3: "cab ab"}
    assert len(tables) == 1
    assert len(plans) == 1 and "Exchange" not in plans[0]
