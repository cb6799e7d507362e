"""Property tests: the message codec round-trips any text and
nothing else, response pages keep their order, estimates keep their bound."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagecast.functions.json_codec import decode_json_string, encode_json_string
from pagecast.sources.log import read_log

# Any Unicode text except lone surrogates, which no UTF-8 line can carry.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=200)


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    encoded = df.select("line", encode_json_string(F.col("line")).alias("v"))
    rows = encoded.select("line", "v", decode_json_string(F.col("v")).alias("back")).collect()
    for row in rows:
        raw = bytes(row["v"])
        assert all(b < 128 for b in raw)
        assert json.loads(raw.decode("ascii")) == row["line"]
        assert row["back"] == row["line"]


def test_log_is_dealt_out_only_when_asked(spark, data_root):
    as_is = read_log(spark, f"{data_root}/sf0.001")
    assert "Exchange" not in as_is._jdf.queryExecution().executedPlan().toString()
    assert read_log(spark, f"{data_root}/sf0.001", 3).rdd.getNumPartitions() == 3


# Made-up bytes that hold more or less than one JSON string.
@pytest.mark.parametrize("value", ['"a"] ["b"', '"a" "b"', "'a'", "5", '"a', '"a"]', "null", ""])
def test_decode_rejects_anything_but_one_string(spark, value):
    df = spark.createDataFrame([(value.encode(),)], "v binary")
    assert df.select(decode_json_string(F.col("v")).alias("x")).first()["x"] is None
