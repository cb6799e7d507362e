"""Periodic runs, token alignment and the page archive against plain versions.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagecast.llm import periodic_runs, queries, token_alignment, warc_archive
from pagecast.session import run_dir


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            if words[i] == words[i + p]:
                end = i
                while end + p < len(words) and words[end] == words[end + p]:
                    end += 1
                if end - i + p >= max(6, 4 * p):
                    found.setdefault((i, end - i + p), p)
                i = end
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random) -> list[str]:
    words = [rng.choice("abcdefghij"[:rng.choice([1, 2, 3, 10])])
             for _ in range(rng.choice([0, 1, 5, 6, 7, 30, 100, 300]))]
    if words and rng.random() < 0.7:
        a = rng.randrange(len(words))
        p = 1 + (len(words) - a) // (3 + rng.randrange(8))
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_runs_equal_those_of_a_plain_search(spark):
    rng = random.Random(3)
    texts = {i: " ".join(looping_words(rng)) for i in range(300)}
    texts |= {300: None, 301: "", 302: " \t\n", 303: "so " * 60_000, 304: "a b c " * 7 + "a"}
    rows = [(i, text, "clash") for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5], (None, "x " * 9, "clash")],
                                 "doc_id long, text string, runs string")
    got = periodic_runs.periodic_runs(docs).collect()
    assert Counter(r["doc_id"] for r in got) == Counter({**dict.fromkeys(texts, 1), 5: 2, None: 1})
    for row in got:
        words = (texts.get(row["doc_id"], "x " * 9) or "").encode().split()
        runs = [(0, 60_000, 1)] if row["doc_id"] == 303 else plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["collapsed"] == left.decode() and row["n_words"] == len(words)


def test_summary_picks_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b " + "c d " * 4), (2, "none here")],
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in queries.collapsed_runs(docs).collect()}
    first = rows[1]
    assert tuple(first)[1:6] == (2, 7, 8, 2, 4000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,6,1\n7,8,2\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)


@pytest.mark.parametrize("piece", [1, 2, 7, 10_000])
def test_merge_paths_find_all_shared_ends_in_equal_pieces(piece):
    rng = random.Random(piece)
    for _ in range(100):
        a, b = (np.array(sorted({400, *rng.sample(range(1, 400), rng.randint(1, 200))}))
                for _ in range(2))
        at_a, at_b = token_alignment.linked_ends(a, b, piece)
        assert (a[at_a] == np.intersect1d(a, b)).all() and (b[at_b] == a[at_a]).all()
        assert np.diff(token_alignment.merge_paths(a, b, piece).sum(axis=1)).max() <= piece + 1


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


class PlainAlignment:
    """Groups and links with the vocabularies' own libraries, one token after the other."""

    def __init__(self, paths: tuple[str, str]):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(paths[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(b): b for b in shown}
        for b in range(256):
            if b not in shown:
                signs[chr(256 + len(signs) - len(shown))] = b
        self.bytes_a = {i: bytes(signs[s] for s in token)
                        for token, i in self.a.get_vocab(with_added_tokens=False).items()}

    def bytes_b(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def __call__(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        tokens = [[(i, self.bytes_a[i]) for i in self.a.encode(" " + text, add_special_tokens=False).ids],
                  [(i, self.bytes_b(i)) for i in self.b.encode(text)]]
        if any(b"".join(b for _, b in side) != b" " + text.encode() for side in tokens):
            return []
        ends: list[dict[int, int]] = [{}, {}]
        for side, found in zip(tokens, ends):
            at = 0
            for i, piece in side:
                at += len(piece)
                found[at] = i
        groups, start = [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append(tuple([i for at, i in side.items() if start < at <= end] for side in ends))
            start = end
        return groups


def plain_link_scores(groups: dict) -> dict:
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    highest: Counter = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {key: (sum(counts[a[-1], b[-1]] == highest[b[-1]] for a, b in found),
                  sum(counts[a[-1], b[-1]] for a, b in found)) for key, found in groups.items()}


def test_alignment_equals_a_plain_one(spark, vocabularies, monkeypatch):
    texts = ["The cat sat on the mat.", "Der Überfluß, ça va? 的 🎉🎉", None, "", " ", "a  b\n\nc ",
             "<|endoftext|> <s> <0x41>", "one ▁ two", "é é ﬁ", "It's 12345 o'clock",
             "x" * 3000, "word " * 20_000, "The cat sat on the mat.", "gap" + " " * 60_000 + "gap"]
    plain = PlainAlignment(vocabularies)
    expected = {i: plain(text) for i, text in enumerate(texts)}
    scores = plain_link_scores(expected)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, links int")
    monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", 5)
    rows = token_alignment.score_links(token_alignment.align_tokens(docs, *vocabularies)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        groups = expected[row["doc_id"]]
        assert row["groups"] == ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert (row["n_best"], row["count_sum"]) == scores[row["doc_id"]]


def test_vocabulary_out_of_merge_order_is_refused(vocabularies):
    with open(vocabularies[0]) as file:
        model = json.load(file)
    model["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="order of the merges"):
        token_alignment.byte_level_tokenizer(json.dumps(model).encode())


PAGES = [(5, "https://a.example.org/", "<p>été</p>"), (2, None, "<p>été</p>"), (9, "u\r\nWARC-Type: x", None),
         (7, "https://b.example.org/", ""), (1, "https://c.example.org/", "alone"),
         (2, None, "<p>été</p>"), (None, "https://d.example.org/", "alone"),
         (None, "https://e.example.org/", "no id")]


def archive(spark, **options):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES],
                                  "page_id long, url string, html string, payload string")
    path = run_dir(spark, "warc-test")
    warc_archive.write_archive(pages, path, "2024-05-06T00:00:00Z", **options)
    return path


def test_archive_gives_back_all_records(spark):
    path = archive(spark)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    rows = warc_archive.read_archive(spark, path).withColumn("record", warc_archive.record_bytes(
        F.col("record_type"), F.col("head"), F.col("payload"))).collect()
    firsts = {"<p>été</p>": 2, "": 7, "alone": 1, "no id": None}
    assert Counter((r["page_id"], bytes(r["payload"]).decode()) for r in rows) == Counter(
        (None if i is None else str(i), html or "") for i, _, html in PAGES)
    for row in rows:
        payload = bytes(row["payload"])
        first = firsts[payload.decode()]
        copy = first is not None and row["page_id"] != str(first)
        assert row["record_type"] == ("revisit" if copy else "response")
        assert row["refers_to"] == (str(first) if copy else None)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        header, _, block = bytes(row["record"]).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert int(fields[b"Content-Length"]) == len(block) - 4
        http, _, body = block[:-4].partition(b"\r\n\r\n")
        assert body == (b"" if copy else payload) and b"Content-Length: %d" % len(payload) in http


def test_small_payloads_are_never_revisited(spark):
    rows = warc_archive.read_archive(spark, archive(spark, min_bytes=6)).collect()
    assert Counter(r["record_type"] for r in rows) == {"response": 7, "revisit": 1}


def test_damaged_payload_is_an_error(spark):
    path = archive(spark)
    damaged = spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other"))
    copy = run_dir(spark, "warc-test")
    damaged.write.parquet(f"{copy}/payloads")
    spark.read.parquet(f"{path}/records").write.parquet(f"{copy}/records")
    with pytest.raises(Exception, match="payload missing or damaged"):
        warc_archive.read_archive(spark, copy).collect()


def test_empty_tables(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert queries.collapsed_runs(docs).count() == 0
    assert token_alignment.score_links(token_alignment.align_tokens(docs, *vocabularies)).count() == 0
    path = run_dir(spark, "warc-test")
    warc_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"),
                               path, "2024-05-06T00:00:00Z")
    assert warc_archive.read_archive(spark, path).count() == 0
