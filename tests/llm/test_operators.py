"""Each text operator against a plain version of its rule, on small rows that
hold nulls, empty and very long texts, repeated rows and clashing columns.

All texts, keys and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagecast.llm import (
    byte_bpe,
    fingerprints,
    language,
    line_templates,
    mixing,
    near_duplicates,
    secrets,
    substrings,
    token_counts,
    vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioubcdfgln") for _ in range(rng.randint(2, 8)))
            for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = prose(1, 150), prose(2, 70)
    near = [*base[:75], "changed", *base[76:]]
    rows = [(i, " ".join(prose(100 + i, 40 + i))) for i in range(20)]
    rows += [(30, " ".join(base)), (31, " ".join(base)), (32, " ".join(near))]
    rows += [(40 + i, " ".join([*prose(200 + i, 30), *shared, *prose(300 + i, 30)])) for i in range(4)]
    rows += [(50, None), (51, ""), (52, " \n\t "), (53, "one"), (54, "x" * 50_000), (None, " ".join(base)),
             (30, " ".join(base)), (55, "\n".join(["Ünï çödé 的 🎉  two  spaces\t", "it's"] * 40))]
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 7 else None, "clash", 5) for i, t in rows],
                                 "doc_id long, text string, source string, row string, size int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_language_spans_of_mixed_text(spark):
    rng = random.Random(5)

    def words(letters: str, n: int) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    samples = {"aa": "abcdeo", "bb": "uvwxyz", "cc": "абвгде"}
    labelled = spark.createDataFrame(
        [(words(s, 60), lang) for lang, s in samples.items() for _ in range(20)]
        + [(None, "aa"), ("abc", None)], "text string, lang string")
    model = language.learn_languages(labelled)
    assert model.languages == ["aa", "bb", "cc"]
    one, mixed = words("abcdeo", 50), f"{words('abcdeo', 30)} {words('uvwxyz', 20)}"
    found = model.label([one, mixed, None, "", "12 !?", words("абвгде", 3), "的的的"])
    assert [f["lang"] for f in found] == ["aa", "aa", "und", "und", "und", "cc", "aa"]
    assert [(s["lang"], mixed[s["start"]:s["end"]].count(" ")) for s in found[1]["spans"]] == [
        ("aa", 29), ("bb", 19)]
    assert found[0]["score"] == 1 and found[1]["score"] == pytest.approx(0.6) and found[6]["score"] == 0
    assert language.learn_languages(labelled.where("false")).label(["abc"])[0]["lang"] == "und"


def test_language_spans_do_not_depend_on_other_texts(spark):
    rng = random.Random(6)

    def words(letters: str, n: int) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    samples = {"aa": "abcdeo", "bb": "uvwxyz", "cc": "абвгде"}
    model = language.learn_languages(spark.createDataFrame(
        [(words(s, 1000), lang) for lang, s in samples.items()], "text string, lang string"))
    mixed = f"{words('abcdeo', 60)} {words('uvwxyz', 12)} {words('abcdeo', 60)}"
    others = [words(rng.choice(["abcdeo", "абвгде"]), 100) for _ in range(600)]
    alone = model.label([mixed])[0]
    assert [s["lang"] for s in alone["spans"]] == ["aa", "bb", "aa"]
    assert model.label([*others, mixed])[-1] == alone


def test_document_in_three_known_languages_stays(spark):
    rng = random.Random(7)

    def words(letters: str, n: int) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    samples = {"aa": "abcdeo", "bb": "uvwxyz", "cc": "абвгде"}
    rows = [(i, words(s, 1000), lang) for i, (lang, s) in enumerate(samples.items())]
    rows += [(10, f"{words('abcdeo', 40)} {words('uvwxyz', 30)} {words('абвгде', 30)}", None),
             (11, f"{words('abcdeo', 40)} {words('的是不了', 60)}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 10}


def test_near_duplicates_match_all_pairs(docs, empty):
    def ngrams(text: str) -> frozenset:
        w = WORD.findall(text)
        return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    rows = near_duplicates.near_duplicates(docs).collect()
    sets = [(i, ngrams(t)) for i, t in texts_of(docs) if i is not None]
    classes = {r["doc_id"]: r["class_id"] for r in rows}
    for i, a in sets:
        for j, b in sets:
            linked = bool(a) and len(a & b) >= 0.8 * len(a | b)
            assert (classes[i] == classes[j]) == (linked or i == j)
    assert len(rows) == docs.count() and near_duplicates.near_duplicates(empty).count() == 0


def test_hot_group_of_near_copies_is_one_class(spark):
    base = prose(9, 150)
    rows = [(i, " ".join([*base[:i % 150], f"edit{i}", *base[i % 150 + 1:]])) for i in range(600)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("class_id").distinct().count() == 1


@pytest.mark.parametrize("block_nodes", [16, 2048])
def test_every_link_of_near_copies_is_counted(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block_nodes)
    # Neighbours in a drifting row of texts are similar, its ends are not.
    base = prose(9, 400)
    rows = [(i, " ".join([*(f"edit{j}" for j in range(i)), *base[i:]])) for i in range(100)]
    rows += [(1000 + i, " ".join([*prose(10, 80), f"end{i}"])) for i in range(5)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    expected = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items())
                for i, a in sets.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["n_links"] for r in found.collect()} == expected
    assert len(set(expected.values())) > 2 and expected[1000] == 4


def test_common_counts_equal_plain_intersections(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COUNTED", 7)
    rng = np.random.default_rng(1)
    left, right = ([np.unique(rng.integers(0, 60, n)).astype(np.uint64) for n in sizes]
                   for sizes in ([1, 5, 40, 90], [30, 2, 70]))
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert near_duplicates._common_counts(left, right).tolist() == expected
    assert not near_duplicates._common_counts(left, [np.array([99], np.uint64)]).any()


def test_substrings_match_brute_force(docs, empty):
    seen: dict[tuple, int] = {}
    for i, text in texts_of(docs):
        w = WORD.findall(text)
        for a in range(len(w) - 49):
            key = tuple(w[a:a + 50])
            seen[key] = min(seen.get(key, 1 << 63), 1 << 62 if i is None else i)
    expected = Counter()
    for i, text in texts_of(docs):
        w = WORD.findall(text)
        covered = {b for a in range(len(w) - 49) for b in range(a, a + 50)
                   if seen[tuple(w[a:a + 50])] < (1 << 62 if i is None else i)}
        expected[i, len(w), len(covered), " ".join(x for b, x in enumerate(w) if b not in covered)] += 1
    found = Counter((r["doc_id"], r["n_words"], r["n_removed"], r["text"])
                    for r in substrings.remove_repeats(docs).collect())
    assert found == expected
    assert substrings.remove_repeats(empty).count() == 0


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    vectors += [(300, vectors[5][1]), (301, None), (302, [float("nan")] * 6), (303, [None] * 6),
                (304, [0.0] * 6), (305, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.top_k(df, df.where("vec_id % 50 = 0"), 10, "vec_id", "embedding", 1024).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    usable = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors[:301] + [vectors[304]]}
    for q in range(0, 301, 50):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        assert sorted(found[q]) == [(n, i, -s) for n, (s, i) in enumerate(best[:10], 1)]


def test_token_ids_match_the_library_and_decode(docs, empty):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})
    found = Counter((r["doc_id"], bytes(r["token_ids"]), bytes(r["decoded"]).decode())
                    for r in byte_bpe.encode_texts(docs, ranks, decode=True).collect())
    assert found == Counter((i, np.array(encoding.encode_ordinary(t), "<u4").tobytes(), t)
                            for i, t in texts_of(docs))
    assert byte_bpe.encode_texts(empty, ranks).count() == 0


def test_token_counts_match_the_library(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = token_counts.token_counter(spark, path)
    for row in docs.select("text", count("text").alias("n")).collect():
        assert row["n"] == len(model.encode(row["text"] or ""))


def test_mix_reaches_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    sizes, by_target = Counter(), defaultdict(int)
    for i, text in texts_of(docs):
        sizes[i, len(WORD.findall(text))] += 1
    assert Counter((r["doc_id"], r["size"]) for r in rows) == sizes
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for r in rows:
        by_target[r["target"]] += r["taken"]
    assert sum(by_target) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(taken == pytest.approx(target, abs=5) for target, taken in by_target.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(empty).count() == 0


def test_small_source_reaches_its_target_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 50)  # blocks as large as those of a large corpus
    rows = [(i, "w " * 500, "large") for i in range(200)] + [(1000 + i, "w " * 70, "small") for i in range(10)]
    taken, targets = Counter(), {}
    for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[r["source_size"]] += r["taken"]
        targets[r["source_size"]] = r["target"]
    assert targets[700] == 1400
    assert all(taken[size] == pytest.approx(target, rel=0.02) for size, target in targets.items())


def test_fingerprints_follow_edits(spark, docs):
    texts = ["One a. Two b.\nThree c.", "Three c.\nOne a. Two b.", "One a.\nThree c.", "Two b.", "", None]
    df = spark.createDataFrame([(t,) for t in [*texts, texts[0]]], "text string")
    lanes = {tuple(r["key"]): r["lanes"] for r in fingerprints.fingerprint_texts(df).collect()}
    keyed = df.select("text", fingerprints.text_key(F.col("text")).alias("key")).collect()
    whole, turned, less, cut, blank, null, _ = [lanes[tuple(r["key"])] for r in keyed]
    assert whole == turned and blank == null == [0] * fingerprints.LANES
    edited = spark.createDataFrame([(less, cut)], "a array<int>, b array<int>").select(
        fingerprints.combine(F.col("a"), F.col("b")).alias("sum")).first()["sum"]
    assert edited == whole


def test_recurring_lines_go_and_copies_stay(spark):
    own = [" ".join(prose(i, 12)) for i in range(40)]
    rows = [(i, f"{own[i]}\nCopyright {1990 + i} by nobody\n{own[i + 20]}") for i in range(8)]
    rows += [(20 + i, f"{own[10]}\n{own[11]}\n{own[12]}") for i in range(9)]
    rows += [(40, None), (41, ""), (None, own[13]), (42, "\n\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("clash"))
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(df).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["text"] == f"{own[i]}\n{own[i + 20]}" and found[i]["n_dropped"] == 1 for i in range(8))
    assert all(found[i]["text"] == t and found[i]["n_dropped"] == 0 for i, t in rows[8:])


def test_line_of_many_documents_goes_despite_copies_of_one(spark):
    header = "\n".join(" ".join(prose(900 + i, 12)) for i in range(10))
    own = [" ".join(prose(i, 12)) for i in range(8)]
    rows = [(i, f"{header}\n{own[i]}") for i in range(8)] + [(100 + i, f"{header}\n{own[0]}") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(df).collect()}
    assert found == {i: text.split("\n")[-1] for i, text in rows}


def test_secrets(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    mixed = "aZ3kQ9xW7bT5mN1vR8cY2pL6"
    text = f"é api_key = '{key}' AKIA{'Q7' * 8} token=short {mixed} 12345678-1234-1234-1234-123456789abc"
    found = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(
        secrets.find_secrets(F.col("text")).alias("s")).collect()
    kinds = {(s["kind"], text[s["start"]:s["end"]]) for s in found[0]["s"]}
    assert kinds >= {("assign", f"api_key = '{key}"), ("access", f"AKIA{'Q7' * 8}"), ("hex", key),
                     ("entropy_mixed", mixed)}
    assert not any("12345678-" in part for _, part in kinds)
    assert found[1]["s"] == found[2]["s"] == []


def test_random_keys_of_one_case_are_found():
    rng = random.Random(8)  # the keys are made up for the test
    for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789"):
        for prefix in ("", "live_"):
            key = "".join(rng.choice(letters) for _ in range(32))
            text = f"see {prefix.upper() if key.isupper() else prefix}{key} there"
            spans = list(secrets.random_spans(text, []))
            assert spans and all(kind == "entropy_single" for kind, _, _ in spans)
            assert sum(end - start for _, start, end in spans) >= 20
    assert not list(secrets.random_spans("/2024/05/ten-quick-meals-for-busy-people antidisestablishmentarianism", []))


def test_random_keys_of_mixed_case_are_found_and_titles_and_paths_are_not():
    for text in ("https://example.org/wiki/Battle_of_Stalingrad_1942_Memorial",
                 "News/2024/05/Ten-Quick-Meals-For-Busy-People",
                 "src/main/java/org/sample2/UserAccountServiceImplV2Test",
                 "Sha256PasswordHasherV3Factory", "iPhone-15-Pro-Max-256GB-Review-2023"):
        assert not list(secrets.random_spans(text, []))
    rng = random.Random(12)  # the keys are made up for the test
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(500)]
    found = [list(secrets.random_spans(f"Docs/Page {key}.", [])) for key in keys]
    assert sum(map(bool, found)) >= 495


def test_fingerprints_of_texts_without_sentences_show_a_kept_half(spark):
    words = prose(77, 400)
    texts = [" ".join(words), "$ ".join(words), "，".join(words), "。".join(words)]
    edited = [text[:len(text) // 2] + " ".join(prose(78, 200)) for text in texts]
    rows = spark.createDataFrame(list(zip(range(4), texts, edited)), "id int, text string, edited string")
    for row in fingerprints.compare_texts(rows, "text", {"edited": "edited"}).collect():
        assert 0.2 < row["near_edited"] < 0.9


def test_window_entropy_matches_its_definition():
    value = "abcabcaabbccxyz0123456789"
    for i, entropy in enumerate(secrets.window_entropies(value, 8)):
        shares = [n / 8 for n in Counter(value[i:i + 8]).values()]
        assert entropy == pytest.approx(-sum(p * np.log2(p) for p in shares))
