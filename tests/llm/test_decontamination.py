"""Benchmark n-grams in documents against a plain scan."""

import re

import pytest

from llm.corpus import documents, given_documents, given_folder, invented_texts, sha256
from pluvia.llm import decontamination, queries


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, n=10):
    w, hit, found = words(text), set(), set()
    for item, passage in items.items():
        p = words(passage)
        size = min(n, len(p))
        grams = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if size else set()
        for i in range(len(w) - size + 1):
            if tuple(w[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [1_000_000, 0])
def test_hits_equal_a_plain_scan(spark, broadcast_bytes):
    texts = invented_texts(2, 60) + ["Say: HELLO, été!", "hello été"]
    passages = [t for t in texts[10:60:9]] + ["Hello été", None, "", "!!", texts[20]]
    items = dict(enumerate(passages))
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id long, text string, len int")
    got = decontamination.contamination(documents(spark, texts, items="clash", len=3), benchmark, broadcast_bytes=broadcast_bytes)
    for r in got.collect():
        assert (r.n_words, r.n_hit, r["items"]) == expected(texts[r.doc_id], items), texts[r.doc_id]
    assert got.count() == len(texts)


def test_empty_benchmark_keeps_every_document(spark):
    docs = documents(spark, ["a b c", None, ""])
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, empty).count() == 3
    assert decontamination.contamination(documents(spark, []), empty).count() == 0


def test_rows_of_one_id_are_judged_apart(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, passage), (1, "clean text"), (None, "quite clean"), (None, passage), (2, "clean text"), (2, "clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", passage), ("b", "clean")], "item_id string, text string")
    got = sorted((x.doc_id or 0, x.n_words, x.n_hit) for x in decontamination.contamination(docs, benchmark).collect())
    assert got == [(0, 2, 1), (0, 11, 11), (1, 2, 1), (1, 11, 11), (2, 2, 1), (2, 2, 1)]
    # The item of one word condemns nothing.
    kept = sorted((x.doc_id or 0, x.text) for x in decontamination.drop_contaminated(docs, benchmark).collect())
    assert kept == [(0, "quite clean"), (1, "clean text"), (2, "clean text"), (2, "clean text")]


def test_counts_and_digest_of_a_whole_table(spark):
    texts = {r.doc_id: r.text for r in given_documents(spark).collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{given_folder()}/benchmark.parquet").collect()}
    got = queries.benchmark_leaks(spark, given_folder()).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        n_words, n_hit, found = expected(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        assert r.items_sha256 == sha256(",".join(found))
