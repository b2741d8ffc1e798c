"""Collocations against plain counting, and the task-side trie against a counter."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from llm.corpus import documents, given_documents, invented_texts
from pluvia.llm import collocations


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    return counts


def plain_collocations(rows, min_count, top):
    out = []
    for lang, f in plain_counts(rows).items():
        kept = []
        for p, a in f.items():
            if len(p) < 2 or a < min_count:
                continue
            longer = [q for q in f if len(q) > len(p) and f[q] >= min_count and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * f[q] >= 50 * a for q in longer):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, f[()], -score) for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def odd_rows(spark):
    # Made-up phrases: a pair always followed by the same word, common words, other white space, punctuation inside.
    r = random.Random(7)
    texts = ["new york city " * 30 + "new york. New York", "a b c\td, A B C\tD! " * 12, "x" * 2000 + " y " + "x" * 2000, " .,;:!?\n\r\x0b\x0c"]
    texts += [" ".join(r.choices("the of to a b c d".split(), [9, 5, 4, 1, 1, 1, 1], k=400)) for _ in range(6)] + invented_texts(7, 40)
    return documents(spark, texts + texts[:3]).selectExpr("doc_id", "text", "if(doc_id % 5 = 0, null, if(doc_id % 3 = 0, 'fr', 'en')) lang", "1 n", "'x' phrase")


def test_equals_plain_counting(spark):
    docs = odd_rows(spark)
    rows = [(r.lang, r.text) for r in docs.collect()]
    for min_count, top in ((10, 2000), (3, 25)):
        got = collocations.collocations(docs.repartition(5), min_count, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, min_count, top)


def test_counts_do_not_depend_on_what_a_task_can_hold(spark):
    docs = given_documents(spark).limit(60)
    want = {(lang, " ".join(p)): n for lang, f in plain_counts((r.lang, r.text) for r in docs.collect()).items() for p, n in f.items()}
    got = collocations.phrase_counts(docs, limit=500)
    assert {(r.lang, r.phrase): r.n for r in got.collect()} == want


def test_small_counters_spill_and_burst():
    r = random.Random(3)
    trie, want = collocations.PhraseTrie(burst=20), Counter()
    for _ in range(30):
        ids = np.array(r.choices([0, 1, 2, 3, 70, 200_000, 2_000_000], k=200), np.int64)
        trie.add(collocations.phrases(ids))
        want.update(collocations.phrases(ids).tolist())
    assert len(trie) == len(want)
    got, half = Counter(), len(trie) // 2
    for least in (half, len(want)):
        keys, counts = trie.take(least)
        got.update(dict(zip(keys.tolist(), counts.tolist())))
    assert got == want and len(trie) == 0

    counter, runs = collocations.PhraseCounter(limit=50, stream=40, vocabulary_bytes=300), []
    texts = invented_texts(8, 40)
    for text in texts:
        runs += counter.read("en", (text or "").encode())
    total = Counter()
    for batch in [*runs, *counter.finish()]:
        for run in batch.column("run").to_pylist():
            for line in run.split("\n"):
                phrase, n = line.split("\t")
                total[phrase] += int(n)
    assert total == Counter({" ".join(p): n for p, n in plain_counts(("en", t) for t in texts)["en"].items()})


def test_large_counts_are_scored_exactly(spark):
    from pyspark.sql import functions as F
    a, l, r = 987_654_321_987, 999_999_999_999, 987_654_321_989
    df = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert df.select(collocations._score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 1_000_000 * a * a // (l * r)


def test_empty_tables_and_texts(spark):
    assert collocations.collocations(documents(spark, ["a b"]).limit(0)).count() == 0
    assert collocations.collocations(documents(spark, [None, "", " , "])).count() == 0
