"""Words one edit apart, against comparing all pairs."""

import random
import re
import zlib
from collections import Counter

from llm.corpus import documents, given_documents
from pluvia.llm import queries, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(n):
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return sorted(out)


def plain_words(docs):
    words = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}


def test_neighbours_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SHARE", 20)
    r = random.Random(13)
    words = {"".join(r.choices("abé", k=r.randint(1, 7))) for _ in range(500)} | {"x" * k for k in (1, 2, 3, 8, 9, 900, 901, 2000)} | {"x" * 900 + "y"}
    df = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    got = sorted((x.word, x.near) for x in spelling_variants.neighbours(df).collect())
    assert got == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots_equal_plain_search(spark):
    # Made-up words: chains of ever commoner spellings, ties, a word with no neighbour, and one just too rare.
    n = {"colour": 5, "colours": 25, "coloured": 5, "colourss": 125, "colourxs": 125, "colourses": 700, "lonely": 9, "lonelyy": 4, "Àéîõüß": 6, "Àéîõüa": 30}
    df = spark.createDataFrame([(w,) for w, k in n.items() for _ in range(k)] + [(None,), ("short",)], "word string")
    got = sorted(map(tuple, spelling_variants.spelling_variants(df).collect()))
    assert got == plain_variants({w: k for w, k in n.items() if k >= 5})


def test_words_of_the_documents(spark, scratch):
    odd = [None, "", "Été×÷ÀÉ straße_Straße STRASSE 日本 naïve", "x" * 3000 + " " + "y" * 3000] * 5
    rows = given_documents(spark).limit(150).select("doc_id", "text").collect()
    texts = [r.text for r in rows] + odd
    documents(spark, texts, word="clash", n=1).write.parquet(f"{scratch}/documents.parquet")
    got = queries.spelling_groups(spark, scratch)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(plain_words(enumerate(texts)))
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_empty_table(spark):
    docs = documents(spark, ["a"])
    assert spelling_variants.spelling_variants(spelling_variants.words_of(docs)).count() == 0
    assert spelling_variants.spelling_variants(spelling_variants.words_of(docs.limit(0))).count() == 0
