"""Removed byte strings against a scan of all strings of the corpus."""

import random

import pytest

from llm.corpus import documents, given_documents, given_folder, invented_texts, sha256
from pluvia.llm import queries, substring_dedup


def expected(texts, length):
    """Per document the kept bytes and the number of removed runs."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            if s in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(s)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), runs)
    return out


def check(docs, length=100, **options):
    texts = {r.doc_id: r.text for r in docs.collect()}
    want = expected(texts, length)
    got = substring_dedup.remove_repeats(docs, length, **options).collect()
    assert len(got) == len(texts)
    for r in got:
        kept, runs = want[r.doc_id]
        size = len((texts[r.doc_id] or "").encode())
        assert (bytes(r.kept), r.n_spans) == (kept, runs), r.doc_id
        assert (r.n_bytes, r.n_removed) == (size, size - len(kept))


@pytest.mark.parametrize("seed", [1, 2])
def test_invented_texts(spark, seed):
    r = random.Random(seed)
    texts = invented_texts(seed, 120)
    # Passages of just under, exactly and just over the length, next to each other and at the edges.
    for n in (99, 100, 101, 130):
        passage = "".join(r.choices("abcdef é", k=200)).encode()[:n].decode("utf-8", "ignore")
        texts += [passage, "left " + passage, passage + " right", "x" + passage + "y" + passage]
    texts += ["abcabcabc" * 60, "z" + "abcabcabc" * 30]
    r.shuffle(texts)
    check(documents(spark, texts, kept="clash", at=1))


def test_common_grams_are_dealt_out_by_their_strings(spark):
    r = random.Random(5)
    passage = "".join(r.choices("abcdef é", k=260))
    around = ["".join(r.choices("ghijkl ", k=r.randrange(150))) for _ in range(80)]
    texts = [a + passage[r.randrange(3) * 20:] + b for a, b in zip(around, around[1:])]
    for crowd in (0, 5, 60):
        check(documents(spark, [*texts, *invented_texts(6, 40), "abcabcabc" * 60]), crowd=crowd)


def test_given_documents(spark):
    check(given_documents(spark).limit(200))


def test_other_lengths_and_no_rows(spark):
    check(documents(spark, invented_texts(3, 60)), length=40)
    assert substring_dedup.remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("crowd", [0, 50_000])
def test_repeated_and_null_ids(spark, crowd):
    r = random.Random(8)
    a, b, c = ("".join(r.choices("abcdef é", k=300)) for _ in range(3))
    rows = [(1, a), (1, a), (2, a + "|"), (3, "0" + b), (3, "1" + b), (None, c), (None, c), (None, a), (None, None)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), crowd=crowd).collect()
    want = [(1, a), (1, a), (2, "|"), (3, "0" + b), (3, "1"), (0, c), (0, c), (0, ""), (0, "")]
    assert sorted((x.doc_id or 0, bytes(x.kept).decode()) for x in got) == sorted(want)


def test_digest_of_a_whole_table(spark):
    want = expected({r.doc_id: r.text for r in given_documents(spark).collect()}, 100)
    got = queries.repeated_string_removal(spark, given_folder()).collect()
    assert {r.doc_id: (r.kept_sha256, r.n_spans) for r in got} == {i: (sha256(kept), runs) for i, (kept, runs) in want.items()}
