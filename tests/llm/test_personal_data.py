"""Spans of personal data against a plain search with the same definitions."""

import re

from pyspark.sql import functions as F

from llm.corpus import documents, given_documents, given_folder, invented_texts, sha256
from pluvia.llm import personal_data, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    figures = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(f - 9 * (f > 9) for f in figures) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m.group())]


# Invented numbers and addresses; none belongs to anyone.
ODD = [
    "a@b.c+x@y.z, .a@b.c..d@e-f.g-@h.i", "é😀 write to jo.e@mail.example.com or j@x", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.02.3.000 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 5500005555555559-4", "+1 (017) 555-7713. +12 +1+23 456 789 012 +1234567890123456",
    "0" * 14 + " " + "1" * 5000, "a" * 4000 + "@x.y", "+1" + "()" * 2000 + "2", "日本 +49 30 1234567-", "7.7.7.7@mail.example.com",
]


def test_base_spans_equal_a_plain_search(spark):
    docs = documents(spark, ODD + invented_texts(1, 20), spans="clash", score=0.5).union(
        given_documents(spark).withColumn("doc_id", F.col("doc_id") + 1000).select("*", F.lit("clash"), F.lit(0.5)))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in PLAIN] == expected(texts[r.doc_id]), texts[r.doc_id][:80]


def test_checksums_and_context_decide_on_further_kinds(spark):
    docs = documents(spark, ["iban DE89 3704 0044 0532 0130 00.", "iban DE88 3704 0044 0532 0130 00.", "ssn 123-45-6789", "part 123-45-6789"])
    kinds = [[s.kind for s in r.spans] for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()]
    assert kinds == [["iban"], [], ["ssn"], []]


def test_account_numbers_end_where_their_country_says(spark):
    # The number is a published example.
    spaced, plain = "DE89 3704 0044 0532 0130 00", "DE89370400440532013000"
    cases = {f"{spaced} Please pay": spaced, f"{plain} Amount 5": plain, f"😀 {spaced} BIC COBADEFF": spaced, f"AT12 {spaced} 7": spaced,
             f"{plain}0": None, "GB82 WEST 1234 5698 7654 32 NOW": "GB82 WEST 1234 5698 7654 32"}
    found = personal_data.find_personal_data(documents(spark, list(cases))).orderBy("doc_id").collect()
    got = [[t[s.start:s.end] for s in r.spans if s.kind == "iban"] for t, r in zip(cases, found)]
    assert got == [[v] if v else [] for v in cases.values()]


def test_mask_replaces_spans(spark):
    docs = documents(spark, ["call +1 212 555 0100 or a@b.co now", "", None])
    masked = docs.join(personal_data.find_personal_data(docs), "doc_id").orderBy("doc_id").select(personal_data.mask(F.col("text"), F.col("spans")))
    assert [r[0] for r in masked.collect()] == ["call <phone> or <email> now", "", None]


def test_empty_table(spark):
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_many_matches_in_one_text(spark):
    # Invented addresses and numbers; more than one group of matches, with characters outside the basic plane between them.
    accounts = "DE89370400440532013000 😀 GB82 WEST 1234 5698 7654 32, "
    text = "".join(f"u{i}@mail.example.com 😀 10.0.{i % 300}.7 " for i in range(2000)) + accounts * 600
    found = personal_data.find_personal_data(documents(spark, [text])).first().spans
    assert [(s.kind, s.start, s.end) for s in found if s.kind in PLAIN] == expected(text)
    assert {text[s.start:s.end] for s in found if s.kind == "iban"} == {accounts[:22], accounts[25:-2]}
    assert sum(s.kind == "iban" for s in found) == 1200


def test_counts_and_digest_of_a_whole_table(spark):
    texts = {r.doc_id: r.text for r in given_documents(spark).collect()}
    got = queries.personal_data_spans(spark, given_folder()).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        spans = expected(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in spans) for kind in PLAIN]
        assert r.base_sha256 == sha256(",".join(f"{k}:{start}:{end}" for k, start, end in spans))
        assert {f"{k}:{start}:{end}" for k, start, end in spans} <= set(r.spans.split(",")) | {""}
