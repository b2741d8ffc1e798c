"""The secret scan learns from documents of a few shapes and judges others that it never saw."""

import random

from llm.corpus import documents
from pluvia.llm import queries, secret_scan

LETTERS = "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"


def makers(r):
    # All values are invented.
    mixed = lambda k: "".join(r.choices(LETTERS, k=k - 1)) + "7"
    hexed = lambda k=40: "".join(r.choices("0123456789abcdef", k=k - 2)) + "a7"
    return mixed, hexed


def test_shapes_that_training_lacks(spark):
    r = random.Random(5)
    mixed, hexed = makers(r)
    known = [
        lambda: f'the token = "{hexed()}" and', lambda: f"password: {mixed(10)}\n", lambda: f"use bearer {mixed(50)} for it", lambda: f"secret: {mixed(24)}\n",
        lambda: f"merged in commit {hexed()} by", lambda: f"checksum: {hexed(32)}\n", lambda: f"paid {r.randrange(10**15, 10**16)} to",
        lambda: "the password: ask the office", lambda: f"see images/summer/photo-{r.randrange(999)}.jpeg for",
    ]
    new = [
        (lambda: f"git clone https://{mixed(36)}@git.example.com/a/b.git", True), (lambda: f"pay with sk_live_{mixed(24)} today", True),
        (lambda: f"postgres://app:{mixed(14)}@db.example.com/shop", True), (lambda: f"aws_secret_access_key = {mixed(40)}\n", True),
        (lambda: f"PRIVATE-TOKEN: {mixed(20)}\n", True), (lambda: f"sha256 digest of the build {hexed(64)} is", False), (lambda: f"etag {hexed(32)} was sent", False),
        (lambda: f"cache key: {hexed()}\n", False),
    ]
    texts = [known[i % len(known)]() for i in range(540)] + [new[i % len(new)][0]() for i in range(420)]
    docs = documents(spark, texts, value="clash")
    # The new shapes are judged in documents that training leaves out.
    judged = {x.doc_id for x in docs.where(queries.held_out()).where("doc_id >= 540").select("doc_id").collect()}
    docs = docs.where((docs.doc_id < 540) | docs.doc_id.isin(list(judged)))
    found = {}
    for x in queries.secrets_in(docs).where("doc_id >= 540").collect():
        found[x.doc_id] = found.get(x.doc_id, False) or x.is_secret
    for k, (_, truth) in enumerate(new):
        ids = [i for i in judged if (i - 540) % len(new) == k]
        right = sum(found.get(i, False) == truth for i in ids)
        assert right >= 0.9 * len(ids), (k, right, len(ids))


def test_logins_in_addresses_are_candidates():
    text = "x https://abcdefgh12345678xyz@host/a and db://me:pw@host, https://host/path or a@b.example"
    assert [text[a:b] for a, b in secret_scan.candidates(text)] == ["abcdefgh12345678xyz", "pw"]


def test_no_documents(spark):
    assert queries.secrets_in(documents(spark, [])).count() == 0
