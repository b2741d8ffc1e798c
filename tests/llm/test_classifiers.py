"""Held-out accuracy of the toxicity and secret classifiers, and their odd cases."""

import os
import random

import numpy as np

from llm.corpus import documents
from pluvia.llm import queries, secret_scan, toxicity


def test_toxicity_on_held_out_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    hit = rows[rows.predicted == 1]
    assert (hit.toxic == 1).mean() > 0.97
    # Some labels mark texts without any insult, which no reader could tell from clean ones.
    assert len(hit[hit.toxic == 1]) / (rows.toxic == 1).sum() > 0.8


def test_label_model_trusts_good_voters_and_not_copies():
    r = np.random.default_rng(4)
    truth = r.random(4000) < 0.2
    fires = lambda hit, miss: np.where(truth, r.random(4000) < hit, r.random(4000) < miss).astype(int)
    noise = fires(0.3, 0.3)
    votes = np.column_stack([fires(0.7, 0.02), fires(0.6, 0.02), fires(0.6, 0.03), noise, noise, noise])
    labels = np.where(r.random(4000) < 0.1, ~truth, truth).astype(int)
    found = toxicity.label_posteriors(votes, labels) > 0.5
    assert (found == truth).mean() > max((labels == truth).mean(), 0.93)


def test_toxicity_of_odd_texts(spark):
    docs = documents(spark, ["you idiot", None, "", "kind words", "x" * 50_000], score="clash", toxic=5)
    for labels in (spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([(0, 1), (3, None), (3, 0)], "doc_id long, toxic int")):
        model = toxicity.train_toxicity(docs, labels)
        scores = [r[0] for r in docs.orderBy("doc_id").select(model.score(docs.text)).collect()]
        assert 0 <= min(scores) and max(scores) <= 1 and np.argmax(scores) == 0
    empty = documents(spark, [])
    assert empty.select(model.score(empty.text)).collect() == []


def made_up_findings(seed, n):
    """Invented secrets and harmless look-alikes."""
    r = random.Random(seed)
    text = lambda chars, k: "".join(r.choices(chars, k=k)) + "7"
    out = []
    for _ in range(n):
        out += [
            (text("0123456789abcdef", 39), f"{r.choice(['token', 'api_key', 'password'])} = \"", '" and', True),
            (text("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 19), "secret: ", "\n", True),
            (text("0123456789abcdef", 39), r.choice(["commit ", "sha1 digest ", "checksum: "]), " by", False),
            (text("0123456789", 15), "order ", ".", False),
            ("images/summer-photo-" + text("0123456789", 3) + ".png", "see ", " for", False),
        ]
    return out


def test_secret_forest_on_held_out_findings(spark):
    schema = "value string, before string, after string, is_secret boolean"
    train = spark.createDataFrame(made_up_findings(1, 60) + [(None, None, None, None)], schema)
    test = spark.createDataFrame(made_up_findings(2, 40), schema)
    found = secret_scan.scan_secrets(test.withColumnRenamed("is_secret", "truth"), train, frozenset(["images", "summer", "photo"])).collect()
    assert np.mean([r.is_secret == r.truth for r in found]) > 0.95


def test_candidates_and_training_without_labels(spark):
    # The value is invented.
    docs = documents(spark, ["key = 'abcdefgh12345678xyz'", None, "", "plain words only", "9" * 600], value="clash")
    found = secret_scan.find_candidates(docs)
    assert [(r.doc_id, r.value, r.start, r.end) for r in found.collect()] == [(0, "abcdefgh12345678xyz", 7, 26), (4, "9" * 600, 0, 600)]
    none = spark.createDataFrame([], "value string, before string, after string, is_secret boolean")
    assert [r.is_secret for r in secret_scan.scan_secrets(found, none).collect()] == [True, True]
    assert secret_scan.find_candidates(documents(spark, [])).count() == 0


def test_candidates_of_any_length_and_kind(spark):
    # All values are invented.
    signed = "eyJ" + "aB3_" * 300 + "." + "x-9" * 200
    cases = {
        f"got {signed} back": [signed], "password = 'hunter'": ["hunter"], 'db_password: "correct horse!"': ["correct horse!"],
        "api key: abc.": ["abc"], "API_KEY=abcdefgh12345678": ["abcdefgh12345678"], '{"Authorization": "Bearer ab.cd"}': ["ab.cd"], "<secret>four</secret>": ["four"],
        "GET /?token=abc&page=1": ["abc"], "Author: Smith, pages: 12": [], "secret: '' or 'x'": [],
        "token = 'see 0123456789abcdef'": ["see 0123456789abcdef", "0123456789abcdef"],
    }
    found = secret_scan.find_candidates(documents(spark, list(cases))).orderBy("doc_id", "start").collect()
    assert [[r.value for r in found if r.doc_id == i] for i in range(len(cases))] == list(cases.values())
