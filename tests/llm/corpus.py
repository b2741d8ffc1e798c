"""Small made-up tables, and the given documents, for the corpus operators' tests."""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **extra):
    """A documents table of ``texts`` in order, with columns whose names clash with the operators' own."""
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("*", *[F.lit(v).alias(k) for k, v in extra.items()])


def given_folder(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def given_documents(spark, scale="sf0.001"):
    return spark.read.parquet(os.path.join(given_folder(scale), "documents.parquet"))


def invented_texts(seed: int, n: int, words: int = 60) -> list[str]:
    """Texts over a small vocabulary, with copies, near copies, shared passages and odd rows."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdefghijklmno", k=r.randint(1, 9))) for _ in range(80)] + ["été", "Straße", "日本語"]
    line = lambda k: " ".join(r.choices(vocabulary, k=k))
    shared = [line(25) for _ in range(3)]
    out = [None, "", " \n ", "one", "x" * 3000, "ab " * 900, "日" * 120]
    while len(out) < n:
        kind = r.random()
        if kind < 0.2 and len(out) > 8:
            out.append(r.choice(out[7:]))
        elif kind < 0.4 and len(out) > 8:
            copy = r.choice(out[7:]).split(" ")
            copy[r.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
        else:
            parts = [line(r.randint(1, words)) for _ in range(r.randint(1, 6))]
            if r.random() < 0.5:
                parts.insert(r.randrange(len(parts) + 1), r.choice(shared))
            out.append(r.choice(["\n", " "]).join(parts))
    return out


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
