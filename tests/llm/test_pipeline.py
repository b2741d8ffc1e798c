"""The stages of the corpus pipeline take effect one after the other."""

import os
import random

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_find(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, base), "pipeline_test")
        assert docs.columns == columns, name
        after = docs.count()
        assert 0 < after <= before
        before = after
    encoded = corpus_pipeline.run(spark, base)
    assert encoded.count() == before and encoded.columns == ["doc_id", "ids"]


def test_stages_drop_what_they_should_and_keep_odd_rows(spark, scratch):
    r = random.Random(12)
    word = lambda: "".join(r.choices("abcdefghijklmnop", k=6))
    line = lambda k: " ".join(word() for _ in range(k))
    passage, item, text = "\n".join(line(5) for _ in range(3)), line(14), line(300)
    # Made-up documents: copies under one id, under another and under none, a shared passage, a benchmark item, short and empty texts.
    rows = [(1, text), (1, text), (7, text), (None, text), (None, line(200)), (2, f"{line(20)}\n{passage}"), (3, f"{passage}\n{line(30)}"),
            (4, f"{line(40)} {item} {line(40)}"), (5, "unseen"), (5, line(60)), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([("x", item), ("y", "unseen")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    texts = lambda df: sorted((x.doc_id or 0, x.text or "") for x in df.collect())
    one = stages["line dedup"](spark, docs, scratch)
    changed = dict(texts(one))
    assert changed[3] == rows[6][1].split("\n")[3] and changed[2] == rows[5][1] and one.count() == len(rows)
    two = corpus_pipeline.saved(stages["SimHash near-dedup"](spark, docs, scratch), "pipeline_test")
    assert texts(two) == sorted((i or 0, t or "") for i, t in [rows[0], *rows[4:]])
    three = stages["benchmark decontamination"](spark, docs, scratch)
    assert texts(three) == sorted((i or 0, t or "") for i, t in rows if i != 4)
