"""Word encoding: equal to the vocabulary's library and to merging by plain search."""

import hashlib
import os
import random

from tokenizers import Tokenizer

from llm.corpus import documents, given_documents, invented_texts
from pluvia.llm import pair_merges, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
VOCABULARY = pair_merges.read_vocabulary(PATH)

# Made-up texts: marks of the vocabulary inside and between words, odd spaces, combining accents, long words.
ODD = ["<|endoftext|>", "a<|startoftext|>B <|endoftext|><|endoftext|>c<|endoftext", "It's WE'LL we're 's'", "é ́a ẞİ ΟΔΟΣ",
       "\x1c\x1d a b c\u0085d\r\n\te", "日本語 😀👨‍👩‍👧 ½ ²3", "\x00", "x" * 5000, "ab" * 3000, " \n\n  "]


def test_ids_and_text_equal_the_library(spark, monkeypatch):
    r = random.Random(11)
    odd = ODD + ["".join(r.choices("etaoinshrdlu", k=9000)), " ".join("".join(r.choices("aeinst'1,", k=r.randint(1, 12))) for _ in range(2000))]
    docs = documents(spark, odd + invented_texts(11, 30), ids="clash", k=1).union(
        given_documents(spark).selectExpr("doc_id + 1000", "text", "lang", "source", "n_chars", "'clash'", "1"))
    library = Tokenizer.from_file(PATH)
    texts = {x.doc_id: x.text or "" for x in docs.collect()}
    got = pair_merges.decode_words(pair_merges.encode_words(docs, VOCABULARY), VOCABULARY).collect()
    assert len(got) == len(texts)
    for x in got:
        want = library.encode(texts[x.doc_id], add_special_tokens=False).ids
        assert x.ids == want, texts[x.doc_id][:60]
        assert x.text == library.decode(want, skip_special_tokens=False)


def test_slices_of_a_text_make_no_difference(monkeypatch):
    library = Tokenizer.from_file(PATH)
    text = " ".join(t for t in ODD + invented_texts(5, 20) if t)
    for chars in (1, 7, 1000):
        monkeypatch.setattr(pair_merges, "SLICE_CHARS", chars)
        assert pair_merges.WordCodec(VOCABULARY).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_tree_merges_like_a_plain_search():
    r = random.Random(4)
    for _ in range(300):
        pairs = [(r.randrange(8), r.randrange(8)) for _ in range(12)]
        results = [r.randrange(8) for _ in pairs]
        ranks = {a << 32 | b: k for k, (a, b) in reversed(list(enumerate(pairs)))}
        symbols = [r.randrange(8) for _ in range(r.randint(1, 40))]
        want = list(symbols)
        while True:
            found = min(((ranks[a << 32 | b], i) for i, (a, b) in enumerate(zip(want, want[1:])) if a << 32 | b in ranks), default=None)
            if not found:
                break
            want[found[1]:found[1] + 2] = [results[found[0]]]
        assert pair_merges.merge_pairs(symbols, ranks, results) == want


def test_repeated_and_null_ids_and_empty_tables(spark):
    rows = [(1, "one two"), (1, "three"), (None, "four"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(len(x.ids) for x in pair_merges.encode_words(df, VOCABULARY).collect()) == [0, 1, 1, 2]
    assert pair_merges.decode_words(pair_merges.encode_words(df.limit(0), VOCABULARY), VOCABULARY).count() == 0


def test_digests_of_the_documents(spark, scratch):
    documents(spark, ODD + [None]).write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(PATH)
    for x in queries.word_encoding(spark, scratch).collect():
        ids = library.encode(([*ODD, None])[x.doc_id] or "", add_special_tokens=False).ids
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert (x.n_tokens, x.ids_sha256, x.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
