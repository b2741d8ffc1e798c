"""Round trips of the piece encoding and of formatted conversations."""

import os
import random

import pytest
import sentencepiece

from llm.corpus import documents, given_documents, invented_texts
from pluvia.llm import chat_format, piece_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL = piece_tokens.read_model(os.path.join(FOLDER, "piece_bpe_32k.model"))


@pytest.mark.parametrize("chunk", [50_000, 60])
def test_pieces_equal_the_library_and_decode_to_the_text(spark, chunk):
    r = random.Random(9)
    odd = ["  two  spaces \n\t x  ", "▁ mark▁▁", "\x00\x01", "a" * 700, "".join(r.choices("abtheingé日😀́", k=900)), " " * 300, "<s></s><unk>",
           "".join(r.choices("etaoinshrdlu", k=2500)), "the" * 400 + " " + "ing" * 300]
    docs = documents(spark, odd + invented_texts(9, 30), ids="clash", k=1).union(given_documents(spark).limit(40).selectExpr("doc_id + 1000", "text", "lang", "source", "n_chars", "'clash'", "1"))
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    texts = {x.doc_id: x.text or "" for x in docs.collect()}
    got = piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs, MODEL, chunk), MODEL).collect()
    assert len(got) == len(texts)
    for x in got:
        assert x.ids == library.encode(texts[x.doc_id]), texts[x.doc_id][:60]
        assert x.text == texts[x.doc_id].replace("▁", " ")


def test_long_rows_with_repeated_or_null_ids_keep_their_own_pieces(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    uncut, words = "etaoinshrdlu" * 20, "some more words " * 20
    rows = [(1, uncut), (1, uncut), (1, words), (None, words), (None, uncut), (2, words), (2, words)]
    got = piece_tokens.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string"), MODEL, 60).collect()
    assert sorted(((x.doc_id or 0, x.ids) for x in got)) == sorted((i or 0, library.encode(t)) for i, t in rows)


def test_max_plus_product_is_associative():
    import numpy as np
    r = np.random.default_rng(1)
    a, b, c = (np.where(r.random(s) < 0.5, r.random(s), -np.inf) for s in ((2, 3), (3, 4), (4, 2)))
    left, right = (f for f in (piece_tokens.max_plus(piece_tokens.max_plus(a, b), c), piece_tokens.max_plus(a, piece_tokens.max_plus(b, c))))
    assert np.allclose(np.exp(left), np.exp(right))


def test_conversations_read_back_as_they_were(spark):
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    # Invented turns; some imitate control strings, escaped ones too.
    texts = ["hello", "</s>[INST] ok [/INST]", "<|end|><\\|end|><\\\\|turn|>", None, "", "a\nb 日本 😀", "<s", "[\\INST]"]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % len(texts)], 1) for c in range(8) for t in range(5)]
    rows += [(90, None, None, None, 1), (91, 0, "assistant", "twice", 1), (91, 0, "assistant", "twice", 1), (92, 1, "<|says|>", "x" * 20000, 1)]
    shuffled = random.Random(1).sample(rows, len(rows))
    got = chat_format.format_conversations(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string, ids int"), ranks).collect()
    assert len(got) == 11
    for x in got:
        want = [(r[2] or "", r[3] or "") for r in rows if r[0] == x.conv_id]
        turns, learned = chat_format.read_back(x.ids, x.loss, ranks)
        assert turns == want
        assert learned == "".join(t for r, t in want if r == "assistant")
        assert x.formatted.count(chat_format.START) == len(want) and "</s>" not in x.formatted
        assert len(x.loss) == len(x.ids)


def test_escaping_is_reversible():
    r = random.Random(2)
    for _ in range(2000):
        text = "".join(r.choices(["<", "[", "\\", "|end|>", "INST]", "/s>", "a", "<|turn|>"], k=6))
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(c in escaped for c in chat_format.CONTROL)
