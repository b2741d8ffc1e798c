"""Repeated three-line passages against a plain scan."""

import random

from llm.corpus import documents
from pluvia.llm import line_windows


def expected(texts, window=3):
    seen, out = set(), []
    for text in texts:
        lines, gone = (text or "").split("\n"), set()
        for i in range(len(lines) - window + 1):
            w = tuple(x.strip(" ") for x in lines[i:i + window])
            if not any(w):
                continue
            if w in seen:
                gone.update(range(i, i + window))
            seen.add(w)
        kept = [x for i, x in enumerate(lines) if i not in gone]
        out.append(("\n".join(kept) if gone else text, len(lines), len(gone)))
    return out


def test_removed_lines_equal_a_plain_scan(spark):
    r = random.Random(8)
    texts = [None, "", "one line", "\n\n\n\n\n", "a\nb\nc", "a\nb\nc", " a\nb \nc\nd", "a\na\na\na\na\na"]
    texts += ["\n".join(r.choices("abcd", k=r.randint(1, 9))) for _ in range(80)] + ["\n".join(map(str, range(20000)))] * 2
    docs = documents(spark, texts, n_lines="clash", pos=1, first="clash")
    got = line_windows.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(x.text, x.n_lines, x.n_removed) for x in got] == expected(texts)
    assert got[0].source == "made up" and got[0].pos == 1


def test_empty_table(spark):
    assert line_windows.drop_repeated_lines(documents(spark, [])).count() == 0


def test_rows_of_one_id_lose_only_their_own_passages(spark):
    # Made-up rows: repeated and null ids with different texts.
    rows = [(1, "a\nb\nc"), (2, "x\ny\nz"), (3, "a\nb\nc\nd"), (3, "own\nlines\nof\nthis"), (None, "x\ny\nz\nlast"), (None, "q\nr\ns")]
    got = line_windows.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Null comes before all ids, so the passage of document 2 is the later one.
    assert sorted((x.doc_id or 0, x.text) for x in got) == [(0, "q\nr\ns"), (0, "x\ny\nz\nlast"), (1, "a\nb\nc"), (2, ""), (3, "d"), (3, "own\nlines\nof\nthis")]
