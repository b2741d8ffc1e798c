"""Credentials in texts: long mixed tokens and values given to a credential's name are candidates, and a random forest
removes the false positives.

The forest sees a candidate's length, its transitions between kinds of characters, how much of it dictionary words
cover, whether it looks like part of a path or of a sentence, and the words next to it. It learns from findings that people or rules
have labelled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import saved, texts

# Possessive repeats read a run once, however long it is.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=.-])(?=[A-Za-z+/_=.-]*+[0-9])[A-Za-z0-9+/_=.-]{16,}+")
CREDENTIAL = re.compile(r"(?i)token|secret|pass(?:w|phrase|code|_|\b)|pwd|api.?key|access.?key|private|auth(?!or(?!i))|bearer|credential")
NAME = re.compile(r"""(?i)(?<![a-z0-9_.-])((?:(?:api|access|private) )?+[a-z0-9_.-]++)(?:\\?["'])?[ \t]*+(?:[:=]=?>?|>)[ \t]*+""")
LEADING_NAME = re.compile(r"[A-Za-z_.-][A-Za-z0-9_.-]*+=(?!=|$)")
# In quotes up to the closing one, else up to a separator, without the brackets and full stops behind it.
VALUE = re.compile(
    r"""(?i)(\\?["'])(?!\1)(?:(?:bearer|basic) +)?+([^\n]+?)(?<!\\)\1|(?:(?:bearer|basic) +)?+([^\s"',;&<>()\[\]{}](?:[^\s"',;&<>]*[^\s"',;&<>()\[\]{}.])?)""")
HARMLESS = re.compile(r"(?i)commit|sha\d*|md5|checksum|digest|hash|uuid|guid|etag|revision|order|invoice|isbn|card|phone|version")
# The password or token in front of a URL's host.
LOGIN = re.compile(r"://(?:[^\s/:@]*+:)?([^\s/:@]++)@")
# Short marks in front of a random tail, as many services issue their keys.
MARKED = re.compile(r"(?:[a-z]{2,8}[_-]){1,3}(?![0-9a-f]+$)(?=[A-Za-z]*[0-9])[A-Za-z0-9]{16,}")
# A credential's name, and how a value is given to it.
NAMED = (r"(?i)(?:token(?!s)|secret|passw|passphrase|pwd|credential|authorization|(?:api|access|private|secret)[ ._-]?key)[\w.-]*[\"']?\s*"
         r"(?:[=:]|=>|>)\s*(?:[\"']|&quot;)?(?:(?:bearer|basic) +)?$|\bbearer +$")
WORDS = re.compile(r"[A-Za-z]{4,}")
NEAR = 32
FEATURES = ["length", "digits", "upper", "entropy", "transitions", "dictionary", "path", "credential", "harmless", "assigned", "hex", "prose"]


def features(value: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    n = len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    counts = Counter(value)
    login = after[:1] == "@" and re.search(r"://(?:[^\s/:@]*:)?$", before) is not None
    covered = sum(len(w) for w in WORDS.findall(value) if w.lower() in dictionary)
    return [
        float(n),
        kinds.count("d") / n,
        kinds.count("u") / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        covered / n,
        float(not login and ("/" in value or "\\" in before[-2:] or re.search(r"\.\w{2,4}$", value) is not None or "://" in before[-12:])),
        float(login or MARKED.fullmatch(value) is not None or CREDENTIAL.search(before) is not None),
        float(HARMLESS.search(before) is not None),
        float(login or re.search(r"(?i)[=:>]\s*[\"']?(?:(?:bearer|basic) +)?$", before) is not None) + float(after[:1] in ("'", '"') and after != ""),
        float(re.fullmatch(r"[0-9a-fA-F]+", value) is not None),
        float(re.fullmatch(r"[A-Z]?[a-z]+", value) is not None and re.match(r" +\w", after) is not None),
    ]


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of all long tokens, of the values given to credentials' names and of logins in URLs.

    Of equal starts the latter two count.
    """
    spans, at = {}, 0
    for token in TOKEN.finditer(text):
        name = LEADING_NAME.match(text, *token.span())
        spans[name.end() if name else token.start()] = token.end()
    while name := NAME.search(text, at):
        at = name.end()
        if CREDENTIAL.search(name[1]) and (value := VALUE.match(text, at)):
            start, spans[start] = value.span(value.lastindex)
            at = value.end()
    for login in LOGIN.finditer(text):
        # A token may reach back over the slashes.
        spans.pop(login.start() + 1, None)
        spans[login.start(1)] = login.end(1)
    return sorted(spans.items())


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, value, before, after): every candidate, and the text next to it.

    Candidates are tokens of 16 characters or more with a digit, what stands for a login in a URL, and values of any length
    and kind that are assigned to a credential's name, which may hold further ones. Offsets count code points, end exclusive. A null or empty text
    has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                (doc_id, start, end, text[start:end], text[max(0, start - NEAR):start], text[end:end + NEAR])
                for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")))
                for start, end in candidates(text)
            ]
            columns = list(zip(*out)) or [[]] * 6
            types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "end", "value", "before", "after"])

    return texts(docs).mapInArrow(run, "doc_id long, start int, end int, value string, before string, after string")


def with_features(found: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """``found`` with the features of each candidate; a null value or neighbour reads as empty."""
    compute = F.udf(lambda v, b, a: features(v or " ", b or "", a or "", dictionary), "array<double>", useArrow=True)
    return found.withColumn("features", array_to_vector(compute("value", "before", "after")))


def labelled_by_signs(found: DataFrame) -> DataFrame:
    """(value, before, after, is_secret) of the candidates that independent signs agree on; the others are left out.

    A credential's name in front and a random look speak for a secret; a number, a word of a sentence, a file, an
    email address or the name of something harmless against it.
    """
    value, before, after = (F.coalesce(c, F.lit("")) for c in ("value", "before", "after"))
    signs = [
        (before.rlike(NAMED), 2),
        ((F.length(value) >= 16) & value.rlike("[A-Za-z]") & value.rlike("[0-9]") & ~value.rlike("[/.]"), 1),
        (value.rlike("^[0-9.]+$"), -3),
        (value.rlike("^[A-Z]?[a-z]+$") & after.rlike(r"^ +\w"), -3),
        (value.rlike(r"/|\.[a-z]{2,4}$") & ~before.rlike(NAMED), -1),
        (after.startswith("@") & ~before.contains("://"), -3),
        (F.substring(before, -16, 16).rlike(HARMLESS.pattern), -2),
    ]
    total = sum((F.when(sign, weight).otherwise(0) for sign, weight in signs), F.lit(0))
    labelled = found.select("value", "before", "after", total.alias("total"))
    return labelled.where("total <> 1").select("value", "before", "after", (F.col("total") > 1).alias("is_secret"))


def frequent_words(docs: DataFrame, count: int = 5000) -> frozenset[str]:
    """The ``count`` commonest words of four letters or more in all documents, in lower case."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("(?<![a-z0-9])[a-z]{4,}+(?![a-z0-9])"), F.lit(0))).alias("word"))
    top = words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(count)
    return frozenset(r.word for r in top.collect())


def scan_secrets(found: DataFrame, labelled: DataFrame, dictionary: frozenset[str] = frozenset(), train_rows: int = 20_000, trees: int = 30) -> DataFrame:
    """``found`` (of ``find_candidates``) with score, the probability of a real secret, and is_secret.

    ``labelled`` has value, before, after and is_secret (null: left out); at most ``train_rows`` of its rows, picked
    by a hash of the value, train the forest. If they know one class only, every candidate gets that class; without
    any labelled row every candidate counts as a secret, so that nothing is missed.
    """
    rows = labelled.where(F.col("is_secret").isNotNull()).select("value", "before", "after", F.col("is_secret").cast("double").alias("label"))
    picked = saved(with_features(rows.orderBy(F.xxhash64("value"), "value", "before").limit(train_rows), dictionary).select("features", "label"), "secret_findings")
    classes = [r.label for r in picked.select("label").distinct().collect()]
    if len(classes) < 2:
        only = classes[0] if classes else 1.0
        return found.withColumn("score", F.lit(only)).withColumn("is_secret", F.lit(only == 1.0))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7).fit(picked)
    scored = forest.transform(with_features(found, dictionary))
    return (
        scored.withColumn("score", vector_to_array("probability")[1])
        .withColumn("is_secret", F.col("score") >= 0.5)
        .select(*found.columns, "score", "is_secret")
    )
