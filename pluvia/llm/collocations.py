"""Collocations: phrases whose words occur together far more often than apart would suggest, per language.

Every task counts phrases in a shallow trie of word ids with hash containers as leaves; a container that grows too
large bursts into a node with smaller ones. When the trie reaches its limit, whole subtrees leave it, largest first, as
runs of text lines sorted by partition. A partition holds the phrases of some first words, dealt out by
what follows, so no common word or pair ends up in one task. Spark merges the runs of a partition into exact counts.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.llm.common import join_crowded, saved

MAX_WORDS = 3
ID_BITS = 21  # a phrase is one number: three word ids of 21 bits, 0 for none
DIGIT_BITS = 6
DIGITS = (42, 48, 21, 27)  # where the digits lie that the trie's levels look at: two of the first word, two of the second
END = b"."
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + END * 9)
PREFIXES, SPLITS = 1024, 32
COUNT = "decimal(12,0)"


class WordIds(dict):
    """Word -> id from 1, given out on first sight; 0 stands for the end of a piece."""

    def __init__(self) -> None:
        super().__init__({END: 0})
        self.words: list[bytes | None] = [None]
        self.marks = [0]  # checksums: the same for a word in every task
        self.size = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self.words)
        self.words.append(word)
        self.marks.append(crc32(word))
        self.size += len(word)
        return found


class PhraseTrie:
    """Counts of phrases. A node has a slot for each value of one digit of the first words' ids, then of the second's.

    A slot holds a hash container of all phrases below it, or another node once the container has burst.
    """

    def __init__(self, burst: int = 1 << 16, level: int = 0) -> None:
        self.burst, self.level = burst, level
        self.slots: dict[int, Counter | PhraseTrie] = {}

    def __len__(self) -> int:
        return sum(map(len, self.slots.values()))

    def add(self, keys: np.ndarray) -> None:
        """Count every phrase of ``keys``, which may repeat."""
        digits = (keys >> DIGITS[self.level] & (1 << DIGIT_BITS) - 1).astype(np.uint8)
        order = np.argsort(digits, kind="stable")
        keys, ends = keys[order], np.cumsum(np.bincount(digits, minlength=1 << DIGIT_BITS))
        for digit, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if start == end:
                continue
            slot = self.slots.setdefault(digit, Counter())
            if isinstance(slot, PhraseTrie):
                slot.add(keys[start:end])
                continue
            slot.update(keys[start:end].tolist())
            if len(slot) > self.burst and self.level + 1 < len(DIGITS):
                self.slots[digit] = PhraseTrie(self.burst, self.level + 1)
                self.slots[digit]._deal(slot)

    def _deal(self, box: Counter) -> None:
        for key, n in box.items():
            self.slots.setdefault(key >> DIGITS[self.level] & (1 << DIGIT_BITS) - 1, Counter())[key] = n

    def boxes(self) -> Iterator[Counter]:
        for slot in self.slots.values():
            yield from slot.boxes() if isinstance(slot, PhraseTrie) else [slot]

    def take(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees, at least ``least`` phrases in all, and return their phrases and counts."""
        whole, taken = PhraseTrie(), 0
        for digit in sorted(self.slots, key=lambda d: len(self.slots[d]), reverse=True):
            if taken >= least:
                break
            whole.slots[digit] = self.slots.pop(digit)
            taken += len(whole.slots[digit])
        boxes = list(whole.boxes())
        read = lambda part: np.concatenate([np.empty(0, np.int64), *[np.fromiter(part(b), np.int64, len(b)) for b in boxes]])
        return read(Counter.keys), read(Counter.values)


def phrases(ids: np.ndarray) -> np.ndarray:
    """Every phrase in a stream of word ids, as often as it occurs; id 0 ends a piece."""
    padded = np.concatenate((ids, np.zeros(MAX_WORDS, np.int64)))
    keys, whole = [], np.ones(len(ids), bool)
    key = np.zeros(len(ids), np.int64)
    for k in range(MAX_WORDS):
        word = padded[k:k + len(ids)]
        whole &= word > 0
        key |= word << ID_BITS * (MAX_WORDS - 1 - k)
        keys.append(key[whole])
    return np.concatenate(keys)


class PhraseCounter:
    """One task's tries, a trie for each language, over shared word ids."""

    def __init__(self, limit: int, stream: int = 1 << 17, vocabulary_bytes: int = 1 << 26) -> None:
        self.limit, self.stream, self.vocabulary_bytes = limit, stream, vocabulary_bytes
        self.ids, self.tries, self.waiting, self.totals = WordIds(), {}, {}, Counter()

    def read(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        text, start = text.translate(FOLD), 0
        while start < len(text):
            end = text.find(END, start + self.stream) + 1 or len(text)
            waiting = self.waiting.setdefault(lang, array("q"))
            waiting.extend(map(self.ids.__getitem__, text[start:end].replace(END, b" " + END + b" ").split()))
            waiting.append(0)
            start = end
            if sum(map(len, self.waiting.values())) >= self.stream:
                self._count()
                held = sum(map(len, self.tries.values()))
                if held > self.limit:
                    yield from self.spill(0.5)
                if len(self.ids) >= (1 << ID_BITS) - self.stream or self.ids.size > self.vocabulary_bytes:
                    yield from self.finish()

    def _count(self) -> None:
        for lang, waiting in self.waiting.items():
            ids = np.frombuffer(waiting, np.int64)
            self.totals[lang] += int(np.count_nonzero(ids))
            self.tries.setdefault(lang, PhraseTrie()).add(phrases(ids))
        self.waiting = {}

    def spill(self, share: float) -> Iterator[pa.RecordBatch]:
        """Runs of the largest subtrees that hold this share of every language's phrases."""
        for lang, trie in self.tries.items():
            keys, counts = trie.take(math.ceil(share * len(trie)))
            if len(keys):
                yield self._runs(lang, keys, counts)

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Runs of all that is left; the next words start a new vocabulary. The empty phrase counts all words."""
        self._count()
        yield from self.spill(1.0)
        for lang, n in self.totals.items():
            yield self._runs(lang, np.zeros(1, np.int64), np.array([n]))
        self.ids, self.tries, self.totals = WordIds(), {}, Counter()

    def _runs(self, lang: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """(lang, part, run): for each partition one text with a line "phrase<tab>count" for every phrase."""
        marks = np.array(self.ids.marks, np.int64)
        low = (1 << ID_BITS) - 1
        of = lambda k: keys >> ID_BITS * (MAX_WORDS - 1 - k) & low
        part = marks[of(0)] % PREFIXES * SPLITS + (marks[of(1)] * 31 + marks[of(2)]) % SPLITS
        order = np.argsort(part.astype(np.uint16), kind="stable")
        keys, counts, part = keys[order], counts[order], part[order]
        words = pa.array(self.ids.words, pa.binary())
        # Absent words are null and skipped; the first is never null, so that the empty phrase keeps its place.
        columns = [(words if k else words.fill_null(b"")).take(pa.array(of(k))) for k in range(MAX_WORDS)]
        phrase = pc.binary_join_element_wise(*columns, b" ", null_handling="skip")
        lines = pc.binary_join_element_wise(phrase, pa.array(counts).cast(pa.string()).cast(pa.binary()), b"\t")
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        offsets = pa.array(np.append(starts, len(part)).astype(np.int32))
        runs = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n").cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(starts)), pa.array(part[starts].astype(np.int32)), runs], ["lang", "part", "run"])


def phrase_counts(docs: DataFrame, limit: int = 700_000) -> DataFrame:
    """(lang, phrase, n): how often each phrase of one to three words occurs in the texts of a language.

    Only A-Z are lower-cased. Phrases don't cross any of ``.,;:!?`` or a line break; overlaps count. The empty phrase
    has the number of all words. ``limit`` is the number of phrases that a task holds in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(limit)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    yield from counter.read(lang, text)
        yield from counter.finish()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    runs = rows.mapInArrow(run, "lang string, part int, run string").repartition("lang", "part")
    lines = runs.select("lang", "part", F.explode(F.split("run", "\n")).alias("line"))
    return (
        lines.groupBy("lang", "part", F.substring_index("line", "\t", 1).alias("phrase"))
        .agg(F.sum(F.substring_index("line", "\t", -1).cast("long")).alias("n"))
        .drop("part")
    )


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)) in exact decimals."""
    a, left, right = (c.cast(COUNT) for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, covered_pct: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of two and three words in each language.

    A phrase that occurs ``a`` times is cut where its parts, found ``l`` and ``r`` times, explain it best: score is the
    least floor(1000000 a a / (l r)) over all cuts, the first cut at a tie. n counts the language's words. Phrases under
    ``min_count`` are left out, and so are those inside a longer one that occurs at least ``covered_pct`` percent as
    often. Of the rest each language keeps its first ``top`` by score, then a, then phrase in byte order. A null lang
    is 'und'; null, empty and blank texts have no words; repeated rows count; other columns are ignored.
    """
    counts = saved(phrase_counts(docs).where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase_counts")
    words = F.split("phrase", " ")
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def joined(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    halves = F.array(
        F.struct(F.lit(True).alias("is_left"), joined(1, F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("is_left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("part")))
    parts = cuts.select("lang", "phrase", "a", "k", F.inline(halves))
    found = join_crowded(saved(parts, "phrase_parts"), counts.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
    by_cut = found.groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("is_left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("is_left"), F.col("n"))).alias("r"))
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    scored = by_cut.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    longer = candidates.where(F.size("words") > 2).select("lang", "a", "words", inner)
    longer = longer.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    cover = longer.groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("cover"))
    kept = scored.join(cover, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("cover") < covered_pct * F.col("a"), F.lit(True)))

    # The first of every share of a language come first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shared = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        shared = shared.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return shared.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
