"""Byte-pair encoding of whole texts with a vocabulary whose words end in a mark, and decoding.

A word is merged pair by pair, always the leftmost of the lowest-ranked neighbours. A segment tree over the ranks of
all adjacent pairs has that pair at its root, and each merge changes three leaves, so a word of n characters costs
n log n steps, however long it is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pluvia.llm.common import texts

PLAIN = re.compile("[a-z]+|[0-9]|[^a-z0-9]+")
NO_MERGE = 1 << 62
SLICE_CHARS = 1 << 20  # longer texts are read in slices, which end at white space
KNOWN_CHARS, KNOWN_STRINGS, KNOWN_WORDS = 40, 200_000, 800_000  # strings between spaces, and words, whose ids a worker remembers


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def merge_pairs(symbols: list[int], ranks: dict[int, int], results: list[int]) -> list[int]:
    """The symbols left when no neighbours can be merged; ``ranks`` has a rank per pair, ``results`` what each rank makes.

    Leaf i of the tree holds the rank of the pair that starts at symbol i, followed by i; an inner node holds the least of
    its two children. So the root names the leftmost pair of the lowest rank.
    """
    n = len(symbols)
    bits = max(0, n - 2).bit_length()
    size, get = 1 << bits, ranks.get
    tree = [NO_MERGE] * (2 * size)
    for i in range(n - 1):
        rank = get(symbols[i] << 32 | symbols[i + 1])
        if rank is not None:
            tree[size + i] = rank << bits | i
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    while tree[1] != NO_MERGE:
        i = tree[1] & size - 1
        gone = after[i]
        symbols[i], symbols[gone] = results[tree[1] >> bits], -1
        after[i] = following = after[gone]
        if following < n:
            before[following] = i
        # The merged pair, the one after it, and the one before it have changed.
        for leaf in (gone, i, before[i]):
            if leaf < 0 or leaf >= size:
                continue
            other = after[leaf]
            rank = get(symbols[leaf] << 32 | symbols[other]) if leaf != gone and other < n else None
            node = size + leaf
            least = tree[node] = NO_MERGE if rank is None else rank << bits | leaf
            while node > 1:
                beside = tree[node ^ 1]
                node >>= 1
                if beside < least:
                    least = beside
                if tree[node] == least:
                    break
                tree[node] = least
    return [s for s in symbols if s >= 0]


class WordCodec:
    """Ids of texts under one vocabulary file; normalising and splitting into words follow the file's own rules."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        rules = Tokenizer.from_str(vocabulary)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.word_end = spec["model"]["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in reversed(list(enumerate(merges)))}
        self.results = [self.ids[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)])
        self.last = {t[:-len(self.word_end)]: i for t, i in self.ids.items() if len(t) == len(self.word_end) + 1 and t.endswith(self.word_end)}
        self.known: dict[str, list[int]] = {}
        self.known_words: dict[str, list[int]] = {}

    @staticmethod
    def _remember(known: dict[str, list[int]], most: int, text: str, ids: list[int]) -> None:
        if len(text) <= KNOWN_CHARS:
            if len(known) >= most:
                known.clear()
            known[text] = ids

    def _word(self, word: str) -> list[int]:
        found = self.known_words.get(word)
        if found is None:
            symbols = [*map(self.ids.__getitem__, word[:-1]), self.last[word[-1]]]
            found = merge_pairs(symbols, self.ranks, self.results)
            self._remember(self.known_words, KNOWN_WORDS, word, found)
        return found

    def _string(self, string: str) -> list[int]:
        """Ids of a string without white space; the vocabulary's marks stand for themselves."""
        out: list[int] = []
        if string.isascii() and string.isprintable() and "'" not in string and "<" not in string:
            # Nothing to normalise but case, and only letters, digits and signs to tell apart.
            for word in PLAIN.findall(string.lower()):
                out += self._word(word)
            self._remember(self.known, KNOWN_STRINGS, string, out)
            return out
        for part in self.marks.split(string):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    out += self._word(word)
        self._remember(self.known, KNOWN_STRINGS, string, out)
        return out

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0
        while start < len(text):
            end = start + SLICE_CHARS
            while end < len(text) and text[end] not in " \n":
                end += 1
            ids: list[int] = []
            # No word crosses a space or line break, nor does any rule of the normaliser.
            for string in text[start:end].replace("\n", " ").split(" "):
                if string:
                    ids += self.known.get(string) or self._string(string)
            parts.append(np.array(ids, np.int32))
            start = end
        return np.concatenate(parts) if parts else np.empty(0, np.int32)


@lru_cache(maxsize=1)
def codec(vocabulary: str) -> WordCodec:
    return WordCodec(vocabulary)


def encode_words(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids): the ids of every whole text, as the vocabulary's library gives them without added marks.

    A null, empty or blank text has no ids. Rows are encoded one by one, so repeated or null doc_ids do no harm; other
    columns are ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(vocabulary)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [c.encode(t) for t in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    rows = texts(docs)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_words(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, text): the tokens of every row of ``tokens`` (doc_id, ids), with a space between them.

    A vocabulary of this kind names no decoder, so word ends stay marked, and case and white space of the original text
    don't come back. Null or empty ids give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = codec(vocabulary).tokens
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = part.column("ids")
                offsets = ids.offsets.to_numpy()
                words = pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), names.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pc.binary_join(words, " ")], ["doc_id", "ids", "text"])

    rows = tokens.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
