"""SentencePiece encoding and decoding of corpora, giant documents included.

A giant document is cut into chunks that different tasks encode. A piece may lie across a cut, so each chunk first
gives a transfer matrix: for every piece that may lie across its left cut and every one across its right cut, 0 if the
model's encoding can run from the one to the other and minus infinity if not. Max-plus products of these matrices
give the one piece that crosses each cut, and then every chunk is encoded on its own. The result equals the
library's encoding of the whole text.

Why this is exact: pieces are merged by rank, so any run of pieces of an encoding is also the encoding of its own
text, and two encodings that share a piece can be joined at it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import saved, texts

CACHED_UNITS = 400_000
UNIT = re.compile(" +[^ ]*")
NONE = -np.inf


class PieceCodec:
    """Encodes text without the model's own leading space; a word with the spaces before it is encoded once."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        hidden = [self.model.is_control(i) or self.model.is_unknown(i) for i in range(size)]
        self.texts = [b"" if h else bytes([int(n[3:5], 16)]) if b else n.replace("▁", " ").encode() for n, b, h in zip(names, self.is_byte, hidden)]
        self.known = {n.replace("▁", " ") for n, b, h in zip(names, self.is_byte, hidden) if not b and not h}
        self.longest = max(map(len, self.known))
        self.cache: dict[str, bytes] = {}
        self.lengths = np.array([len(t) for t in self.texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(self.texts), np.uint8)

    def raw(self, text: str) -> list[int]:
        """Ids of ``text`` as it is. A line break never joins its neighbours, so it can hide the added space."""
        return self.model.encode("\n" + text)[2:]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text whose cuts at either end no piece crosses."""
        parts = []
        for unit in UNIT.findall(text) if text.startswith(" ") else [text]:
            ids = self.cache.get(unit)
            if ids is None:
                ids = array("i", self.raw(unit)).tobytes()
                if len(self.cache) < CACHED_UNITS and len(unit) < 64:
                    self.cache[unit] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a whole encoding: its pieces in a row without the leading space."""
        if not len(ids):
            return ""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        data = self.blob[np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(ends[-1])].tobytes()
        return data[data.startswith(b" "):].decode("utf-8", "replace")

    def first(self, ids: list[int]) -> tuple[int, int]:
        """Characters and ids of the first piece; the bytes of one character count as one piece."""
        if not self.is_byte[ids[0]]:
            return len(self.texts[ids[0]].decode()), 1
        lead = self.texts[ids[0]][0]
        return 1, 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4

    def last(self, ids: list[int]) -> int:
        """Characters of the last piece."""
        return 1 if self.is_byte[ids[-1]] else len(self.texts[ids[-1]].decode())

    def crossing(self, around: str, cut: int) -> list[tuple[int, int]]:
        """The pieces (start, end), counted from the cut, that may hold the character before it."""
        low, high = max(0, cut - self.longest), min(len(around), cut + self.longest)
        return [
            (s - cut, e - cut) for s in range(low, cut) for e in range(cut, min(high, s + self.longest) + 1)
            if e - s == 1 or around[s:e] in self.known
        ]


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def spaced(text: str) -> str:
    """The text as the model sees it: one space in front, and its space mark read as a space."""
    return " " + text.replace("▁", " ") if text else ""


def cuts(text: str, size: int) -> list[tuple[int, bool]]:
    """About every ``size`` characters a cut, and whether it is free: before a space after a word, where no piece crosses."""
    out, at = [(0, True)], size
    while at < len(text):
        free = text.rfind(" ", at - size // 2, at)
        while free > at - size // 2 and text[free - 1] == " ":
            free -= 1
        ok = free > at - size // 2
        out.append((free, True) if ok else (at, False))
        at = out[-1][0] + size
    return [*out, (len(text), True)]


def transfer(c: PieceCodec, text: str, left: int, right: int, free: tuple[bool, bool]) -> np.ndarray:
    """The transfer matrix of text[left:right], where ``text`` also holds what surrounds the chunk."""
    entries = [(0, 0)] if free[0] else c.crossing(text, left)
    exits = [(0, 0)] if free[1] else c.crossing(text, right)
    out = np.full((len(entries), len(exits)), NONE)
    if free[0] and free[1]:
        return np.zeros((1, 1))
    # A piece in the middle that the encodings from the left and from the right share joins them.
    middle, at = c.raw(text[left:right]), left
    while True:
        size, n = c.first(middle)
        if at + size >= (left + right) // 2:
            break
        at, middle = at + size, middle[n:]
    heads = {s: c.raw(text[left + s:at + size]) for s in {s for s, _ in entries}}
    tails = {e: c.raw(text[at:right + e]) for e in {e for _, e in exits}}
    for s, head in heads.items():
        for e, tail in tails.items():
            if c.last(head) == size and c.first(tail)[0] == size:
                first, last = c.first(head)[0], c.last(tail)
            else:
                ids = c.raw(text[left + s:right + e])
                first, last = c.first(ids)[0], c.last(ids)
            for i, entry in enumerate(entries):
                for j, leave in enumerate(exits):
                    if entry[0] == s and leave[1] == e and (free[0] or entry[1] - s == first) and (free[1] or e - leave[0] == last):
                        out[i, j] = 0.0
    return out


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The associative product of two transfer matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """The state at every inner cut on the best path through all chunks."""
    before = list(accumulate(matrices, max_plus))
    after = list(accumulate(reversed(matrices), lambda a, b: max_plus(b, a)))[::-1]
    return [int((p[0] + s[:, 0]).argmax()) for p, s in zip(before, after[1:])]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.empty(0, np.int32)])))


def encode_pieces(docs: DataFrame, model: bytes, chunk_chars: int = 50_000) -> DataFrame:
    """(doc_id, ids): the piece ids of every whole text, as the model's library encodes it.

    Texts of up to ``chunk_chars`` characters are encoded where they are read; longer ones are cut and spread over
    the cluster. A null or empty text has no ids. Every row is encoded on its own, also if its doc_id is null or repeated.
    """
    rows = texts(docs)
    long = F.length("text") > chunk_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [c.encode(spaced(t)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(ids)], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = codec(model).longest
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(n).to_pylist() for n in ("row", "doc_id", "text"))):
                text = spaced(text)
                marks = cuts(text, chunk_chars)
                out = []
                for k, ((left, free_left), (right, free_right)) in enumerate(zip(marks, marks[1:])):
                    low = max(0, left - margin)
                    out.append((row, doc_id, k, text[low:right + margin], left - low, right - low, free_left, free_right))
                yield pa.RecordBatch.from_pylist([dict(zip(CHUNK, r)) for r in out], schema=CHUNK_ARROW)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            for r in batch.to_pylist():
                m = transfer(c, r["text"], r["left"], r["right"], (r["free_left"], r["free_right"]))
                yield pa.RecordBatch.from_pydict({"row": [r["row"]], "k": pa.array([r["k"]], pa.int32()), "wide": pa.array([m.shape[1]], pa.int32()), "matrix": [m.ravel().tolist()]})

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, steps in zip(*(batch.column(n).to_pylist() for n in ("row", "steps"))):
                found = crossings([np.array(s["matrix"]).reshape(-1, s["wide"]) for s in steps])
                n = len(steps)
                yield pa.RecordBatch.from_pydict({"row": [row] * n, "k": pa.array(range(n), pa.int32()), "enter": pa.array([0, *found], pa.int32()), "leave": pa.array([*found, 0], pa.int32())})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            for r in batch.to_pylist():
                start, skip, end = r["left"], 0, r["right"]
                if not r["free_left"]:
                    start += c.crossing(r["text"], r["left"])[r["enter"]][0]
                if not r["free_right"]:
                    end += c.crossing(r["text"], r["right"])[r["leave"]][1]
                span = r["text"][start:end]
                ids = c.encode(span) if r["free_left"] else np.array(c.raw(span), np.int32)
                skip = 0 if r["free_left"] else c.first(ids.tolist())[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["row"]]), pa.array([r["doc_id"]], pa.int64()), pa.array([r["k"]], pa.int32()), _lists([ids[skip:]])], ["row", "doc_id", "k", "ids"])

    short = rows.where(~long).mapInArrow(whole, "doc_id long, ids array<int>")
    # A task writes all chunks of its rows at once, so a retry can't mix the numbers that rows get here.
    numbered = rows.where(long).withColumn("row", F.monotonically_increasing_id())
    chunks = saved(numbered.mapInArrow(cut, CHUNK_SCHEMA), "piece_chunks").repartition("row", "k")
    states = (
        chunks.mapInArrow(matrices, "row long, k int, wide int, matrix array<double>")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("k", "wide", "matrix"))).alias("steps"))
        .mapInArrow(chosen, "row long, k int, enter int, leave int")
    )
    traced = (
        chunks.join(states, ["row", "k"])
        .mapInArrow(trace, "row long, doc_id long, k int, ids array<int>")
        .groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("parts"))
        .select("doc_id", F.flatten("parts.ids").alias("ids"))
    )
    return short.union(traced)


CHUNK = ["row", "doc_id", "k", "text", "left", "right", "free_left", "free_right"]
CHUNK_SCHEMA = "row long, doc_id long, k int, text string, left int, right int, free_left boolean, free_right boolean"
CHUNK_ARROW = pa.schema(list(zip(CHUNK, [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_()])))


def decode_pieces(tokens: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text): the text of every encoding; null or empty ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = part.column("ids")
                values, offsets = ids.flatten().to_numpy(), ids.offsets.to_numpy()
                offsets = offsets - offsets[0]
                out = [c.decode(values[s:e]) for s, e in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(out, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(run, "doc_id long, ids array<int>, text string")
