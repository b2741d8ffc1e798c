"""Token-level assembly of conversations for supervised fine-tuning.

Every segment is encoded on its own and reserved ids are spliced in between, so no text can ever turn into a control
token. Control strings that occur inside texts are escaped as well, which keeps the written form unambiguous too.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, ROLE_END, END = "<|turn|>", "<|says|>", "<|end|>"
# Control strings of this and other common templates; a backslash after their first character disarms them.
CONTROL = [START, ROLE_END, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _REST), re.compile(r"([<\[])\\(\\*)" + _REST)
# How the rank files' texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, without special tokens: any text is ordinary text to it."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) }
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def reserved(ranks: bytes) -> dict[str, int]:
    """Ids of the template's marks, right after the vocabulary."""
    top = encoding(ranks).max_token_value + 1
    return {START: top, ROLE_END: top + 1, END: top + 2}


def format_conversations(turns: DataFrame, ranks: bytes) -> DataFrame:
    """(conv_id, formatted, ids, loss): one training example for each conversation.

    ``turns`` has conv_id, turn, role and text; rows are ordered by turn, ties by role and text, and repeated rows
    stay. A null role or text is empty. ``loss`` marks the tokens to learn: the assistant's texts and the end mark
    after each. An example is one row of the result, so one conversation's tokens meet in one task; the texts are
    escaped and encoded before that, wherever they are read. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in batches:
            written = [[escape(x) for x in batch.column(n).to_pylist()] for n in ("role", "text")]
            ids = [pa.array([coder.encode_ordinary(x) for x in column], pa.list_(pa.int32())) for column in written]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), *(pa.array(c, pa.string()) for c in written), *ids],
                ["conv_id", "turn", "role", "text", "role_ids", "text_ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = reserved(ranks)
        for batch in batches:
            for conv_id, segments in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "segments"))):
                parts = [p for s in segments for p in ([marks[START]], s["role_ids"], [marks[ROLE_END]], s["text_ids"], [marks[END]])]
                ends = np.cumsum([len(p) for p in parts])
                # +1 where a learned text starts and -1 behind its end mark: the prefix sum is the mask.
                steps = np.zeros(ends[-1] + 1, np.int32)
                for k, s in enumerate(segments):
                    if s["role"] == LEARNED_ROLE:
                        steps[ends[5 * k + 2]] += 1
                        steps[ends[5 * k + 4]] -= 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([conv_id], batch.column("conv_id").type),
                    pa.array(["".join(f"{START}{s['role']}{ROLE_END}{s['text']}{END}" for s in segments)], pa.string()),
                    pa.array([[i for p in parts for i in p]], pa.list_(pa.int32())),
                    pa.array([np.cumsum(steps)[:-1].astype(bool).tolist()], pa.list_(pa.bool_())),
                ], ["conv_id", "formatted", "ids", "loss"])

    clean = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    segments = clean.mapInArrow(encode, "conv_id long, turn long, role string, text string, role_ids array<int>, text_ids array<int>")
    return (
        segments.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "role_ids", "text_ids"))).alias("segments"))
        .mapInArrow(assemble, "conv_id long, formatted string, ids array<int>, loss array<boolean>")
    )


def read_back(ids: list[int], loss: list[bool], ranks: bytes) -> tuple[list[tuple[str, str]], str]:
    """The (role, text) turns of an example, and all text under its loss mask, both unescaped."""
    coder, marks = encoding(ranks), reserved(ranks)
    first = marks[START]
    bounds = [i for i, x in enumerate(ids) if x >= first]
    turns, learned = [], []
    for start, middle, end in zip(bounds[::3], bounds[1::3], bounds[2::3]):
        turns.append((unescape(coder.decode(ids[start + 1:middle])), unescape(coder.decode(ids[middle + 1:end]))))
        under = [i for i, m in zip(ids[middle + 1:end], loss[middle + 1:end]) if m]
        learned.append(unescape(coder.decode(under)))
    return turns, "".join(learned)
