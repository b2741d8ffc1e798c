"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints are compared on vertically stored bits: plane k holds bit k of every fingerprint of a block, so
one XOR compares a query with 64 fingerprints at a time and a few carry-save counters add up all their
distances together. Fingerprints meet in a block only if they agree on enough of their bit groups, which any two
within the radius do, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import map_texts, saved, texts
from pluvia.llm.components import component_labels

BITS = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
FIRST_PLANES = 24  # after so many planes nearly every word of unrelated fingerprints has passed the radius


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(flat[s:e], 42) for s, e in zip(starts, last)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp) for every document; words are runs of non-white-space with A-Z in lower case."""
    return map_texts(texts(docs), lambda t: (fingerprint(t, shingle_words),), "doc_id long, fp long", ["fp"])


def close_pairs(fps: np.ndarray, radius: int, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of ``fps`` (uint64) that differ in at most ``radius`` bits, a band of rows at a time."""
    n = len(fps)
    lanes = -(-n // 64)
    bits = np.unpackbits(fps.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((lanes * 64, BITS), np.uint8)
    padded[:n] = bits
    planes = np.packbits(np.ascontiguousarray(padded.T), axis=1, bitorder="little").view("<u8")
    masks = np.where(bits.T == 1, ALL, np.uint64(0))
    levels = radius.bit_length()
    for top in range(0, n, rows):
        size = min(rows, n - top)
        # Each counter starts so that its carry leaves the top level exactly when the distance passes the radius.
        start = (1 << levels) - 1 - radius
        counters = [np.full((size, lanes), ALL if start >> k & 1 else 0, np.uint64) for k in range(levels)]
        over = np.zeros((size, lanes), np.uint64)

        def add(x: np.ndarray) -> None:
            for k in range(levels):
                carry = counters[k] & x
                counters[k] ^= x
                x = carry
            np.bitwise_or(over, x, out=over)

        for k in range(FIRST_PLANES):
            add(planes[k][None, :] ^ masks[k, top:top + size, None])
        row, lane = np.nonzero(over != ALL)
        counters, over = [c[row, lane] for c in counters], over[row, lane]
        for k in range(FIRST_PLANES, BITS):
            add(planes[k][lane] ^ masks[k][top + row])
        hit = np.nonzero(over != ALL)[0]
        near = np.unpackbits((~over[hit]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(near)
        i, j = top + row[hit[at]], lane[hit[at]] * 64 + bit
        keep = (i < j) & (j < n)
        yield i[keep], j[keep]


def forest(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges joining each fingerprint to the first of its group in this block: at most one for each."""
    root = np.arange(len(fps))
    for i, j in close_pairs(fps, radius):
        while len(i):
            a, b = root[i], root[j]
            low, high = np.minimum(a, b), np.maximum(a, b)
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(root, high[apart], low[apart])
            while (root != root[root]).any():
                root = root[root]
            i, j = i[apart], j[apart]
    moved = np.nonzero(root != np.arange(len(fps)))[0]
    return root[moved], moved


def links(distinct: DataFrame, radius: int, block: int = 2048, groups: int | None = None) -> DataFrame:
    """Edges (a, b) connecting all of the distinct fingerprints ``fp`` that lie within ``radius`` of each other.

    The bits are cut into ``groups`` runs; two fingerprints within the radius agree on at least
    ``groups - radius`` of them, so they share a key in one of the tables below. A key shared by more than
    ``block`` fingerprints is dealt out as pairs of blocks over many tasks. Only a spanning forest of a block
    leaves its task.
    """
    groups = groups or radius + 2
    edges = [round(k * BITS / groups) for k in range(groups + 1)]
    runs = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(groups)]
    masks = [sum(c) for c in combinations(runs, groups - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("key")) for t, m in enumerate(signed)])
    members = distinct.select("fp", F.explode(keys).alias("k")).select("fp", "k.t", "k.key")
    crowded = members.groupBy("t", "key").agg(F.count("*").alias("n")).where(F.col("n") > block)
    parts = F.coalesce(F.ceil(F.col("n") / block), F.lit(1)).cast("int")
    dealt = (
        members.join(crowded, ["t", "key"], "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("t", "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(parts: list[np.ndarray]) -> pa.RecordBatch:
            fps = np.unique(np.concatenate(parts))
            a, b = forest(fps.view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(fps[a]), pa.array(fps[b])], ["a", "b"])

        held: list[np.ndarray] = []
        for batch in batches:
            column = batch.column("fps")
            values, offsets = column.flatten().to_numpy(), column.offsets.to_numpy()
            offsets = offsets - offsets[0]
            for s, e in zip(offsets[:-1], offsets[1:]):
                # Small groups share a block: comparing strangers too costs little and can only find true links.
                held.append(values[s:e])
                if sum(map(len, held[-64:])) >= block or len(held) >= 512:
                    yield out(held)
                    held = []
        if held:
            yield out(held)

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents chained by fingerprints at most ``radius`` bits apart.

    fingerprint is 16 hex digits; component_id is the smallest doc_id reachable. A null or blank text has
    fingerprint zero and is linked like any other. Documents with equal fingerprints are folded into one before any
    comparison. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    marks = saved(fingerprints(docs, shingle_words), "simhash_fingerprints")
    distinct = saved(marks.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash_distinct")
    labels = component_labels(links(distinct.select("fp"), radius)).select(F.col("node").alias("fp"), "label")
    grouped = distinct.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    least = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    of_fp = grouped.join(least, "label").select("fp", "component_id")
    return marks.join(of_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
