"""Exact removal of byte strings that repeat anywhere in a corpus.

Sorting every suffix of a corpus would move it many times over. Here only strings that can be equal meet: a string of
``length`` bytes always contains the same least-hashed gram at the same place, so strings are dealt out by that gram,
and grams that occur once are dropped before any text moves. In a task the strings of a gram are ordered as in
deep-shallow suffix sorting: by their first words with multikey sorting, and where long common prefixes
remain, with blind tries that keep only the place and byte of each branch. A gram found so often that one task
can't hold its rows is sorted in blocks first; the strings that differ within a block are then dealt out by all their bytes
and sorted with everything else. Hashes only decide where strings meet, never whether they are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import batches_by_key, texts

GRAM = 24
SHALLOW = 16
ROWS = 50_000
CROWD = 50_000  # the texts around a gram on more rows than this never meet in one task
ROW = "gram long, doc_id long, at int, n int, place int, text binary"  # strings around a gram; without text, n bytes known to repeat
SPAN = "doc_id long, start int, end int"
MIX = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _words(data: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from every position on, as numbers; ``data`` must stay alive and unchanged."""
    return np.ndarray((len(data) - 7,), order, data, strides=(1,))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share their least gram: its hash, the first start, the number of starts, and the gram's place after the first start."""
    w = _words(data)
    n = len(data) - GRAM + 1
    h = w[:n] * MIX[0] + w[8:n + 8] * MIX[1] + w[16:n + 16] * MIX[2]
    h ^= h >> np.uint64(29)
    h *= MIX[3]
    h ^= h >> np.uint64(32)
    grams = length - GRAM + 1
    least, at, span = h, np.arange(n, dtype=np.int32), 1
    while span < grams:
        step = min(span, grams - span)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        span += step
    first = np.concatenate(([0], np.nonzero(np.diff(at))[0] + 1))
    return h[at[first]], first, np.diff(np.append(first, len(at))), at[first] - first


def packed(at: np.ndarray, n: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A run's start, length and gram place in one number, to move less; n and place stay below 4096."""
    return at.astype(np.int64) << 24 | n.astype(np.int64) << 12 | place.astype(np.int64)


def unpacked(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return run >> 24, run >> 12 & 4095, run & 4095


def repeated(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes equal an earlier one of the same group; ``groups`` ascend."""
    words = _words(data, ">u8")
    out = np.zeros(len(starts), bool)
    ids = np.arange(len(starts))

    def narrowed(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` ordered by ``keys`` (the first counts most) without those alone in their group, and their new groups."""
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        new[:1] = True
        for k in keys:
            sorted_key = k[order]
            new[1:] |= sorted_key[1:] != sorted_key[:-1]
        group = np.cumsum(new)
        many = np.bincount(group)[group] > 1
        return ids[order][many], group[many]

    ids, group = narrowed(ids, groups)
    for depth in range(0, SHALLOW, 8):
        ids, group = narrowed(ids, group, words[starts[ids] + depth].astype(np.uint64))
    # The first string of a group is the spine of its trie; every other one leaves it at a depth, with a byte.
    while len(ids):
        spine = ids[np.searchsorted(group, group)]
        place, byte = np.full(len(ids), length, np.int64), np.zeros(len(ids), np.int64)
        same = np.arange(len(ids))
        for depth in [*range(SHALLOW, length - 8, 8), length - 8]:
            a, b = words[starts[ids[same]] + depth], words[starts[spine[same]] + depth]
            differ = a != b
            rows, x = same[differ], (a[differ] ^ b[differ]).astype(np.uint64)
            zeros = sum((x < np.uint64(1 << (8 * k))).astype(np.int64) for k in range(1, 8))
            place[rows] = depth + zeros
            byte[rows] = data[starts[ids[rows]] + place[rows]]
            same = same[~differ]
        equal = place == length
        out[ids[equal & (ids != spine)]] = True
        ids, group = narrowed(ids[~equal], group[~equal], place[~equal], byte[~equal])
    return out


def repeats_in(rows: pa.Table, length: int) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes covered by strings that started earlier, for rows in corpus order by gram; then every other string.

    Those are given by their doc_id and start, and their places in the last array, which holds their bytes.
    """
    gram, at, n, place = (rows.column(c).to_numpy() for c in ("gram", "at", "n", "place"))
    whole, kept, seen, last = [], [], set(), None
    for i, (g, p, text) in enumerate(zip(gram.tolist(), place.tolist(), rows.column("text").to_pylist())):
        if g != last:
            seen, last = set(), g
        # Surroundings equal to earlier ones repeat all their strings.
        if (p, text) in seen:
            whole.append(i)
        else:
            seen.add((p, text))
            kept.append((i, text))
    whole = np.array(whole, np.int64)
    index = np.array([i for i, _ in kept], np.int64)
    sizes = np.array([len(t) for _, t in kept])
    data = np.frombuffer(b"".join(t for _, t in kept) + bytes(8), np.uint8)
    starts_at = np.cumsum(sizes) - sizes
    count = n[index]
    row = np.repeat(np.arange(len(index)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    # Equal strings have their gram at the same place.
    group = np.cumsum(np.append(True, np.diff(gram[index]) != 0))[row] * 256 + place[index][row] - step + 128
    order = np.argsort(group, kind="stable")
    found = np.zeros(len(row), bool)
    found[order] = repeated(data, (starts_at[row] + step)[order], group[order], length)
    left, left_step = row[~found], step[~found]
    row, step = row[found], step[found]
    rows_hit, first = np.unique(row, return_index=True)
    last_step = step[np.append(first[1:], len(row)) - 1] if len(row) else step
    hit = index[rows_hit]
    doc_id = rows.column("doc_id").to_numpy()
    spans = pa.RecordBatch.from_arrays([
        pa.array(doc_id[np.concatenate([whole, hit])]),
        pa.array(np.concatenate([at[whole], at[hit] + step[first]]).astype(np.int32)),
        pa.array((np.concatenate([at[whole] + n[whole] - 1, at[hit] + last_step]) + length).astype(np.int32)),
    ], ["doc_id", "start", "end"])
    return spans, doc_id[index][left], at[index][left] + left_step, starts_at[left] + left_step, data


def dealt_out(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """A block of rows of common grams as known repeats, and as one row for each other string, whose gram is a hash of all its bytes."""
    spans, doc_id, at, place, data = repeats_in(rows.sort_by([(c, "ascending") for c in ("gram", "doc_id", "at")]), length)
    names = ["gram", "doc_id", "at", "n", "place", "text"]
    zeros = pa.array(np.zeros(len(spans), np.int32))
    yield pa.RecordBatch.from_arrays(
        [spans["doc_id"], spans["doc_id"], spans["start"], pc.subtract(spans["end"], spans["start"]), zeros, pa.nulls(len(spans), pa.binary())], names)
    words, strings = _words(data), np.lib.stride_tricks.sliding_window_view(data, length)
    for i in range(0, len(place), ROWS):
        part = place[i:i + ROWS]
        h = np.zeros(len(part), np.uint64)
        for depth in [*range(0, length - 8, 8), length - 8]:
            h = (h ^ words[part + depth]) * MIX[0]
            h ^= h >> np.uint64(32)
        ends = np.arange(len(part) + 1, dtype=np.int32) * length
        text = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(strings[part].tobytes())])
        yield pa.RecordBatch.from_arrays(
            [pa.array(h.view(np.int64)), pa.array(doc_id[i:i + ROWS]), pa.array(at[i:i + ROWS].astype(np.int32)),
             pa.array(np.ones(len(part), np.int32)), pa.array(np.zeros(len(part), np.int32)), text], names)


def by_document(docs: DataFrame) -> DataFrame:
    """(doc_id, rows): per document its distinct texts in order, with their number of copies and whether doc_id was null.

    A null doc_id becomes a number above all others that follows from the text.
    """
    return (
        _numbered(docs).repartition("doc_id")
        .groupBy("doc_id", "text", "no_id").agg(F.count("*").cast("int").alias("copies"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("text", "no_id", "copies"))).alias("rows"))
    )


def _numbered(docs: DataFrame) -> DataFrame:
    last = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return texts(docs).select(F.coalesce("doc_id", last).alias("doc_id"), "text", F.col("doc_id").isNull().alias("no_id"))


def remove_repeats(docs: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each whole text without its repeated bytes.

    Texts are read as UTF-8 bytes, null as empty. A byte goes if a string of ``length`` bytes that covers it also
    starts earlier: in a document with a smaller doc_id or further up in the same one. Strings are judged on the
    input, not on what is left. ``kept`` holds the remaining bytes (binary, as a cut may split a character) and
    n_spans the number of removed runs. Texts shorter than ``length`` stay whole. Rows that agree in doc_id and text
    count as one and get the same result; different texts of one doc_id follow each other in their own order, and rows
    with a null doc_id come after all others. Other columns are ignored. Grams on more than ``crowd`` rows
    go through ``dealt_out`` first, with the same result.
    """
    # One exchange of the texts by doc_id serves all passes over them.
    bodies = by_document(docs)
    firsts = (
        _numbered(docs).where(F.length("text") > 0).groupBy(F.sha2("text", 256).alias("digest"))
        .agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct().withColumn("is_first", F.lit(True))
    )
    originals = bodies.join(firsts, "doc_id").select("doc_id", "rows")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, rows in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "rows"))):
                before = 0
                for row in rows:
                    data = np.frombuffer(row["text"].encode(), np.uint8)
                    if len(data) >= length:
                        gram, at, n, place = anchors(data, length)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(gram.view(np.int64)), pa.array(np.full(len(at), doc_id)), pa.array(packed(at + before, n, place))],
                            ["gram", "doc_id", "run"])
                    before += len(data)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, rows, marks in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "rows", "marks"))):
                data = "".join(row["text"] for row in rows).encode()
                at, n, place = unpacked(np.array([m["run"] for m in marks]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([m["gram"] for m in marks]), pa.array(np.full(len(at), doc_id)), *(pa.array(x, pa.int32()) for x in (at, n, place)),
                     pa.array([data[a:a + k + length - 1] for a, k in zip(at.tolist(), n.tolist())], pa.binary())],
                    ["gram", "doc_id", "at", "n", "place", "text"])

    def surround_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in surround(batches):
            for i in range(0, batch.num_rows, ROWS):
                held.append(batch.slice(i, ROWS))
                rows += held[-1].num_rows
                if rows >= ROWS:
                    yield from dealt_out(pa.Table.from_batches(held), length)
                    held, rows = [], 0
        if held:
            yield from dealt_out(pa.Table.from_batches(held), length)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_by_key(batches, "gram", ROWS):
            known = table.filter(pc.is_null(table["text"]))
            yield from known.select(["doc_id", "at"]).append_column("end", pc.add(known["at"], known["n"])).rename_columns(["doc_id", "start", "end"]).to_batches()
            yield repeats_in(table.filter(pc.is_valid(table["text"])), length)[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, rows, first, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "rows", "is_first", "spans"))):
                spans, used, before = spans or [], 0, 0
                for row in rows:
                    data, own = row["text"].encode(), []
                    while used < len(spans) and spans[used]["start"] < before + len(data):
                        own.append((spans[used]["start"] - before, spans[used]["end"] - before))
                        used += 1
                    before += len(data)
                    if not first and len(data) >= length:
                        own = [(0, len(data))]
                    kept, at, runs = [], 0, 0
                    for start, end in own:
                        if start > at or not runs:
                            kept.append(data[at:start])
                            runs += 1
                        at = max(at, end)
                    kept = b"".join([*kept, data[at:]])
                    out.append((None if row["no_id"] else doc_id, len(data), len(data) - len(kept), runs, kept, row["copies"]))
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.binary(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "copies"])

    found = originals.mapInArrow(find, "gram long, doc_id long, run long")
    counts = found.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1")
    # Inverted keys are new to Spark, so it moves the few counts once more instead of joining right on the aggregate.
    # Only then can adaptive execution split the rows of a very common gram over several tasks.
    counts = counts.select(F.bitwise_not("gram").alias("inverse"), "rows")
    mark = F.struct("gram", "run", (F.col("rows") > crowd).alias("crowded"))
    marks = (
        found.join(counts, F.bitwise_not("gram") == F.col("inverse"))
        .groupBy("doc_id").agg(F.collect_list(mark).alias("marks"))
    )

    def placed(which: Callable[[Column], Column], place: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
        chosen = marks.withColumn("marks", F.filter("marks", which)).where(F.size("marks") > 0)
        return bodies.join(chosen, "doc_id").mapInArrow(place, ROW)

    spans = (
        placed(lambda m: ~m["crowded"], surround).union(placed(lambda m: m["crowded"], surround_common))
        .repartition("gram").sortWithinPartitions("gram", "doc_id", "at")
        .mapInArrow(sort, SPAN)
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    return (
        bodies.join(firsts, "doc_id", "left").join(spans, "doc_id", "left")
        .select("doc_id", "rows", "is_first", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, copies int")
        .withColumn("copies", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).drop("copies")
    )
