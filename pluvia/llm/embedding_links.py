"""All pairs of embeddings above a cosine threshold, by dual traversal of cover trees.

On unit vectors a cosine threshold is a distance threshold. A tree node is a centre with the radius that covers its
points; the radius at least halves from level to level. Two nodes further apart than their radii plus the
threshold are skipped whole, two so close that every pair qualifies are counted whole, and the rest is opened up
until leaves are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import batches_by_key, saved
from pluvia.llm.components import component_labels

LEAF = 256
BALL = 64
SLACK = 1e-9  # bounds that are closer than this to the threshold are left to the exact comparison


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Nested covers of ``points``: a node's children cover it with balls of at most half its radius.

    Points that such balls hardly gather share one leaf instead: a ball for each of them would prune nothing and
    the pairs of balls would grow with the square of their number.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    node = Node(rows, centre, float(np.linalg.norm(points[rows] - centre, axis=1).max()))
    if len(rows) <= LEAF or node.radius < SLACK:
        return node
    left, balls, loose, misses = rows, [], [], 0
    while len(left) and misses < 32:
        near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= node.radius / 2
        ball, left = left[near], left[~near]
        if len(ball) >= BALL:
            balls.append(ball)
            misses = 0
        else:
            loose.append(ball)
            misses += 1
    if balls:
        node.children = [cover_tree(points, ball) for ball in balls]
        rest = np.concatenate([*loose, left])
        if len(rest):
            node.children.append(Node(rest, centre, node.radius))
    return node


class Links:
    """What one task finds: link counts for each point, and edges that connect linked points."""

    def __init__(self, points: np.ndarray, copies: np.ndarray, threshold: float):
        self.points, self.copies, self.threshold = points, copies, threshold
        self.reach = math.sqrt(max(0.0, 2 - 2 * threshold))
        self.counts = np.zeros(len(points), np.int64)
        self.edges: list[np.ndarray] = []

    def whole(self, a: np.ndarray, b: np.ndarray) -> None:
        """Every point of ``a`` links with every point of ``b``."""
        self.counts[a] += self.copies[b].sum()
        self.edges.append(np.stack([np.full(len(a), b[0]), a]))
        if a is not b:
            self.counts[b] += self.copies[a].sum()
            self.edges.append(np.stack([np.full(len(b), a[0]), b]))

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        others = np.ascontiguousarray(self.points[b].T)
        for top in range(0, len(a), 256):
            rows = a[top:top + 256]
            i, j = np.nonzero(self.points[rows] @ others >= self.threshold)
            if not len(i):
                continue
            i, j = rows[i], b[j]
            np.add.at(self.counts, i, self.copies[j])
            if a is not b:
                np.add.at(self.counts, j, self.copies[i])
            self.edges.append(_spanning(i, j))

    def join(self, a: Node, b: Node) -> None:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            apart = float(np.linalg.norm(a.centre - b.centre)) if a is not b else 0.0
            if apart - a.radius - b.radius > self.reach + SLACK:
                continue
            if apart + a.radius + b.radius < self.reach - SLACK:
                self.whole(a.rows, a.rows if a is b else b.rows)
            elif a is b:
                if a.children:
                    stack += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
                else:
                    self.compare(a.rows, a.rows)
            elif a.children and (a.radius >= b.radius or not b.children):
                stack += [(x, b) for x in a.children]
            elif b.children:
                stack += [(a, y) for y in b.children]
            else:
                self.compare(a.rows, b.rows)


def _spanning(i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Edges with the same components as the pairs (i, j), at most one for each point."""
    ids, flat = np.unique(np.concatenate([i, j]), return_inverse=True)
    i, j = flat[:len(i)], flat[len(i):]
    root = np.arange(len(ids))
    while len(i):
        a, b = root[i], root[j]
        low, high = np.minimum(a, b), np.maximum(a, b)
        apart = low != high
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
        i, j = i[apart], j[apart]
    return np.stack([ids[root], ids])


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) for every row: its direction at length 1, or null for a null, zero or non-finite vector."""
    finite = F.col("e").isNotNull() & ~F.exists("e", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
        .withColumn("e", F.when(finite, F.col("e")))
        .withColumn("top", F.array_max(F.transform("e", F.abs)))
        .withColumn("e", F.when(F.col("top") > 0, F.transform("e", lambda x: x / F.col("top"))))
        .withColumn("norm", F.sqrt(F.aggregate("e", F.lit(0.0), lambda a, x: a + x * x)))
        .select("vec_id", F.transform("e", lambda x: x / F.col("norm")).alias("v"))
    )


def embedding_groups(vectors: DataFrame, threshold: float = 0.9, block: int = 8192, centres: int = 64) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    n_links counts the other rows with cosine of at least ``threshold``; component_id is the smallest vec_id
    reachable over such links; kept marks the row that stands for its component. Equal vectors are folded into one
    before the comparison and counted by their number. Null, zero and non-finite vectors link with nothing, and so
    do vectors of different lengths. Every row gets one row, also if its vec_id is null or repeated. Other columns are
    ignored; an empty table gives an empty result.

    The upper level of the tree is laid over the cluster: up to ``centres`` centres, taken from a bounded sample,
    each with the vectors nearest to it, dealt out in blocks of about ``block``. Only pairs of cells that the
    covering radii can't rule out meet. Every vector is compared, whatever the sample.
    """
    spark = vectors.sparkSession
    units = saved(_unit_vectors(vectors), "embedding_units")
    # Points have numbers of their own, as different vectors may share a vec_id; they are written before any use.
    distinct = units.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    points = saved(distinct.withColumn("id", F.monotonically_increasing_id()), "embedding_points")
    total = points.count()
    k = max(1, min(centres, total // block))
    sample = [r.v for r in points.select("v", "first").orderBy(F.xxhash64("first"), "first").limit(k).collect()]
    pivots = {n: np.array([v for v in sample if len(v) == n]) for n in {len(v) for v in sample}}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, away = [], []
            for v in batch.column("v").to_pylist():
                near = pivots.get(len(v))
                if near is None:
                    # Lengths that the sample lacks have a cell of their own.
                    cells.append(-len(v))
                    away.append(2.0)
                    continue
                d = np.linalg.norm(near - np.array(v), axis=1)
                cells.append(len(v) * 1000 + int(d.argmin()))
                away.append(float(d.min()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells, pa.int64()), pa.array(away, pa.float64())],
                ["id", "copies", "v", "cell", "away"])

    placed = saved(points.select("id", "copies", "v").mapInArrow(place, "id long, copies long, v array<double>, cell long, away double"), "embedding_cells")
    # At most `centres` cells for each vector length, so their statistics are small.
    stats = {r.cell: (r.n, r.radius) for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))

    def may_link(a: int, b: int) -> bool:
        if a == b:
            return True
        if a < 0 or b < 0 or a // 1000 != b // 1000:
            return False
        near = pivots[a // 1000]
        return float(np.linalg.norm(near[a % 1000] - near[b % 1000])) <= stats[a][1] + stats[b][1] + reach + SLACK

    parts = {c: max(1, round(n / block)) for c, (n, _) in stats.items()}
    meets = [(a, b, parts[a], parts[b]) for a in stats for b in stats if may_link(a, b)]
    plan = spark.createDataFrame(meets, "cell long, other long, parts int, others int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    mine, theirs = F.struct("cell", part.alias("part")), F.struct(F.col("other").alias("cell"), F.col("i").alias("part"))
    dealt = (
        placed.join(F.broadcast(plan), "cell")
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .select("id", "copies", "v", F.least(mine, theirs).alias("x"), F.greatest(mine, theirs).alias("y"), (mine <= theirs).alias("first"))
        .withColumn("task", F.xxhash64("x", "y"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_by_key(batches, "task", 1):
            tasks = table.column("task").to_numpy()
            for rows in np.split(np.arange(len(tasks)), np.nonzero(np.diff(tasks))[0] + 1):
                group = table.slice(rows[0], len(rows)).combine_chunks()
                ids = group.column("id").to_numpy()
                v = group.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                found = Links(v, group.column("copies").to_numpy(), threshold)
                first = group.column("first").to_numpy(zero_copy_only=False)
                sides = [np.nonzero(s)[0] for s in (first, ~first) if s.any()]
                trees = [cover_tree(v, s) for s in sides]
                own = group.column("own")[0].as_py()
                if own:
                    found.join(trees[0], trees[0])
                elif len(trees) == 2:
                    found.join(*trees)
                edges = np.concatenate([*found.edges, np.empty((2, 0), np.int64)], axis=1)
                apart = edges[0] != edges[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids, ids[edges[0][apart]]])), pa.array(np.concatenate([np.full(len(ids), -1), ids[edges[1][apart]]])),
                     pa.array(np.concatenate([found.counts, np.zeros(int(apart.sum()), np.int64)])),
                     pa.array(np.concatenate([np.ones(len(ids), bool), np.zeros(int(apart.sum()), bool)]))],
                    ["a", "b", "n", "is_count"])

    tasks = dealt.withColumn("own", F.col("x") == F.col("y")).drop("x", "y").repartition("task").sortWithinPartitions("task")
    found = saved(tasks.mapInArrow(link, "a long, b long, n long, is_count boolean"), "embedding_links")
    counts = found.where("is_count").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    labels = component_labels(found.where("not is_count").select("a", "b")).withColumnRenamed("node", "id")
    of_point = points.join(counts, "id").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    least = of_point.groupBy("label").agg(F.min("first").alias("component_id"))
    return (
        units.join(of_point.join(least, "label").select("v", "n", "component_id"), "v", "left")
        .select("vec_id", F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
