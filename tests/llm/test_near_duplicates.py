"""SimHash and embedding groups, and the component search below them, against all pairs."""

import math
import random

import numpy as np
import pytest
import xxhash

from llm.corpus import documents, given_documents, invented_texts
from pluvia.llm import embedding_links, simhash
from pluvia.llm.components import component_labels


def components(nodes, pairs):
    label = {n: n for n in nodes}
    def root(n):
        while label[n] != n:
            label[n] = label[label[n]]
            n = label[n]
        return n
    for a, b in pairs:
        a, b = root(a), root(b)
        label[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_component_labels_of_chains_stars_and_loops(spark):
    r = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 180)] + [(5, i) for i in range(200, 260)] + [(7, 7), (9, 8), (8, 9)]
    edges += [(r.randrange(1000, 1100), r.randrange(1000, 1100)) for _ in range(70)]
    r.shuffle(edges)
    want = components({n for e in edges for n in e}, edges)
    got = component_labels(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {x.node: x.label for x in got} == want and len(got) == len(want)
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, k=4):
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rows = {r.doc_id: r.text for r in documents(spark, invented_texts(4, 150), component_id=1, fp="clash").collect()}
    rows |= {r.doc_id + 1000: r.text for r in given_documents(spark).collect()}
    fps = {i: plain_fingerprint(t) for i, t in rows.items()}
    pairs = [(a, b) for a in fps for b in fps if a < b and (fps[a] ^ fps[b]).bit_count() <= 4]
    want = components(fps, pairs)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows.items()], "doc_id long, text string, component_id int")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (fps[i], want[i]) for i in fps}


@pytest.mark.parametrize("radius", [1, 3, 4, 7])
def test_bit_sliced_distances_equal_popcounts(radius):
    r = np.random.default_rng(radius)
    base = r.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in r.choice(64, r.integers(0, 9), replace=False)) for _ in range(300)], np.uint64)
    fps = base[r.integers(0, 40, 300)] ^ flips
    got = {(int(i), int(j)) for a, b in simhash.close_pairs(fps, radius, rows=64) for i, j in zip(a, b)}
    assert got == {(i, j) for i in range(300) for j in range(i + 1, 300) if int(fps[i] ^ fps[j]).bit_count() <= radius}


def test_crowded_keys_are_split_without_losing_links(spark):
    r = random.Random(5)
    fps = sorted({sum(1 << b for b in r.sample(range(40), r.randint(0, 4))) for _ in range(400)})
    edges = simhash.links(spark.createDataFrame([(f,) for f in fps], "fp long"), 4, block=32).collect()
    assert all((e.a ^ e.b).bit_count() <= 40 for e in edges)
    pairs = [(a, b) for a in fps for b in fps if a < b and (a ^ b).bit_count() <= 4]
    assert components(fps, [(e.a, e.b) for e in edges]) == components(fps, pairs)


@pytest.mark.parametrize("block", [8192, 40])
def test_embedding_links_equal_all_pairs(spark, block):
    r = np.random.default_rng(6)
    centres = r.normal(size=(12, 8))
    vectors = [(c + r.normal(size=8) * s).tolist() for c in centres for s in (0.02, 0.1, 0.25, 0.4) for _ in range(6)]
    vectors += [vectors[3]] * 20 + [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [float("inf")] * 8, [1.0, 2.0], [2.0, 4.1]]
    order = r.permutation(len(vectors))
    rows = [(int(i), vectors[k], 1) for i, k in enumerate(order)]

    def cosine(a, b):
        if any(x is None or not x or None in x or not all(map(math.isfinite, x)) or not any(x) for x in (a, b)) or len(a) != len(b):
            return -1
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)

    pairs = [(a, b) for a, x, _ in rows for b, y, _ in rows if a < b and cosine(x, y) >= 0.9]
    want = components(range(len(rows)), pairs)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    got = embedding_links.embedding_groups(df, 0.9, block=block).collect()
    assert len(got) == len(rows)
    for x in got:
        assert (x.n_links, x.component_id, x.kept) == (sum(x.vec_id in p for p in pairs), want[x.vec_id], want[x.vec_id] == x.vec_id)


def test_cover_tree_skips_and_counts_whole_nodes():
    r = np.random.default_rng(7)
    points = np.concatenate([c + r.normal(size=(700, 16)) * 0.004 for c in r.normal(size=(5, 16))])
    points /= np.linalg.norm(points, axis=1)[:, None]
    links = embedding_links.Links(points, np.ones(len(points), np.int64), 0.9)
    tree = embedding_links.cover_tree(points)
    assert tree.children and all(c.radius <= tree.radius / 2 + 1e-12 for c in tree.children)
    links.join(tree, tree)
    assert (links.counts == (points @ points.T >= 0.9).sum(axis=1)).all()


def test_cover_tree_keeps_scattered_points_in_one_leaf():
    r = np.random.default_rng(8)
    points = np.concatenate([r.normal(size=64) + r.normal(size=(600, 64)) * 0.02, r.normal(size=(1500, 64))])
    points = r.permutation(points / np.linalg.norm(points, axis=1)[:, None])
    tree = embedding_links.cover_tree(points)
    assert 1 < len(tree.children) < 10
    links = embedding_links.Links(points, np.ones(len(points), np.int64), 0.9)
    links.join(tree, tree)
    assert (links.counts == (points @ points.T >= 0.9).sum(axis=1)).all()


def test_every_vector_has_one_row_whatever_its_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [0.01, 1.0]), (3, None), (None, [5.0, 0.0]), (4, [0.0, 0.0])]
    got = embedding_links.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((x.vec_id or 0, x.n_links, x.component_id) for x in got) == [
        (0, 2, 1), (1, 1, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 1, 1), (4, 0, 4)]
