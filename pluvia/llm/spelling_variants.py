"""Spelling variants: words one edit apart, found by walking a trie that is held as a table of edges.

States (word, position, node, edits) move down the trie together, one level of edges per join. A state may make one
edit; one that has made it and read its word to the end at a word's node has found a neighbour.

An edit leaves the first or the second half of a word as it was. So the words are walked twice, forwards and reversed,
and each starts at the node of its first half, where few branches are left. Nodes with a single way on are folded into
one edge, however long, which makes the number of levels that of the branches and not that of the letters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import join_crowded, saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHARE = 10_000  # words at one node that a task gets


def words_of(docs: DataFrame, damage: int | None = None) -> DataFrame:
    """(word): every maximal run of Latin letters in the texts, as often as it occurs; only A-Z are lower-cased.

    ``damage`` plants errors to measure what is found: where it divides the checksum h of "<doc_id>:<run>", the run
    loses its letter at h modulo its length. A null text has no words; a null doc_id reads as empty.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))
    if not damage:
        return runs.select("word")
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
    at = (F.col("h") % F.length("word")).cast("int")
    cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return runs.withColumn("h", h).select(F.when(F.col("h") % damage == 0, cut).otherwise(F.col("word")).alias("word"))


def _start(length: Column) -> Column:
    """Letters of a word that its walk takes as given."""
    return F.floor((length - 1) / 2).cast("int")


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(states, edges): where every word starts, and the edges of the trie of ``words`` (word, n) in both directions.

    Nodes are named by a hash of their letters. Equal hashes of different letters would only add false ways, which the
    final comparison of words removes. A node that many words pass is dealt out: its edges are copied for each share
    of its words.
    """
    texts = words.select("n", F.inline(F.array(
        F.struct(F.lit(False).alias("back"), F.col("word").alias("text")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text")))))
    # The shortest neighbour starts one letter earlier, so paths begin there.
    size = F.length("text")
    steps = texts.select("n", "back", "text", F.explode(F.sequence(_start(size - 1), size)).alias("depth"))
    steps = saved(steps.withColumn("node", F.xxhash64("back", F.substring("text", F.lit(1), F.col("depth")))), "trie_steps")
    is_start, is_end = F.col("depth") == _start(size), F.col("depth") == size
    nodes = (
        steps.groupBy("node")
        .agg(F.array_join(F.array_sort(F.collect_set(F.substring("text", F.col("depth") + 1, F.lit(1)))), "").alias("heads"),
             F.bool_or(is_start | is_end).alias("named"), F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
        .where(F.col("named") | (F.length("heads") > 1))
        .drop("named")
    )
    on_path = saved(join_crowded(steps, nodes, ["node"]), "trie_paths")
    states = on_path.where(is_start).select(
        "back", "text", F.col("depth").alias("position"), "node", _share("text", "shares"), F.lit(0).alias("edits"))
    path = F.array_sort(F.collect_list(F.struct("depth", "node", "shares", "heads")))
    pairs = on_path.groupBy("back", "text", "n").agg(path.alias("path")).select(
        "text", "n", F.inline(F.arrays_zip(F.slice("path", F.lit(1), F.size("path") - 1).alias("a"), F.slice("path", F.lit(2), F.size("path") - 1).alias("b"))))
    label = F.substring("text", F.col("a.depth") + 1, F.col("b.depth") - F.col("a.depth"))
    ends = F.when(F.col("b.depth") == size, F.struct(F.col("text").alias("near"), F.col("n").alias("near_n")))
    edges = (
        pairs.groupBy("a.node", "a.shares", label.alias("label"), F.col("b.node").alias("child"), F.col("b.shares").alias("child_shares"), F.col("b.heads").alias("heads"))
        .agg(F.max(ends).alias("ends"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .drop("shares")
    )
    return states, edges


def _share(text: str, shares: str) -> Column:
    return F.pmod(F.xxhash64(text), F.col(shares)).cast("int").alias("share")


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one level down, with the neighbour that each has found, if any."""
    shift = F.when(F.col("edits") == 0, F.array(F.lit(-1), F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    length = F.length("label") + F.col("shift")
    part = F.substring("text", F.col("position") + 1, length)
    cost = F.when(part == F.col("label"), 0).when(F.col("edits") == 0, F.levenshtein(part, F.col("label"), 1))
    moved = (
        states.join(edges, ["node", "share"])
        .withColumn("shift", F.explode(shift))
        .where(F.length(part) == length)
        .withColumn("cost", cost)
        .where("cost >= 0")
        .select("back", "text", (F.col("position") + length).alias("position"), F.col("child").alias("node"), _share("text", "child_shares"),
                (F.col("edits") + F.col("cost")).alias("edits"), "heads", "ends")
    )
    following = F.substring("text", F.col("position") + 1, F.lit(1))
    found = F.when((F.col("edits") == 1) & (F.col("position") == F.length("text")), F.col("ends"))
    goes_on = F.when(F.col("edits") == 0, F.col("heads") != "").otherwise((following != "") & F.contains(F.col("heads"), following))
    return moved.withColumns({"ends": found, "goes_on": goes_on}).drop("heads").where("goes_on or ends is not null")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) that one inserted, deleted or replaced letter tells apart.

    Every pair is given in both directions. Words must be distinct, not null and not empty.
    """
    states, edges = _trie(words)
    edges = saved(edges, "trie_edges")
    levels = []
    while True:
        level = saved(_step(states, edges), "trie_level")
        levels.append(level.where("ends is not null").select("back", "text", "ends.*"))
        states = level.where("goes_on").drop("ends", "goes_on")
        if states.isEmpty():
            break
    forward = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    found = reduce(DataFrame.union, levels).select(forward("text"), forward("near"), "near_n")
    return found.where(F.levenshtein("text", "near", 1) == 1).distinct().withColumnRenamed("text", "word")


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the words of ``words`` (word), grouped around their common spellings.

    Only words of ``min_letters`` that occur ``min_count`` times take part. ``form`` is the commonest word one edit away, the
    first in code-point order at a tie, if it is at least ``ratio`` times as common, else null; ``root`` is reached by
    following forms, and the word itself without one. Null words are left out; an empty table gives an empty result.
    """
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counts = saved(counts, "word_counts")
    near = neighbours(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    rows = saved(counts.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "word_forms")
    # Counts grow along the forms, so a chain is short; every round doubles the steps taken.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return rows.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
