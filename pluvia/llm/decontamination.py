"""Benchmark passages inside training documents, found by shared word n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after A-Z is in lower case: all ASCII but digits and letters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The normalised words of a text; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, NOT_WORD, -1), lambda w: w != "")


def item_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """(item_id, len, gram): every run of ``n`` words of an item, or the whole item if it has fewer."""
    sized = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    return (
        sized.withColumn("len", F.least(F.size("w"), F.lit(n)))
        .select("item_id", "len", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("w") - F.col("len") + 1), lambda i: F.array_join(F.slice("w", i, F.col("len")), " ")
        )).alias("gram"))
        .distinct()
    )


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, broadcast_bytes: int = 100_000_000) -> DataFrame:
    """(doc_id, n_words, n_hit, items): how many words of each document lie in a benchmark n-gram.

    A document word inside any occurrence of an item's window is hit; ``items`` lists, sorted as strings, the
    item_ids with occurring windows. The document's windows are joined with the benchmark's on their whole text,
    so each hit is verified by the join itself. The benchmark's windows are broadcast up to ``broadcast_bytes``
    of text, and joined by a shuffle beyond that. Null and empty texts have no words; an empty benchmark hits
    nothing. Every row gets a row of its own, also if its doc_id is null or repeated.
    """
    return _contamination(docs, benchmark, n, broadcast_bytes).drop("key")


def _contamination(docs: DataFrame, benchmark: DataFrame, n: int, broadcast_bytes: int = 100_000_000) -> DataFrame:
    """``contamination`` with the hash ``key`` of the text, which tells rows of one doc_id apart."""
    grams = item_windows(benchmark, n).groupBy("len", "gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    size = F.octet_length("gram") + F.octet_length(F.array_join("item_ids", ","))
    lengths, total = grams.agg(F.sort_array(F.collect_set("len")), F.coalesce(F.sum(size), F.lit(0))).first()
    # One entry without words for each document keeps documents without hits in the result.
    marker = grams.sparkSession.createDataFrame([(0, "", [])], "len int, gram string, item_ids array<string>")
    keys = grams.union(marker)
    keys = F.broadcast(keys) if total <= broadcast_bytes else keys

    def runs(size: int) -> Column:
        if size == 0:
            return F.array(F.struct(F.lit(0).alias("len"), F.lit(0).alias("pos"), F.lit("").alias("gram")))
        starts = F.when(F.size("w") >= size, F.sequence(F.lit(1), F.size("w") - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            F.lit(size).alias("len"), i.alias("pos"), F.array_join(F.slice("w", i, size), " ").alias("gram")))

    every = F.concat(*[runs(size) for size in [0, *lengths]])
    hits = (
        docs.select("doc_id", F.xxhash64("text").alias("key"), words(F.col("text")).alias("w"))
        .select("doc_id", "key", F.size("w").cast("long").alias("n_words"), F.explode(every).alias("g"))
        .select("doc_id", "key", "n_words", "g.len", "g.pos", "g.gram")
        .join(keys, ["len", "gram"])
    )
    found = hits.groupBy("doc_id", "key").agg(
        F.count(F.when(F.col("len") == 0, 1)).cast("int").alias("rows"),
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("len") > 0, F.struct("pos", "len"))).alias("at"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("items"),
    )
    covered = F.array_distinct(F.flatten(F.transform("at", lambda x: F.sequence(x["pos"], x["pos"] + x["len"] - 1))))
    one = found.select("doc_id", "key", "n_words", F.size(covered).cast("long").alias("n_hit"), F.array_sort("items").alias("items"), "rows")
    return one.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows"))).drop("rows")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents, all columns, that hold no run of ``n`` words of a benchmark item.

    Shorter items don't condemn a document: a few words in a row also occur where nothing was copied. Rows of one doc_id
    are judged each by its own text.
    """
    whole = benchmark.where(F.size(words(F.col("text"))) >= n)
    hit = _contamination(docs, whole, n).where("n_hit > 0").select(F.col("doc_id").alias("_hit_id"), F.col("key").alias("_hit_key")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_hit_id")) & (F.xxhash64("text") == F.col("_hit_key")), "left_anti")
