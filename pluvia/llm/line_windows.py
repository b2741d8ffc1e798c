"""Removal of passages of whole lines that repeat anywhere in a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.common import digest, join_aggregated


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` with repeated passages removed, plus n_lines and n_removed.

    Every run of ``window`` consecutive lines is hashed (lines compare without surrounding spaces). The
    first occurrence of a run, by doc_id and then position, stays; all lines covered by a later one go. Runs of
    blank lines only don't count. A text of fewer lines, an empty or a null text has no window and is returned as
    it is. Rows are told apart by doc_id and text, so a repeated or null doc_id does no harm; rows equal in both count
    as one and lose the same lines. Existing columns n_lines and n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed").withColumn("_key", F.xxhash64("text"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    trimmed = F.transform(lines, lambda x: F.trim(x))
    windows = (
        docs.select("doc_id", "_key", trimmed.alias("lines"))
        .where(F.size("lines") >= window)
        .select("doc_id", "_key", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.size("lines") - window),
            lambda i: F.when(F.exists(F.slice("lines", i + 1, window), lambda x: x != ""),
                             digest(*[F.get("lines", i + k) for k in range(window)])),
        )).alias("pos", "h"))
        .where(F.col("h").isNotNull())
        .select(F.struct("doc_id", "_key", "pos").alias("at"), "h.h1", "h.h2")
    )
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    covered = (
        join_aggregated(windows, first, ["h1", "h2"])
        .where(F.col("at") > F.col("first"))
        .groupBy(F.col("at.doc_id").alias("_id"), F.col("at._key").alias("_of")).agg(F.collect_set("at.pos").alias("_starts"))
    )
    cut = F.array_distinct(F.flatten(F.transform(F.col("_starts"), lambda p: F.sequence(p, p + window - 1))))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_cut"))
    kept = F.transform(left, lambda i: F.get("_lines", i))
    return (
        docs.join(covered, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_of")), "left")
        .withColumn("_lines", lines)
        .withColumn("_cut", F.when(F.col("_starts").isNotNull(), cut))
        .withColumn("text", F.when(F.col("_cut").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text")))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_removed", F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")).cast("long"))
        .drop("_lines", "_cut", "_starts", "_id", "_of", "_key")
    )
