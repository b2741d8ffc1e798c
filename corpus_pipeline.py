"""Corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, base_dir), with ``docs`` as the stage before left them, and works on all of them. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm import decontamination, line_windows, piece_tokens, queries, simhash
from pluvia.llm.common import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = queries.trained_toxicity(spark, base_dir, docs)
    return docs.where(model.score(F.coalesce("text", F.lit(""))) < queries.REJECT_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of three lines that already occurred; n_chars follows the text."""
    return (
        line_windows.drop_repeated_lines(docs)
        .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
        .select(*docs.columns)
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every SimHash group: that with the smallest doc_id.

    Rows are numbered and written first, so that rows with a null or repeated doc_id are compared and kept like any other.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = simhash.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """(doc_id, ids): the SentencePiece ids of every remaining document."""
    return piece_tokens.encode_pieces(docs, queries.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again before the next stage."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
