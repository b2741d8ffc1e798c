"""The corpus operators applied to whole tables: each function takes (spark, base_dir) and returns every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm import (
    collocations, decontamination, embedding_links, line_windows, pair_merges, personal_data, piece_tokens, secret_scan, simhash,
    spelling_variants, substring_dedup, toxicity,
)
from pluvia.llm.common import read_table, saved

HELD_OUT = 1  # remainder of the id's checksum by 3 that is never learnt from
REJECT_SCORE = 0.7


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == HELD_OUT


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def trained_toxicity(spark: SparkSession, base_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    labels = read_table(spark, base_dir, "labels").where(~held_out())
    return toxicity.train_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that a third of the labels never touched."""
    docs = read_table(spark, base_dir, "documents")
    model = trained_toxicity(spark, base_dir, docs)
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_SCORE).cast("int"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, offsets and scores of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE],
        _sha256(personal_data.span_text(of(*personal_data.BASE))).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the three-line passages that an earlier one already holds."""
    return line_windows.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def repeated_string_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's bytes without strings of 100 bytes that started earlier in the corpus."""
    found = substring_dedup.remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return embedding_links.embedding_groups(read_table(spark, base_dir, "embeddings"), 0.9)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document lies in word 10-grams of benchmark items, and of which."""
    found = decontamination.contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the length and digest of the text decoded from them."""
    model = piece_model()
    encoded = piece_tokens.encode_pieces(read_table(spark, base_dir, "documents"), model)
    return piece_tokens.decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.length("text").cast("long").alias("decoded_chars"), _sha256(F.col("text")).alias("decoded_sha256"))


def secrets_in(docs: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Every candidate in ``docs`` with its score and whether it counts as a secret.

    The forest learns from the candidates of two thirds of the documents, as several signs label them, and from
    ``examples`` (value, before, after, is_secret) of further kinds, if there are any.
    """
    found = saved(secret_scan.find_candidates(docs), "secret_candidates")
    labelled = secret_scan.labelled_by_signs(found.where(~held_out()))
    if examples is not None:
        labelled = labelled.unionByName(examples)
    return secret_scan.scan_secrets(found, labelled, secret_scan.frequent_words(docs)).drop("value", "before", "after")


def word_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-level byte-pair ids of every document, as digests of the ids and of the text decoded from them."""
    vocabulary = pair_merges.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = pair_merges.encode_words(read_table(spark, base_dir, "documents"), vocabulary)
    return pair_merges.decode_words(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join("ids", " ")).alias("ids_sha256"), _sha256(F.col("text")).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


def spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The common words of all documents with their spelling variants; one word in 199 loses a letter first, as a test."""
    words = spelling_variants.words_of(read_table(spark, base_dir, "documents"), damage=199)
    return spelling_variants.spelling_variants(words)
