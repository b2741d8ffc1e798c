"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia import session


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into the shared checkpoint folder and read it back.

    Later stages then start from files every executor sees, so losing an
    executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = session.run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_crowded(rows: DataFrame, table: DataFrame, keys: list[str], crowded: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` of few rows per key, where single keys may hold much of ``rows``.

    The ``crowded`` commonest keys meet their part of the table in a broadcast, whose size that number bounds. Any other
    key then holds less than one in ``crowded`` of the rows, and those are joined by a shuffle.
    """
    key = F.concat_ws("\0", *keys) if len(keys) > 1 else F.col(keys[0])
    common = rows.where(F.length(key.cast("string")) < 1000).groupBy(*keys).agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), *keys).limit(crowded)
    common = F.broadcast(saved(common.select(*keys), "crowded_keys"))
    there = table.join(common, keys, "left_semi")
    return rows.join(F.broadcast(there), keys).unionByName(rows.join(common, keys, "left_anti").join(table, keys))


def join_aggregated(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that was just aggregated by the same ``keys``, the first one a whole number.

    Adaptive execution splits a key that holds many rows only if both sides come straight from an exchange. Spark would
    join right on the aggregate; the inverted first key is new to it, so the few rows of ``table`` move once more.
    """
    first, *rest = keys
    inverted = F.bitwise_not(F.col(first))
    return rows.withColumn("_inverted", inverted).join(table.withColumn("_inverted", inverted).drop(first), ["_inverted", *rest]).drop("_inverted")


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs``; a null text reads as the empty text."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def digest(*parts: Column) -> Column:
    """(h1, h2): 128 bits of the parts, so that unequal ones don't meet even among trillions."""
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("second"), *parts).alias("h2"))


def batches_by_key(batches: Iterator[pa.RecordBatch], key: str, min_rows: int) -> Iterator[pa.Table]:
    """Regroup key-sorted batches into tables of about ``min_rows`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < min_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        cut = batch.num_rows
        while cut and keys[cut - 1] == last:
            cut -= 1
        if cut:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held, rows = [batch.slice(cut)], batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def map_texts(df: DataFrame, row: Callable[[str], tuple], schema: str, names: list[str]) -> DataFrame:
    """Apply ``row`` to every text of ``df`` (doc_id, text), giving doc_id and the ``names`` columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row(t) for t in batch.column("text").to_pylist()]
            cols = [pa.array([r[i] for r in out]) for i in range(len(names))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *cols], ["doc_id", *names])

    return df.mapInArrow(run, schema)
