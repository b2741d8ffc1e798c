"""Publish the star schema for a BI tool as Brazilian-style CSV plus a JSON summary.

CSV conventions: UTF-8 with a byte order mark, a header line, ``;`` between
fields, a decimal comma in numbers (never an exponent), booleans as
``True``/``False``, NULL as an empty field, and fields holding ``;``, quotes
or line breaks quoted with doubled quotes.  Each table is a folder of part
files, every part starting with the header, so a large fact is written by
many tasks in parallel.

The fact is written once (as Parquet, in the export folder) and every CSV,
dimension, count and the summary are derived from that written copy, so the
fact's plan runs once for all writes and a lost executor only recomputes the
part of one write it was doing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.plans import star

BOM = "\ufeff"
TABLES = ["fact_orders", "dim_date", "dim_geography", "dim_category", "dim_weather", "summary"]


def _double_text(c: Column) -> Column:
    """Plain decimal text of a double with a decimal comma; round-trips exactly.

    Spark prints magnitudes from 1e7 and below 1e-3 with an exponent; there the
    printed digits are kept and the point is moved.
    """
    plain = c.cast("string")
    sign = F.regexp_extract(plain, "^-", 0)
    digits = F.regexp_replace(F.regexp_extract(plain, r"^-?(\d\.\d+)E", 1), r"\.(0$)?", "")
    power = F.regexp_extract(plain, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    text = F.when(plain.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(plain)
    return F.translate(text, ".", ",")


def as_ptbr_text(df: DataFrame) -> DataFrame:
    """Render every column as the text the CSV should hold (NULL stays NULL)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            text = _double_text(c.cast("double"))
        elif isinstance(t, T.BooleanType):
            text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(t, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        cols.append(text.alias(field.name))
    return df.select(*cols)


def write_ptbr_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as Brazilian-style CSV under ``path`` (a new folder).

    ``single_file`` is for tables of a fixed size (dates, categories, weather),
    which a BI tool prefers as one file.
    """
    text = as_ptbr_text(df)
    first = text.columns[0]
    text = text.withColumnRenamed(first, BOM + first)
    if single_file:
        text = text.coalesce(1)
    (
        text.write.option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_ptbr_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_ptbr_csv`` back with the table's schema."""
    raw = (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    raw = raw.withColumnRenamed(raw.columns[0], raw.columns[0].lstrip(BOM))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (T.DoubleType, T.FloatType)):
            cols.append(F.translate(c, ",", ".").try_cast(t).alias(field.name))
        elif isinstance(t, T.BooleanType):
            cols.append(F.when(c == "True", True).when(c == "False", False).alias(field.name))
        elif isinstance(t, T.StringType):
            cols.append(c.alias(field.name))
        else:
            cols.append(c.try_cast(t).alias(field.name))
    return raw.select(*cols)


@dataclass(frozen=True)
class ExportResult:
    """What an export wrote: per-table row counts and the summary record."""

    path: str
    counts: DataFrame
    summary: DataFrame


def star_schema_csv_export(spark: SparkSession, fact: DataFrame, out_dir: str, exported_at: str) -> ExportResult:
    """Write the fact, four dimensions and the summary under ``out_dir`` (a new folder)."""
    fact_path = os.path.join(out_dir, "_fact_parquet")
    fact.write.parquet(fact_path)
    persisted = spark.read.parquet(fact_path)

    tables = {
        "fact_orders": persisted,
        "dim_date": star.dim_date(spark),
        "dim_geography": star.dim_geography(persisted),
        "dim_category": star.dim_category(persisted),
        "dim_weather": star.dim_weather(spark),
    }
    for name, df in tables.items():
        write_ptbr_csv(df, os.path.join(out_dir, f"{name}.csv"), single_file=name in ("dim_date", "dim_category", "dim_weather"))

    summary = star.summary_kpis(persisted, exported_at)
    summary.coalesce(1).write.option("ignoreNullFields", False).json(os.path.join(out_dir, "summary.json"))
    summary_back = spark.read.schema(summary.schema).json(os.path.join(out_dir, "summary.json"))

    counted = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in {**tables, "summary": summary_back}.items()
    ]
    counts = reduce(DataFrame.unionByName, counted)
    return ExportResult(out_dir, counts, summary_back)
