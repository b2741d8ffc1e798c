"""Readers for the marketplace exports and the landed service responses.

Tables are read lazily with their declared schema.  Nothing is scanned until
an action runs, and Catalyst prunes each scan to the columns and rows the
final plan needs (for example the ``order_status = 'delivered'`` filter and
the handful of order columns reach the Parquet reader as ``PushedFilters`` /
``ReadSchema``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.sources import schemas

# Text tokens the marketplace CSV exports use for a missing value.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)
MARKETPLACE_TABLES = (
    "shop_orders", "order_items", "order_payments", "order_reviews", "customers", "products", "category_names",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(base_dir, f"{name}.parquet"))


def read_csv_table(spark: SparkSession, path: str, name: str, multiline: bool = False) -> DataFrame:
    """Read a marketplace CSV export with its declared schema.

    Quoted fields use doubled quotes.  ``multiline`` must be set for tables with
    free text (reviews), because a quoted comment may span lines; it is off by
    default since it stops Spark from splitting a large file across tasks.
    Values that do not parse as the declared type become NULL, as do the usual
    missing-value tokens.
    """
    schema = schemas.TABLES[name]
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            text = F.col(field.name)
            text = F.when(text.isin(*CSV_NULL_TOKENS), None).otherwise(text)
            if field.dataType.typeName() == "string":
                cols.append(text.alias(field.name))
            elif field.dataType.typeName() in ("long", "integer"):
                # '3.0' is a whole number too, but no valid long; '3.7' is none.
                number = text.try_cast("double")
                whole = F.when(number == F.floor(number), number).try_cast(field.dataType)
                cols.append(F.coalesce(text.try_cast(field.dataType), whole).alias(field.name))
            else:
                cols.append(text.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def import_marketplace_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> None:
    """Read the seven exports ``<csv_dir>/<table>.csv`` and write them as typed tables into ``out_dir``."""
    for name in MARKETPLACE_TABLES:
        table = read_csv_table(spark, f"{csv_dir}/{name}.csv", name, multiline=name == "order_reviews")
        table.write.parquet(f"{out_dir}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The raw inputs of one run, as lazy DataFrames."""

    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    products: DataFrame
    category_names: DataFrame
    geocode_responses: DataFrame
    weather_responses: DataFrame
    observation_responses: DataFrame


def load_sources(spark: SparkSession, base_dir: str) -> Sources:
    """All inputs under ``base_dir``; nothing is read until an action runs."""
    return Sources(**{name: read_table(spark, base_dir, name) for name in schemas.TABLES})
