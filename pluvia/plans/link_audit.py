"""References between the marketplace exports that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.sources.tables import Sources

# Link name: (table, column that both tables share, table it refers to).
LINKS = {
    "order_customer": ("shop_orders", "customer_id", "customers"),
    "order_lines": ("shop_orders", "order_id", "order_items"),
    "order_payments": ("shop_orders", "order_id", "order_payments"),
    "order_reviews": ("shop_orders", "order_id", "order_reviews"),
    "line_order": ("order_items", "order_id", "shop_orders"),
    "payment_order": ("order_payments", "order_id", "shop_orders"),
    "review_order": ("order_reviews", "order_id", "shop_orders"),
    "line_product": ("order_items", "product_id", "products"),
    "product_category": ("products", "product_category_name", "category_names"),
}


def _counted(src: Sources, link: str) -> DataFrame:
    """(value, row_count, found) per distinct value of a link; exact repeats of a row count once.

    Counting per value before the join leaves one row for a hot key.
    """
    table, column, target = LINKS[link]
    values = getattr(src, table).distinct().groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    there = getattr(src, target).select(F.col(column).alias("value")).distinct().withColumn("found", F.lit(True))
    return values.join(there, "value", "left")


def export_link_audit(src: Sources) -> DataFrame:
    """Per link the rows, those without a value and those whose value the other table lacks."""
    lost = F.col("value").isNotNull() & F.col("found").isNull()
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("row_count"))), F.lit(0))
    parts = [
        _counted(src, link).agg(
            F.lit(link).alias("link"), total(F.lit(True)).alias("row_count"),
            total(F.col("value").isNull()).alias("null_count"), total(lost).alias("unmatched_count"))
        for link in LINKS
    ]
    return reduce(DataFrame.union, parts)


def write_unmatched(src: Sources, path: str) -> None:
    """Write the rows that lead nowhere as JSON text, in one folder for each link."""
    for link, (table, column, target) in LINKS.items():
        rows = getattr(src, table).distinct().where(F.col(column).isNotNull())
        lost = rows.join(getattr(src, target).select(column).distinct(), column, "left_anti")
        lost.select(F.lit(link).alias("link"), F.to_json(F.struct("*")).alias("row")).write.parquet(f"{path}/{link}")
