"""Child-table roll-ups to the order grain.

Each roll-up is one ``groupBy(order_id)``: Spark runs it as a partial
(map-side) aggregate followed by a final aggregate after one shuffle on
``order_id``.  Because all roll-ups end hash-partitioned on ``order_id``, the
order table joins them without further exchanges.  Children are always rolled
up *before* they meet the orders, which is what prevents an item x payment x
review fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivered_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered', each order once.

    Rows with the same ``order_id`` are copies of one another, so any one of
    them stands for the order.  ``dropDuplicates`` runs as a partial
    aggregate, so copies collapse before the shuffle.
    """
    return shop_orders.filter(F.col("order_status") == "delivered").dropDuplicates(["order_id"])


def revenue_per_order(items: DataFrame) -> DataFrame:
    """Line revenue, freight and line count per order.

    Sums ignore NULL prices; an order whose prices are all NULL has revenue 0
    (the coalesce sits inside the roll-up, so an order with no lines at all
    still ends up NULL after the left join).
    """
    return items.groupBy("order_id").agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("order_revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("order_freight"),
        F.count("order_item_id").alias("items_count"),
    )


def product_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """English category name of each product, NULL when untranslated.

    The translation table is a fixed, small lookup (one row per Portuguese
    category key), so it is broadcast.
    """
    return products.select("product_id", "product_category_name").join(
        F.broadcast(category_names.select("product_category_name", "product_category_name_english")),
        "product_category_name",
        "left",
    ).select("product_id", F.col("product_category_name_english").alias("category"))


def main_category_per_order(items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Most frequent English category over an order's lines.

    Each line counts, ties go to the smallest name in code-point order, and an
    order whose lines have no category gets 'unknown'.  The product join is
    on a skewed key (a few products hold a large share of lines); it is a
    shuffled left join that adaptive execution splits when a partition is
    skewed.
    """
    lines = items.select("order_id", "product_id").join(
        product_categories(products, category_names), "product_id", "left"
    )
    return lines.groupBy("order_id").agg(
        F.coalesce(F.mode("category", True), F.lit("unknown")).alias("main_category")
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Total paid, most instalments and prevailing payment type per order.

    The prevailing type is the non-NULL type on most rows, ties to the
    smallest; NULL when every type of the order is NULL.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"),
        F.max("payment_installments").alias("installments"),
        F.mode("payment_type", True).alias("payment_type"),
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Mean review score per order over every review row, zeros included."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("review_score"),
        F.count(F.lit(1)).alias("review_rows"),
    )
