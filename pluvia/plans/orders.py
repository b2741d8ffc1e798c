"""The delivered-order grain: roll-ups and per-order features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import rules, timeparts
from pluvia.operators import rollups
from pluvia.sources.tables import Sources

ROLLUP_COLUMNS = [
    "order_id", "customer_id", "customer_city", "customer_state", "order_revenue",
    "order_freight", "items_count", "main_category", "total_payment", "installments",
    "payment_type", "review_score",
]

FEATURE_COLUMNS = [
    "order_id", "purchase_date", "purchase_year", "purchase_month", "purchase_dow",
    "purchase_hour", "is_weekend", "delivery_delay_days", "is_late", "season",
    "period_of_day", "region", "ticket_medio",
]


_ORDER_FIELDS = [
    ("customer_id", "string"),
    ("order_purchase_timestamp", "timestamp_ntz"),
    ("order_delivered_customer_date", "timestamp_ntz"),
    ("order_estimated_delivery_date", "timestamp_ntz"),
]
_CHILD_FIELDS = [
    ("order_item_id", "bigint"), ("price", "double"), ("freight_value", "double"), ("category", "string"),
    ("payment_value", "double"), ("payment_installments", "bigint"), ("payment_type", "string"),
    ("review_score", "bigint"),
]


def _tagged(df: DataFrame, kind: str, present: list[str]) -> DataFrame:
    """Rows of one input in the common layout: ``order_id``, a kind tag, and every field (NULL if absent)."""
    cols = [F.col("order_id"), F.lit(kind).alias("kind")]
    for name, dtype in _ORDER_FIELDS + _CHILD_FIELDS:
        cols.append((F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


LINE_COLUMNS = {"order_revenue", "order_freight", "items_count", "ticket_medio", "main_category"}
PAYMENT_COLUMNS = {"total_payment", "installments", "payment_type"}


def order_base(src: Sources, columns: set[str] | None = None, placed: bool = True) -> DataFrame:
    """Delivered orders, each once, with roll-ups and customer place.

    Orders, their lines (with the English category), payments and reviews
    are stacked into one tall table and aggregated by ``order_id`` in a
    single pass: one partial aggregation per task and one shuffle, instead of
    five aggregations and four joins.  Each aggregate only sees the rows of
    its own input because the other inputs carry NULL in that field.  Orders
    are kept when they have a delivered order row; copies of an order row
    are identical, so ``max`` reads any of them.  Keeps the order timestamps
    for the feature step; the customer join follows (``customer_id`` is
    unique per customer row).

    With ``columns`` only the inputs behind those result columns are read; the
    other roll-ups are NULL.  Without ``placed`` so are the customer's city and state.
    """
    def wanted(of: set[str]) -> bool:
        return columns is None or bool(columns & of)

    orders = src.shop_orders.filter(F.col("order_status") == "delivered")
    stacked = _tagged(orders, "o", [n for n, _ in _ORDER_FIELDS])
    if wanted(LINE_COLUMNS):
        lines = src.order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
        fields = ["order_item_id", "price", "freight_value"]
        if wanted({"main_category"}):
            lines = lines.join(rollups.product_categories(src.products, src.category_names), "product_id", "left")
            fields.append("category")
        stacked = stacked.unionByName(_tagged(lines, "i", fields))
    if wanted(PAYMENT_COLUMNS):
        stacked = stacked.unionByName(
            _tagged(src.order_payments, "p", ["payment_value", "payment_installments", "payment_type"]))
    if wanted({"review_score"}):
        stacked = stacked.unionByName(_tagged(src.order_reviews, "r", ["review_score"]))
    line_count = F.count(F.when(F.col("kind") == "i", F.lit(1)))
    has_lines = line_count > 0
    grain = stacked.groupBy("order_id").agg(
        F.count(F.when(F.col("kind") == "o", F.lit(1))).alias("_order_rows"),
        *[F.max(n).alias(n) for n, _ in _ORDER_FIELDS],
        F.when(has_lines, F.coalesce(F.sum("price"), F.lit(0.0))).alias("order_revenue"),
        F.when(has_lines, F.coalesce(F.sum("freight_value"), F.lit(0.0))).alias("order_freight"),
        F.when(has_lines, F.count("order_item_id")).alias("items_count"),
        F.when(has_lines, F.coalesce(F.mode("category", True), F.lit("unknown"))).alias("main_category"),
        F.sum("payment_value").alias("total_payment"),
        F.max("payment_installments").alias("installments"),
        F.mode("payment_type", True).alias("payment_type"),
        F.avg("review_score").alias("review_score"),
    )
    delivered = grain.filter(F.col("_order_rows") > 0).drop("_order_rows")
    if not placed:
        nowhere = F.lit(None).cast("string")
        return delivered.withColumns({"customer_city": nowhere, "customer_state": nowhere})
    customers = src.customers.select("customer_id", "customer_city", "customer_state")
    return delivered.join(customers, "customer_id", "left")


def with_features(orders: DataFrame) -> DataFrame:
    """Add calendar, delivery, region, season, period and ticket features."""
    ts = F.col("order_purchase_timestamp")
    delay = timeparts.floor_days_between(
        F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    )
    return orders.withColumns(
        {
            "purchase_date": F.to_date(ts),
            "purchase_year": F.year(ts).cast("long"),
            "purchase_month": F.month(ts).cast("long"),
            "purchase_dow": timeparts.day_name(ts),
            "purchase_hour": F.hour(ts).cast("long"),
            "is_weekend": timeparts.is_weekend(ts),
            "delivery_delay_days": delay,
        }
    ).withColumns(
        {
            "is_late": F.coalesce(F.col("delivery_delay_days"), F.lit(0)) > 0,
            "season": rules.season(F.col("purchase_month")),
            "period_of_day": rules.period_of_day(F.col("purchase_hour")),
            "region": rules.region(F.col("customer_state")),
            "ticket_medio": rules.ticket_medio(F.col("order_revenue"), F.col("items_count")),
        }
    )


def order_rollup(src: Sources) -> DataFrame:
    """One row per delivered order with its roll-ups and customer place."""
    return order_base(src).select(*ROLLUP_COLUMNS)


def order_features(src: Sources) -> DataFrame:
    """Per-order calendar, delivery, region, season, period and ticket features."""
    return with_features(order_base(src)).select(*FEATURE_COLUMNS)


def purchase_date_bounds(src: Sources) -> DataFrame:
    """Global first and last purchase date of delivered orders."""
    dates = rollups.delivered_orders(src.shop_orders).select(F.to_date("order_purchase_timestamp").alias("d"))
    return dates.agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"))


def load_profile(src: Sources, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Delivered-order count, purchase date range and distinct customer cities.

    With ``approximate`` the city count is a HyperLogLog++ estimate (relative
    standard deviation ``rsd``), which needs a fixed few KB of state per task
    instead of a shuffle of every distinct city.
    """
    orders = rollups.delivered_orders(src.shop_orders).select("customer_id", "order_purchase_timestamp")
    placed = orders.join(src.customers.select("customer_id", "customer_city"), "customer_id", "left")
    d = F.to_date("order_purchase_timestamp")
    cities = (
        F.approx_count_distinct("customer_city", rsd) if approximate else F.count_distinct("customer_city")
    )
    return placed.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.min(d).alias("first_purchase_date"),
        F.max(d).alias("last_purchase_date"),
        cities.alias("distinct_cities"),
    )
