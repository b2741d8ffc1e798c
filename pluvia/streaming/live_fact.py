"""The order fact while all of its inputs are still arriving, in any order.

Two streams work one after the other:

* ``start_history`` appends every landed row of the nine tables to one Parquet sink, each exactly once;
* ``start_fact`` reads that sink as a stream. For the rows of a micro-batch it finds the orders they can change, builds
  those orders' fact rows anew with the same plan as the batch job, and appends them as a new version.

The fact is the latest version of every order. Rows of the order's own tables lie in folders by a hash of order_id, so a
batch reads only the folders of the orders it touches. A batch that is repeated after a failure writes its versions
again; the later ones count, and they were built from no less than the earlier.
"""

from __future__ import annotations

import os
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pluvia import session
from pluvia.plans import fact as fact_plans
from pluvia.sources import schemas
from pluvia.sources.caches import path_exists
from pluvia.sources.tables import Sources
from pluvia.streaming.streams import StreamPaths

OF_ORDERS = ("shop_orders", "order_items", "order_payments", "order_reviews")
TABLES = (*OF_ORDERS, "customers", "products", "category_names", "geocode_responses", "weather_responses")
FOLDERS = 16


def _history_schema() -> StructType:
    """The columns of all tables side by side; columns of one name have one type."""
    fields = {f.name: StructField(f.name, f.dataType) for t in TABLES for f in schemas.TABLES[t].fields}
    return StructType([*fields.values(), StructField("source", StringType()), StructField("folder", IntegerType())])


HISTORY = _history_schema()


def start_history(landed: dict[str, DataFrame], paths: StreamPaths) -> StreamingQuery:
    """Append the rows of all ``landed`` streams (table name -> stream) to the history."""
    folder = lambda t: F.pmod(F.xxhash64("order_id"), F.lit(FOLDERS)).cast("int") if t in OF_ORDERS else F.lit(0)
    rows = [df.select("*", F.lit(t).alias("source"), folder(t).alias("folder")) for t, df in landed.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select(*HISTORY.fieldNames())
    writer = stacked.writeStream.format("parquet").partitionBy("source", "folder").option("checkpointLocation", paths.checkpoint)
    return writer.queryName("order_history").trigger(availableNow=True).start(paths.sink)


def _changed_orders(batch: DataFrame, history: dict[str, DataFrame], kinds: set[str]) -> DataFrame:
    """(order_id): the orders whose fact row the rows of ``batch`` can change."""
    new = lambda table, column: batch.where(F.col("source") == table).select(column).where(F.col(column).isNotNull()).distinct()
    found = [batch.where(F.col("source").isin(*OF_ORDERS)).select("order_id")]
    products = [new("products", "product_id")] if "products" in kinds else []
    if "category_names" in kinds:
        products.append(history["products"].join(new("category_names", "product_category_name"), "product_category_name", "left_semi").select("product_id"))
    if products:
        found.append(history["order_items"].join(reduce(DataFrame.union, products).distinct(), "product_id", "left_semi").select("order_id"))
    customers = [new("customers", "customer_id")] if "customers" in kinds else []
    for table in kinds & {"geocode_responses", "weather_responses"}:
        cities = new(table, "city").withColumnRenamed("city", "customer_city")
        customers.append(history["customers"].join(cities, "customer_city", "left_semi").select("customer_id"))
    if customers:
        found.append(history["shop_orders"].join(reduce(DataFrame.union, customers).distinct(), "customer_id", "left_semi").select("order_id"))
    return reduce(DataFrame.union, found).distinct()


def _sources(history: dict[str, DataFrame], orders: DataFrame) -> Sources:
    """The history of ``orders`` (order_id) alone, with the responses for their cities."""
    of_orders = {t: history[t].join(orders, "order_id", "left_semi") for t in OF_ORDERS}
    customers = history["customers"].join(of_orders["shop_orders"].select("customer_id").distinct(), "customer_id", "left_semi")
    cities = customers.select(F.col("customer_city").alias("city")).distinct()
    responses = {t: history[t].join(cities, "city", "left_semi") for t in ("geocode_responses", "weather_responses")}
    return Sources(**of_orders, **responses, customers=customers, products=history["products"], category_names=history["category_names"],
                   observation_responses=history["geocode_responses"].limit(0))


def revise(batch: DataFrame, batch_id: int, history_path: str, fact_path: str) -> None:
    """Append new versions of the fact rows that ``batch``, new rows of the history, can change."""
    spark = batch.sparkSession
    rows = spark.read.schema(HISTORY).parquet(history_path)
    kinds = {r.source for r in batch.select("source").distinct().collect()}
    table = lambda t, df: df.where(F.col("source") == t).select(*schemas.TABLES[t].fieldNames())
    changed = session.saved(_changed_orders(batch, {t: table(t, rows) for t in TABLES}, kinds), "changed_orders")
    folders = [r.folder for r in changed.select(F.pmod(F.xxhash64("order_id"), F.lit(FOLDERS)).cast("int").alias("folder")).distinct().collect()]
    near = rows.where(F.col("folder").isin(*folders, 0))
    src = _sources({t: table(t, near if t in OF_ORDERS else rows) for t in TABLES}, changed)
    version = F.struct(F.lit(batch_id).cast("long").alias("batch"), F.lit(time.time_ns()).alias("written"))
    fact_plans.order_fact_build(src).withColumn("version", version).write.mode("append").parquet(fact_path)


def start_fact(spark: SparkSession, history: StreamPaths, paths: StreamPaths) -> StreamingQuery:
    """Revise the fact for all rows that the history has gained since the last run."""
    gained = spark.readStream.schema(HISTORY).parquet(history.sink)
    writer = gained.writeStream.option("checkpointLocation", paths.checkpoint).queryName("live_order_fact").trigger(availableNow=True)
    return writer.foreachBatch(lambda batch, batch_id: revise(batch, batch_id, history.sink, paths.sink)).start()


def fact_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The fact as of now: the latest version of every order."""
    if not path_exists(spark, paths.sink):  # nothing has arrived
        return fact_plans.order_fact_build(Sources(**{t: spark.createDataFrame([], schema) for t, schema in schemas.TABLES.items()}))
    rows = spark.read.parquet(paths.sink)
    latest = rows.groupBy("order_id").agg(F.max_by(F.struct(*fact_plans.FACT_COLUMNS), "version").alias("r"))
    return latest.select("r.*")


def live_paths(root: str) -> tuple[StreamPaths, StreamPaths]:
    """Folders of the history and of the fact."""
    return StreamPaths(os.path.join(root, "history")), StreamPaths(os.path.join(root, "fact"))
