"""A key holding a large share of all rows is still spread over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.dimensions import Star, most_frequent_value
from tillroll.sources import layers


def test_hot_invoice_is_split_across_files(spark):
    # A made-up fact in which one invoice holds half of all rows.
    fact = spark.range(20000).select(
        F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("InvoiceNo"),
        F.lit(20240101).alias("DateKey"), F.lit(1).cast("long").alias("ProductKey"),
        F.lit(1).cast("long").alias("CustomerKey"), F.lit(1).cast("long").alias("Quantity"),
        F.lit(1.0).alias("UnitPrice"), F.lit(1.0).alias("Revenue"))
    dims = spark.createDataFrame([], "ProductKey long, CustomerKey long, DateKey int")
    out = layers.sorted_for_publish(Star(fact, dims, dims, dims), 8)["fact_sales"]
    per_task = out.groupBy(F.spark_partition_id().alias("p")).agg(F.count_if(F.col("InvoiceNo") == "HOT").alias("n"))
    counts = [r["n"] for r in per_task.collect() if r["n"] > 0]
    assert sum(counts) == 10000 and len(counts) >= 3


def test_mode_of_a_hot_key_is_exact(spark):
    # One made-up code on most rows, with a near tie between two names.
    rows = [("HOT", "A")] * 3000 + [("HOT", "B")] * 2999 + [("x", "C")]
    df = spark.createDataFrame(rows, "StockCode string, Description string").repartition(8)
    got = {r["StockCode"]: r["Description"] for r in most_frequent_value(df, "StockCode", "Description").collect()}
    assert got == {"HOT": "A", "x": "C"}
