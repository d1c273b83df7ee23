"""Streaming totals kept current as lines land, late lines included.

Spark's state store keeps one running total per (group, invoice) or (group,
invoice, customer). Each micro-batch emits the groups it changed (update mode),
and ``foreachBatch`` appends them to a changelog under the batch id. The current
totals are the latest changelog row per key, summed per group, so distinct
invoice and customer counts stay exact. Without a watermark no late line is
ever dropped; state grows with the number of distinct keys, which the RocksDB
state store provider keeps on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import year_month
from tillroll.functions.money import money_sum
from tillroll.operators.cleaning import clean_sales
from tillroll.streaming.sources import landed_lines_stream, write_batch


def start_keyed_totals(lines: DataFrame, keys: dict[str, Column], changes_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running revenue, line and unit totals per key, written to a changelog."""
    totals = lines.groupBy(*[expr.alias(name) for name, expr in keys.items()]).agg(
        money_sum("Revenue").alias("Revenue"),
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Quantity").alias("Units"),
    )
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, changes_dir, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(spark: SparkSession, changes_dir: str, keys: list[str]) -> DataFrame:
    """The newest changelog row of every key: the totals as of the last committed batch."""
    changes = spark.read.parquet(changes_dir)
    newest = F.max_by(F.struct(*[c for c in changes.columns if c not in keys and c != "batch_id"]), "batch_id")
    return changes.groupBy(*keys).agg(newest.alias("_t")).select(*keys, "_t.*")


def start_daily_revenue(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-(day, invoice) totals of clean lines; every late line updates its own day."""
    lines = clean_sales(landed_lines_stream(spark, landing_dir))
    keys = {"Date": F.to_date("InvoiceDate"), "InvoiceNo": F.col("InvoiceNo")}
    return start_keyed_totals(lines, keys, changes_dir, checkpoint_dir, available_now)


def daily_revenue(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Per day: revenue, clean lines, units and distinct invoices, from the latest totals."""
    current = latest_totals(spark, changes_dir, ["Date", "InvoiceNo"])
    return current.groupBy("Date").agg(
        F.sum("Revenue").alias("Revenue"),
        F.sum("Lines").alias("Lines"),
        F.sum("Units").alias("Units"),
        F.count("InvoiceNo").alias("Orders"),
    )


def start_monthly_sales(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-(month, invoice, customer) totals of clean lines."""
    lines = clean_sales(landed_lines_stream(spark, landing_dir))
    keys = {"Year": F.year("InvoiceDate"), "MonthNumber": F.month("InvoiceDate"),
            "InvoiceNo": F.col("InvoiceNo"), "CustomerID": F.col("CustomerID")}
    return start_keyed_totals(lines, keys, changes_dir, checkpoint_dir, available_now)


def monthly_sales_summary(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Per month: revenue, distinct invoices, units and distinct customers, from the latest totals."""
    current = latest_totals(spark, changes_dir, ["Year", "MonthNumber", "InvoiceNo", "CustomerID"])
    label = year_month(F.make_date("Year", "MonthNumber", F.lit(1)))
    return (current.groupBy("Year", "MonthNumber")
            .agg(F.sum("Revenue").alias("Revenue"),
                 F.countDistinct("InvoiceNo").alias("Orders"),
                 F.sum("Units").alias("Units"),
                 F.countDistinct("CustomerID").alias("Customers"))
            .select("Year", "MonthNumber", label.alias("YearMonth"), "Revenue", "Orders", "Units", "Customers"))

