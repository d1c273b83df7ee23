"""Product analytics: price changes, returns and basket sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum, sql_money_sum
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.operators.marts import ORDER_SUMMARY_SQL


def product_price_history(silver: DataFrame) -> DataFrame:
    """Each product's first day price and every later day its lowest price changed.

    Lines are reduced to one price per (product, day) before the window, so a product's
    window partition holds at most one row per trading day.
    """
    daily = (silver.where(F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
             .groupBy("StockCode", F.to_date("InvoiceDate").alias("Date"))
             .agg(F.min("UnitPrice").alias("Price")))
    previous = F.lag("Price").over(Window.partitionBy("StockCode").orderBy("Date"))
    return (daily.withColumn("PrevPrice", previous)
            .where(F.col("PrevPrice").isNull() | (F.col("Price") != F.col("PrevPrice")))
            .select("StockCode", "Date", "Price", "PrevPrice"))


def return_lines_summary(raw: DataFrame) -> DataFrame:
    """Cancelled lines (negative quantity on a 'C' invoice) per product: lines, units, value, invoices."""
    returns = raw.where((F.col("Quantity") < 0) & F.col("InvoiceNo").startswith("C"))
    price_known = F.col("UnitPrice").isNotNull() & ~F.isnan("UnitPrice")
    value = F.when(price_known, -F.col("Quantity") * F.col("UnitPrice"))
    return (returns.groupBy("StockCode")
            .agg(F.count(F.lit(1)).alias("ReturnLines"), (-F.sum("Quantity")).alias("ReturnedUnits"),
                 money_sum(value).alias("ReturnedValue"), F.countDistinct("InvoiceNo").alias("Invoices")))


def product_return_rate(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Units returned on cancellation invoices against units sold, per product.

    Both sides are aggregated to one row per stock code before they meet, so the join
    only ever sees the product list.
    """
    returned = (raw.where((F.col("Quantity") < 0) & F.col("InvoiceNo").startswith("C"))
                .groupBy("StockCode").agg((-F.sum("Quantity")).alias("ReturnedUnits")))
    sold = silver.where(F.col("StockCode").isNotNull()).groupBy("StockCode").agg(F.sum("Quantity").alias("SoldUnits"))
    both = sold.join(returned, "StockCode", "full")
    return both.select(
        "StockCode",
        F.coalesce("SoldUnits", F.lit(0)).cast("long").alias("SoldUnits"),
        F.coalesce("ReturnedUnits", F.lit(0)).cast("long").alias("ReturnedUnits"),
        F.try_divide(F.col("ReturnedUnits").cast("double"), F.col("SoldUnits")).alias("ReturnRate"))


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """How many invoices have each number of distinct products, and their revenue."""
    return (orders.groupBy("DistinctProducts")
            .agg(F.count(F.lit(1)).alias("Invoices"), money_sum("OrderRevenue").alias("Revenue"))
            .orderBy("DistinctProducts"))


# Test queries over the same tables in DuckDB SQL.
PRODUCT_PRICE_HISTORY_SQL = f"""
WITH d AS (SELECT StockCode, CAST(InvoiceDate AS DATE) AS Date, min(UnitPrice) AS Price FROM ({CLEAN_SALES_SQL})
           WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(Price) OVER (PARTITION BY StockCode ORDER BY Date) AS PrevPrice FROM d)
SELECT StockCode, Date, Price, PrevPrice FROM p WHERE PrevPrice IS NULL OR Price <> PrevPrice
"""

RETURN_LINES_SUMMARY_SQL = f"""
SELECT StockCode, count(*) AS ReturnLines, CAST(-sum(Quantity) AS BIGINT) AS ReturnedUnits,
       {sql_money_sum("CASE WHEN UnitPrice IS NOT NULL AND CAST(UnitPrice AS VARCHAR) <> 'nan' THEN -Quantity * UnitPrice END")} AS ReturnedValue,
       count(DISTINCT InvoiceNo) AS Invoices
FROM invoice_lines WHERE Quantity < 0 AND starts_with(InvoiceNo, 'C') GROUP BY StockCode
"""

PRODUCT_RETURN_RATE_SQL = f"""
WITH r AS (SELECT StockCode, -sum(Quantity) AS ReturnedUnits FROM invoice_lines
           WHERE Quantity < 0 AND starts_with(InvoiceNo, 'C') GROUP BY StockCode),
s AS (SELECT StockCode, sum(Quantity) AS SoldUnits FROM ({CLEAN_SALES_SQL}) WHERE StockCode IS NOT NULL
      GROUP BY StockCode)
SELECT coalesce(s.StockCode, r.StockCode) AS StockCode, CAST(coalesce(SoldUnits, 0) AS BIGINT) AS SoldUnits,
       CAST(coalesce(ReturnedUnits, 0) AS BIGINT) AS ReturnedUnits,
       CASE WHEN SoldUnits <> 0 THEN CAST(ReturnedUnits AS DOUBLE) / SoldUnits END AS ReturnRate
FROM s FULL JOIN r ON s.StockCode = r.StockCode
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT DistinctProducts, count(*) AS Invoices, {sql_money_sum('OrderRevenue')} AS Revenue
FROM ({ORDER_SUMMARY_SQL}) GROUP BY DistinctProducts ORDER BY DistinctProducts
"""
