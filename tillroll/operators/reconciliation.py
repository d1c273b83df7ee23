"""Checking one layer's sales against another: deliveries against silver, the warehouse against gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import EXACT_PLACES, digit_sums, money_sum, nearest_total
from tillroll.operators.cleaning import CLEAN_SALES_SQL, valid_sale
from tillroll.operators.dimensions import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_SALES_SQL, broadcast_if_small

#: Monthly revenues this close are in step: sums kept elsewhere may have been rounded to cents.
TOLERANCE = 0.01


def file_control_totals(raw: DataFrame) -> DataFrame:
    """Lines, clean lines, units and revenue of every delivery of a source file.

    Revenue is the double nearest to the exact sum of the clean lines' revenues, so two runs always
    agree. One pass over the lines; only one row a delivery is left when totals are put together.
    """
    sale = valid_sale()
    revenue = F.when(sale, F.col("Quantity") * F.col("UnitPrice"))
    totals = raw.groupBy("SourceFile", "LoadedAt").agg(
        F.count(F.lit(1)).alias("RawLines"), F.count_if(sale).alias("SilverLines"),
        F.coalesce(F.sum(F.when(sale, F.col("Quantity"))), F.lit(0)).alias("Units"),
        F.array(*digit_sums(revenue, EXACT_PLACES)).alias("_digits"))
    exact = F.when(F.col("SilverLines") > 0, nearest_total(F.transform("_digits", lambda d: F.coalesce(d, F.lit(0)))))
    return totals.withColumn("Revenue", F.coalesce(exact, F.lit(0.0))).drop("_digits")


def _monthly(fact: DataFrame, side: str) -> DataFrame:
    month = F.concat_ws("-", F.substring(F.col("DateKey").cast("string"), 1, 4), F.substring(F.col("DateKey").cast("string"), 5, 2))
    revenue = F.when(~F.isnan("Revenue"), F.col("Revenue"))
    return (fact.groupBy(F.when(F.col("DateKey").isNotNull(), month).alias("YearMonth"))
            .agg(F.count(F.lit(1)).alias(f"{side}Rows"), F.coalesce(money_sum(revenue), F.lit(0.0)).alias(f"{side}Revenue")))


def reconcile_sales(gold: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Rows and revenue of each month in two sales facts, and whether they agree.

    A revenue that is null or NaN adds nothing. Rows without a date form a month of their own.
    """
    ours, theirs = _monthly(gold, "Gold"), _monthly(warehouse, "Warehouse").withColumnRenamed("YearMonth", "_month")
    both = ours.join(theirs, F.col("YearMonth").eqNullSafe(F.col("_month")), "full")
    zero = {"GoldRows": 0, "WarehouseRows": 0, "GoldRevenue": 0.0, "WarehouseRevenue": 0.0}
    months = both.select(F.coalesce("YearMonth", "_month").alias("YearMonth"), *zero).fillna(zero)
    same = (F.col("GoldRows") == F.col("WarehouseRows")) & (F.abs(F.col("GoldRevenue") - F.col("WarehouseRevenue")) < TOLERANCE)
    return months.withColumn("InSync", same)


SALE_VALUES = ["InvoiceNo", "DateKey", "StockCode", "CustomerID", "Quantity", "UnitPrice", "Revenue"]


def described_sales(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows by the codes that their keys stand for in their own dimensions; null if not found."""
    rows = fact
    for dim, key, code in ((products, "ProductKey", "StockCode"), (customers, "CustomerKey", "CustomerID")):
        names = dim.select(F.col(key).cast("long").alias("_key"), code)
        rows = rows.join(broadcast_if_small(names), rows[key].cast("long") == F.col("_key"), "left").drop("_key")
    return rows.select("InvoiceNo", F.col("DateKey").cast("int").alias("DateKey"), "StockCode", "CustomerID",
                       F.col("Quantity").cast("long").alias("Quantity"), "UnitPrice", "Revenue")


def row_differences(gold: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Distinct sales that two sides hold a different number of times, with both numbers.

    Both tables have the columns of SALE_VALUES. Repeats are counted before they leave a task, so a mass
    of equal rows is one row in the shuffle. Nulls are equal to each other, and so are NaN values.
    """
    def held(rows: DataFrame, side: Column, other: Column) -> DataFrame:
        return rows.select(*SALE_VALUES, side.cast("long").alias("_gold"), other.cast("long").alias("_warehouse"))

    both = held(gold, F.lit(1), F.lit(0)).unionByName(held(warehouse, F.lit(0), F.lit(1)))
    return (both.groupBy(*SALE_VALUES).agg(F.sum("_gold").alias("GoldRows"), F.sum("_warehouse").alias("WarehouseRows"))
            .where(F.col("GoldRows") != F.col("WarehouseRows")))


# Test queries over the same tables in DuckDB SQL.
FILE_CONTROL_TOTALS_SQL = f"""
WITH silver AS (SELECT SourceFile, LoadedAt, count(*) AS n, sum(Quantity) AS u, fsum(Revenue) AS r
                FROM ({CLEAN_SALES_SQL}) GROUP BY ALL)
SELECT i.SourceFile, i.LoadedAt, count(*) AS RawLines, coalesce(any_value(n), 0) AS SilverLines,
       CAST(coalesce(any_value(u), 0) AS BIGINT) AS Units, coalesce(any_value(r), 0.0) AS Revenue
FROM invoice_lines i LEFT JOIN silver s ON i.SourceFile = s.SourceFile AND i.LoadedAt = s.LoadedAt
GROUP BY i.SourceFile, i.LoadedAt
"""

_MONTHLY_SQL = """
SELECT CASE WHEN DateKey IS NOT NULL THEN substr(CAST(DateKey AS VARCHAR), 1, 4) || '-' || substr(CAST(DateKey AS VARCHAR), 5, 2) END
       AS YearMonth, count(*) AS n, coalesce(sum(CASE WHEN CAST(Revenue AS VARCHAR) <> 'nan' THEN Revenue END), 0.0) AS r
FROM ({}) GROUP BY 1
"""

RECONCILE_WAREHOUSE_SALES_SQL = f"""
WITH g AS ({_MONTHLY_SQL.format(FACT_SALES_SQL)}), w AS ({_MONTHLY_SQL.format("SELECT * FROM wh_sales")})
SELECT coalesce(g.YearMonth, w.YearMonth) AS YearMonth, coalesce(g.n, 0) AS GoldRows, coalesce(w.n, 0) AS WarehouseRows,
       coalesce(g.r, 0.0) AS GoldRevenue, coalesce(w.r, 0.0) AS WarehouseRevenue,
       coalesce(g.n, 0) = coalesce(w.n, 0) AND abs(coalesce(g.r, 0) - coalesce(w.r, 0)) < {TOLERANCE} AS InSync
FROM g FULL JOIN w ON g.YearMonth IS NOT DISTINCT FROM w.YearMonth
"""

_SIDE_SQL = """
SELECT f.InvoiceNo, CAST(f.DateKey AS INTEGER) AS DateKey, p.StockCode, c.CustomerID, CAST(f.Quantity AS BIGINT) AS Quantity,
       f.UnitPrice, f.Revenue, {gold} AS g, {warehouse} AS w
FROM ({fact}) f LEFT JOIN ({products}) p ON f.ProductKey = p.ProductKey LEFT JOIN ({customers}) c ON f.CustomerKey = c.CustomerKey
"""

WAREHOUSE_ROW_DIFFERENCES_SQL = f"""
SELECT InvoiceNo, DateKey, StockCode, CustomerID, Quantity, UnitPrice, Revenue,
       CAST(sum(g) AS BIGINT) AS GoldRows, CAST(sum(w) AS BIGINT) AS WarehouseRows
FROM ({_SIDE_SQL.format(gold=1, warehouse=0, fact=FACT_SALES_SQL, products=DIM_PRODUCT_SQL, customers=DIM_CUSTOMER_SQL)}
      UNION ALL {_SIDE_SQL.format(gold=0, warehouse=1, fact="SELECT * FROM wh_sales", products="SELECT * FROM wh_product",
                                  customers="SELECT * FROM wh_customer")})
GROUP BY ALL HAVING sum(g) <> sum(w)
"""
