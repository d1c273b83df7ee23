"""Data-quality checks: gates that stop a run, and reports that only describe the data.

Checks return rows of (check, violations, passed) instead of stopping at the first
failure; ``raise_on_failure`` turns any failed row into an error. Each table is
scanned once per check table: all counts over the fact come from one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.operators.dimensions import (
    DIM_CUSTOMER_SQL, DIM_DATE_SQL, DIM_PRODUCT_SQL, FACT_SALES_SQL, SALES_ANALYSIS_SQL, Star,
    broadcast_if_small,
)
from tillroll.schemas import SOURCE_COLUMNS
from tillroll.session import checkpoint

CHECK_SCHEMA = StructType([
    StructField("Check", StringType()),
    StructField("Violations", LongType()),
    StructField("Passed", BooleanType()),
])

KEYS = [("product", "ProductKey", "dim_product"), ("customer", "CustomerKey", "dim_customer"),
        ("date", "DateKey", "dim_date")]


class CheckFailed(RuntimeError):
    """Raised when a gate finds a violation."""


def _not_positive(col: str) -> Column:
    c = F.col(col)
    bad = c.isNull() | (c <= 0)
    if col in ("UnitPrice", "Revenue"):
        bad = bad | F.isnan(c)
    return bad


def _fact_key_stats(star: Star) -> DataFrame:
    """One pass over the fact: null keys, orphan keys and non-positive measures.

    Each dimension contributes its key and a marker through a many-to-one left join
    (broadcast when its counted size allows), so an orphan is a non-null key whose
    marker stayed null.
    """
    fact = star.fact_sales
    dims = {"product": star.dim_product, "customer": star.dim_customer, "date": star.dim_date}
    joined = fact
    for name, key, _ in KEYS:
        marker = dims[name].select(F.col(key), F.lit(True).alias(f"_in_{name}")).dropDuplicates([key])
        joined = joined.join(broadcast_if_small(marker), key, "left")
    aggs = [F.count(F.lit(1)).alias("fact_rows")]
    for name, key, _ in KEYS:
        aggs.append(F.count_if(F.col(key).isNull()).alias(f"null_{name}_key"))
        aggs.append(F.count_if(F.col(key).isNotNull() & F.col(f"_in_{name}").isNull()).alias(f"orphan_{name}_key"))
    aggs.append(F.count_if(_not_positive("Quantity")).alias("quantity_positive"))
    aggs.append(F.count_if(_not_positive("UnitPrice")).alias("unit_price_positive"))
    aggs.append(F.count_if(_not_positive("Revenue")).alias("revenue_positive"))
    for measure in ("Quantity", "UnitPrice", "Revenue"):
        aggs.append(F.min(measure).cast("double").alias(f"min_{measure}"))
    return joined.agg(*aggs)


def _duplicates(df: DataFrame, col: str) -> Column:
    return F.count(F.lit(1)) - F.countDistinct(col)


def _rows_to_frame(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def check_fact_keys(star: Star) -> DataFrame:
    """Six rows: fact rows with a null key, and with a key missing from its dimension."""
    stats = _fact_key_stats(star)
    checks = []
    for kind in ("null", "orphan"):
        for name, _, _ in KEYS:
            label = f"{kind}_{name}_key"
            checks.append(F.struct(F.lit(label).alias("Check"), F.col(label).alias("Violations")))
    return stats.select(F.inline(F.array(*checks))).withColumn("Passed", F.col("Violations") == 0)


def check_unique_dimension_keys(star: Star) -> DataFrame:
    """Natural keys must be unique: rows minus distinct values of each dimension's key."""
    parts = [
        star.dim_product.agg(_duplicates(star.dim_product, "StockCode").alias("Duplicates"))
        .select(F.lit("dim_product").alias("TableName"), F.lit("StockCode").alias("ColumnName"), "Duplicates"),
        star.dim_customer.agg(_duplicates(star.dim_customer, "CustomerID").alias("Duplicates"))
        .select(F.lit("dim_customer").alias("TableName"), F.lit("CustomerID").alias("ColumnName"), "Duplicates"),
        star.dim_date.agg(_duplicates(star.dim_date, "DateKey").alias("Duplicates"))
        .select(F.lit("dim_date").alias("TableName"), F.lit("DateKey").alias("ColumnName"), "Duplicates"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("Passed", F.col("Duplicates") == 0)


def check_positive_measures(wide: DataFrame, columns: tuple[str, ...] = ("Quantity", "UnitPrice", "Revenue")) -> DataFrame:
    """Smallest value and count of null or non-positive values per measure.

    A measure passes only when its minimum exists and is above zero and nothing
    violates it, so an empty view fails.
    """
    aggs = []
    for c in columns:
        aggs.append(F.min(F.col(c)).cast("double").alias(f"min_{c}"))
        aggs.append(F.count_if(_not_positive(c)).alias(f"bad_{c}"))
    stats = wide.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("ColumnName"), F.col(f"min_{c}").alias("MinValue"),
                 F.col(f"bad_{c}").alias("Violations")) for c in columns]))
    passed = F.coalesce((F.col("MinValue") > 0) & ~F.isnan("MinValue"), F.lit(False)) & (F.col("Violations") == 0)
    return stats.select(rows).withColumn("Passed", passed)


def check_row_counts(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver and fact row counts side by side; building the fact must neither lose nor add rows."""
    silver_rows = silver.count()
    fact_rows = fact.count()
    schema = StructType([StructField("SilverRows", LongType()), StructField("FactRows", LongType()),
                         StructField("Passed", BooleanType())])
    return silver.sparkSession.createDataFrame([(silver_rows, fact_rows, silver_rows == fact_rows)], schema)


def validate_star(silver: DataFrame, star: Star, silver_rows: int | None = None) -> DataFrame:
    """The gate before gold is published: every integrity check with its violation count.

    Runs eagerly (the counts decide whether to publish) and returns the check table.
    ``silver_rows`` may be passed when the silver row count is already known.
    """
    spark = silver.sparkSession
    if silver_rows is None:
        silver_rows = silver.count()
    stats = _fact_key_stats(star).first().asDict()
    fact_rows = stats["fact_rows"]
    rows = [("row_count", abs(silver_rows - fact_rows))]
    for kind in ("null", "orphan"):
        for name, _, _ in KEYS:
            rows.append((f"{kind}_{name}_key", stats[f"{kind}_{name}_key"]))
    empty = 1 if fact_rows == 0 else 0
    rows.append(("quantity_positive", stats["quantity_positive"] + empty))
    rows.append(("unit_price_positive", stats["unit_price_positive"] + empty))
    uniques = {r["ColumnName"]: r["Duplicates"] for r in check_unique_dimension_keys(star).collect()}
    rows.append(("unique_stock_code", uniques["StockCode"]))
    rows.append(("unique_customer_id", uniques["CustomerID"]))
    rows.append(("unique_date_key", uniques["DateKey"]))
    return _rows_to_frame(spark, [(name, int(v), int(v) == 0) for name, v in rows], CHECK_SCHEMA)


def analysis_gate(star: Star) -> DataFrame:
    """Key and measure checks of a gold star in one pass over the fact.

    Fails on null or orphan keys, and on any quantity, price or revenue that is null or
    not above zero; an empty fact fails as well.
    """
    stats = _fact_key_stats(star).first().asDict()
    rows = []
    for kind in ("null", "orphan"):
        for name, _, _ in KEYS:
            rows.append((f"{kind}_{name}_key", stats[f"{kind}_{name}_key"]))
    for measure, label in (("Quantity", "quantity_positive"), ("UnitPrice", "unit_price_positive"),
                           ("Revenue", "revenue_positive")):
        lowest = stats[f"min_{measure}"]
        empty_or_low = 1 if lowest is None or not lowest > 0 else 0
        rows.append((label, stats[label] + (empty_or_low if stats[label] == 0 else 0)))
    return star.fact_sales.sparkSession.createDataFrame(
        [(name, int(v), int(v) == 0) for name, v in rows], CHECK_SCHEMA)


def raise_on_failure(checks: DataFrame, what: str = "checks") -> DataFrame:
    """Raise ``CheckFailed`` naming every failed row; otherwise return the checks unchanged."""
    failed = checks.where(~F.col("Passed")).collect()
    if failed:
        detail = ", ".join(str(r.asDict()) for r in failed)
        raise CheckFailed(f"{what} failed: {detail}")
    return checks


def attribute_conflicts(df: DataFrame, key: str, attr: str, count_name: str) -> DataFrame:
    """Keys that carry more than one distinct non-null attribute value, with that number."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.countDistinct(attr).alias(count_name))
            .where(F.col(count_name) > 1))


def product_description_conflicts(silver: DataFrame) -> DataFrame:
    """Stock codes whose silver lines hold several cleaned descriptions."""
    return attribute_conflicts(silver, "StockCode", "Description", "Descriptions")


def customer_country_conflicts(silver: DataFrame) -> DataFrame:
    """Customers whose silver lines hold several countries."""
    return attribute_conflicts(silver, "CustomerID", "Country", "Countries")


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table; the counts run as one job over a union."""
    parts = [df.agg(F.count(F.lit(1)).alias("Rows"))
             .select(F.lit(name).alias("TableName"), "Rows", F.lit(len(df.columns)).alias("Columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Source lines that occur more than once (nulls and NaN compare equal), with their files.

    Most lines occur once. Counting a hash of each line finds them with little memory, so that whole
    lines are grouped only where a hash occurs again.
    """
    price = F.col("UnitPrice") + F.lit(0.0)  # makes -0.0 hash like 0.0
    lines = raw.withColumn("_hash", F.xxhash64(*[price if c == "UnitPrice" else F.col(c) for c in SOURCE_COLUMNS]))
    again = checkpoint(lines.groupBy("_hash").count().where("count > 1").select("_hash"))
    return (lines.join(broadcast_if_small(again), "_hash", "left_semi").groupBy(*SOURCE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("Occurrences"), F.countDistinct("SourceFile").alias("Files"))
            .where(F.col("Occurrences") > 1))


def late_line_report(raw: DataFrame) -> DataFrame:
    """Per landed delivery: its size, invoice time span, landing delay and whether it is a redelivery.

    Lines are first reduced to one row per delivery; the redelivery flag then compares
    deliveries of the same file, never lines.
    """
    deliveries = (raw.groupBy("SourceFile", "LoadedAt")
                  .agg(F.count(F.lit(1)).alias("Lines"),
                       F.min("InvoiceDate").alias("EarliestInvoice"),
                       F.max("InvoiceDate").alias("LatestInvoice")))
    first_landing = F.min("LoadedAt").over(Window.partitionBy("SourceFile"))
    delay = F.timestamp_diff("MICROSECOND", F.col("EarliestInvoice"), F.col("LoadedAt")) / F.lit(3_600_000_000.0)
    return deliveries.select(
        "SourceFile", "LoadedAt", "Lines", "EarliestInvoice", "LatestInvoice",
        delay.alias("MaxDelayHours"),
        (first_landing < F.col("LoadedAt")).alias("Redelivery"))


# Test queries over the same tables in DuckDB SQL.
PRODUCT_DESCRIPTION_CONFLICTS_SQL = f"""
SELECT StockCode, count(DISTINCT Description) AS Descriptions FROM ({CLEAN_SALES_SQL})
WHERE StockCode IS NOT NULL GROUP BY StockCode HAVING count(DISTINCT Description) > 1
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
SELECT CustomerID, count(DISTINCT Country) AS Countries FROM ({CLEAN_SALES_SQL})
WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(DISTINCT Country) > 1
"""

CHECK_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({CLEAN_SALES_SQL})) AS SilverRows, (SELECT count(*) FROM ({FACT_SALES_SQL})) AS FactRows,
       (SELECT count(*) FROM ({CLEAN_SALES_SQL})) = (SELECT count(*) FROM ({FACT_SALES_SQL})) AS Passed
"""

_FACT_KEY_STATS_SQL = f"""
SELECT
  count(*) FILTER (WHERE f.ProductKey IS NULL) AS null_product_key,
  count(*) FILTER (WHERE f.CustomerKey IS NULL) AS null_customer_key,
  count(*) FILTER (WHERE f.DateKey IS NULL) AS null_date_key,
  count(*) FILTER (WHERE f.ProductKey IS NOT NULL AND f.ProductKey NOT IN (SELECT ProductKey FROM ({DIM_PRODUCT_SQL}))) AS orphan_product_key,
  count(*) FILTER (WHERE f.CustomerKey IS NOT NULL AND f.CustomerKey NOT IN (SELECT CustomerKey FROM ({DIM_CUSTOMER_SQL}))) AS orphan_customer_key,
  count(*) FILTER (WHERE f.DateKey IS NOT NULL AND f.DateKey NOT IN (SELECT DateKey FROM ({DIM_DATE_SQL}))) AS orphan_date_key
FROM ({FACT_SALES_SQL}) AS f
"""

CHECK_FACT_KEYS_SQL = f"""
WITH s AS ({_FACT_KEY_STATS_SQL})
SELECT "Check", Violations, Violations = 0 AS Passed FROM s
UNPIVOT (Violations FOR "Check" IN (null_product_key, null_customer_key, null_date_key,
                                    orphan_product_key, orphan_customer_key, orphan_date_key))
"""

CHECK_POSITIVE_MEASURES_SQL = f"""
WITH w AS ({SALES_ANALYSIS_SQL}),
s AS (
  SELECT 'Quantity' AS ColumnName, CAST(min(Quantity) AS DOUBLE) AS MinValue,
         count(*) FILTER (WHERE Quantity IS NULL OR Quantity <= 0) AS Violations FROM w
  UNION ALL
  SELECT 'UnitPrice', min(UnitPrice),
         count(*) FILTER (WHERE UnitPrice IS NULL OR UnitPrice <= 0 OR CAST(UnitPrice AS VARCHAR) = 'nan') FROM w
  UNION ALL
  SELECT 'Revenue', min(Revenue),
         count(*) FILTER (WHERE Revenue IS NULL OR Revenue <= 0 OR CAST(Revenue AS VARCHAR) = 'nan') FROM w)
SELECT ColumnName, MinValue, Violations, coalesce(MinValue > 0, false) AND Violations = 0 AS Passed FROM s
"""

CHECK_UNIQUE_DIMENSION_KEYS_SQL = f"""
SELECT 'dim_product' AS TableName, 'StockCode' AS ColumnName, count(*) - count(DISTINCT StockCode) AS Duplicates,
       count(*) - count(DISTINCT StockCode) = 0 AS Passed FROM ({DIM_PRODUCT_SQL})
UNION ALL
SELECT 'dim_customer', 'CustomerID', count(*) - count(DISTINCT CustomerID), count(*) - count(DISTINCT CustomerID) = 0
FROM ({DIM_CUSTOMER_SQL})
UNION ALL
SELECT 'dim_date', 'DateKey', count(*) - count(DISTINCT DateKey), count(*) - count(DISTINCT DateKey) = 0
FROM ({DIM_DATE_SQL})
"""

VALIDATE_STAR_SQL = f"""
WITH s AS ({_FACT_KEY_STATS_SQL}),
f AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE Quantity IS NULL OR Quantity <= 0) AS q,
             count(*) FILTER (WHERE UnitPrice IS NULL OR UnitPrice <= 0 OR CAST(UnitPrice AS VARCHAR) = 'nan') AS p
      FROM ({FACT_SALES_SQL})),
c AS (
  SELECT 'row_count' AS "Check", abs((SELECT count(*) FROM ({CLEAN_SALES_SQL})) - (SELECT n FROM f)) AS Violations
  UNION ALL SELECT 'null_product_key', null_product_key FROM s
  UNION ALL SELECT 'null_customer_key', null_customer_key FROM s
  UNION ALL SELECT 'null_date_key', null_date_key FROM s
  UNION ALL SELECT 'orphan_product_key', orphan_product_key FROM s
  UNION ALL SELECT 'orphan_customer_key', orphan_customer_key FROM s
  UNION ALL SELECT 'orphan_date_key', orphan_date_key FROM s
  UNION ALL SELECT 'quantity_positive', q + CASE WHEN n = 0 THEN 1 ELSE 0 END FROM f
  UNION ALL SELECT 'unit_price_positive', p + CASE WHEN n = 0 THEN 1 ELSE 0 END FROM f
  UNION ALL SELECT 'unique_stock_code', count(*) - count(DISTINCT StockCode) FROM ({DIM_PRODUCT_SQL})
  UNION ALL SELECT 'unique_customer_id', count(*) - count(DISTINCT CustomerID) FROM ({DIM_CUSTOMER_SQL})
  UNION ALL SELECT 'unique_date_key', count(*) - count(DISTINCT DateKey) FROM ({DIM_DATE_SQL}))
SELECT "Check", CAST(Violations AS BIGINT) AS Violations, Violations = 0 AS Passed FROM c
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS Occurrences, count(DISTINCT SourceFile) AS Files
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

LATE_LINE_REPORT_SQL = """
WITH d AS (
  SELECT SourceFile, LoadedAt, count(*) AS Lines, min(InvoiceDate) AS EarliestInvoice,
         max(InvoiceDate) AS LatestInvoice
  FROM invoice_lines GROUP BY SourceFile, LoadedAt)
SELECT SourceFile, LoadedAt, Lines, EarliestInvoice, LatestInvoice,
       CAST(date_diff('microsecond', EarliestInvoice, LoadedAt) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS MaxDelayHours,
       min(LoadedAt) OVER (PARTITION BY SourceFile) < LoadedAt AS Redelivery
FROM d
"""

TABLE_SHAPES_SQL = f"""
SELECT 'bronze' AS TableName, count(*) AS "Rows", 10 AS Columns FROM invoice_lines
UNION ALL SELECT 'silver', count(*), 15 FROM ({CLEAN_SALES_SQL})
UNION ALL SELECT 'dim_product', count(*), 3 FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'dim_customer', count(*), 3 FROM ({DIM_CUSTOMER_SQL})
UNION ALL SELECT 'dim_date', count(*), 11 FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'fact_sales', count(*), 7 FROM ({FACT_SALES_SQL})
UNION ALL SELECT 'sales_analysis', count(*), 21 FROM ({SALES_ANALYSIS_SQL})
"""
