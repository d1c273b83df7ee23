"""Bronze to silver: the cleaning rules, the lines they drop, and raw-data profiles.

Cleaning is a chain of narrow filters and projections: no shuffle, and the
comparisons reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import weekday_name
from tillroll.functions.text import normalize_name, sql_whitespace_literal
from tillroll.schemas import RAW_COLUMNS
from tillroll.session import checkpoint


def _price_is_number(price: Column) -> Column:
    """NaN counts as missing; Spark and SQL would otherwise treat NaN as above every number."""
    return price.isNotNull() & ~F.isnan(price)


def quantity_positive() -> Column:
    return F.col("Quantity") > 0


def price_positive() -> Column:
    price = F.col("UnitPrice")
    return (price > 0) & _price_is_number(price)


def description_present() -> Column:
    return F.col("Description").isNotNull()


def customer_present() -> Column:
    return F.col("CustomerID").isNotNull()


def valid_sale() -> Column:
    """True for a line silver keeps; a null in any tested column fails the line."""
    return F.coalesce(quantity_positive() & price_positive() & description_present()
                      & customer_present(), F.lit(False))


def keep_valid_sales(raw: DataFrame) -> DataFrame:
    """Keep sale lines: positive quantity and price, a description and a customer."""
    return raw.where(quantity_positive()).where(price_positive()) \
        .where(description_present()).where(customer_present())


def add_sale_columns(df: DataFrame) -> DataFrame:
    """Normalise the product name and add revenue and the calendar parts of the invoice time."""
    ts = F.col("InvoiceDate")
    return df.withColumns({
        "Description": normalize_name(F.col("Description")),
        "Revenue": F.col("Quantity") * F.col("UnitPrice"),
        "Year": F.year(ts),
        "Month": F.month(ts),
        "Day": F.dayofmonth(ts),
        "Weekday": weekday_name(ts),
    })


def clean_sales(raw: DataFrame) -> DataFrame:
    """Silver lines: valid sales only, repeats kept, with Revenue and calendar parts added.

    Returns are dropped rather than netted and invoice prefixes are not inspected, so
    revenue is gross; repeated lines are kept as delivered.
    """
    return raw.transform(keep_valid_sales).transform(add_sale_columns)


def split_unkeyed(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean lines that every dimension can key, and those that one can't.

    A line needs a stock code and a date, and its customer needs a country on at least one
    line that has both. Customers without one are few, so they are found once and looked up
    by the lines, which then needn't be shuffled.
    """
    from tillroll.operators.dimensions import broadcast_if_small

    complete = F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull()
    homeless = (sales.where(complete).groupBy("CustomerID").agg(F.count("Country").alias("_placed"))
                .where(F.col("_placed") == 0).select("CustomerID", F.lit(True).alias("_homeless")))
    marked = sales.join(broadcast_if_small(checkpoint(homeless)), "CustomerID", "left")
    keyed = complete & F.col("_homeless").isNull()
    return marked.where(keyed).select(*sales.columns), marked.where(~keyed).select(*sales.columns)


REJECT_REASONS = ["quantity_not_positive", "price_not_positive", "missing_description", "missing_customer"]


def rejected_lines(raw: DataFrame) -> DataFrame:
    """The raw lines cleaning drops, each with every rule it fails, in rule order."""
    failed = [
        ~F.coalesce(quantity_positive(), F.lit(False)),
        ~F.coalesce(price_positive(), F.lit(False)),
        ~description_present(),
        ~customer_present(),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in zip(failed, REJECT_REASONS)]))
    cols = [c for c in RAW_COLUMNS if c in raw.columns]
    return raw.where(~valid_sale()).select(*cols, reasons.alias("Reasons"))


def bronze_counts(raw: DataFrame) -> dict[str, int]:
    """Everything the raw-data reports count, from one pass: rows, profile counts, rows kept."""
    row = raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("Quantity") < 0).alias("returns"),
        F.count_if(F.col("UnitPrice") < 0).alias("negative_prices"),
        F.count_if(F.col("Description").isNull()).alias("missing_descriptions"),
        F.count_if(F.col("CustomerID").isNull()).alias("missing_customers"),
        F.count_if(valid_sale()).alias("kept"),
    ).first()
    return row.asDict()


PROFILE_CHECKS = [("Returns", "returns"), ("Negative prices", "negative_prices"),
                  ("Missing descriptions", "missing_descriptions"), ("Missing customer IDs", "missing_customers")]


def reports_from_counts(spark, counts: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """The quality profile and row-loss report as small tables built from ``bronze_counts``."""
    total = counts["total"]
    profile = spark.createDataFrame(
        [(label, counts[key], counts[key] / total if total else None) for label, key in PROFILE_CHECKS],
        "Check string, Count bigint, Share double")
    loss = spark.createDataFrame([(total, counts["kept"], total - counts["kept"])],
                                 "RawRows bigint, SilverRows bigint, RowsRemoved bigint")
    return profile, loss


def quality_profile(raw: DataFrame) -> DataFrame:
    """Counts and shares of returns, negative prices, missing descriptions and customers.

    All four counts and the row total come from one pass. Zero quantities, zero and NaN
    prices meet none of the tests, and a row can meet several.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("Quantity") < 0).alias("returns"),
        F.count_if(F.col("UnitPrice") < 0).alias("negative_prices"),
        F.count_if(F.col("Description").isNull()).alias("missing_descriptions"),
        F.count_if(F.col("CustomerID").isNull()).alias("missing_customers"),
    )
    rows = F.inline(F.array(
        F.struct(F.lit("Returns").alias("Check"), F.col("returns").alias("Count")),
        F.struct(F.lit("Negative prices").alias("Check"), F.col("negative_prices").alias("Count")),
        F.struct(F.lit("Missing descriptions").alias("Check"), F.col("missing_descriptions").alias("Count")),
        F.struct(F.lit("Missing customer IDs").alias("Check"), F.col("missing_customers").alias("Count")),
    ))
    return counts.select("total", rows).select(
        "Check", "Count", F.try_divide(F.col("Count").cast("double"), F.col("total")).alias("Share"))


def null_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count per column in one pass; a NaN price counts as missing."""
    cols = columns or list(raw.columns)
    nulls = []
    for c in cols:
        missing = F.col(c).isNull()
        if dict(raw.dtypes)[c] in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        nulls.append(F.count_if(missing).alias(c))
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *nulls)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("ColumnName"), F.col(f"`{c}`").alias("Nulls")) for c in cols]))
    return counts.select(rows, F.col("_rows").alias("Rows"))


def row_loss_report(raw: DataFrame) -> DataFrame:
    """Raw rows, rows cleaning keeps and rows removed, counted in a single scan."""
    return raw.agg(
        F.count(F.lit(1)).alias("RawRows"),
        F.count_if(valid_sale()).alias("SilverRows"),
    ).withColumn("RowsRemoved", F.col("RawRows") - F.col("SilverRows"))


# Test queries over the same tables in DuckDB SQL.
_WS = sql_whitespace_literal()
# DuckDB prunes isnan() tests on Parquet by statistics that leave NaN out, so the test
# queries spot NaN through its text form instead.
_NAN_PRICE = "CAST(UnitPrice AS VARCHAR) = 'nan'"

CLEAN_SALES_SQL = f"""
SELECT InvoiceNo, StockCode, trim(upper(Description), {_WS}) AS Description, Quantity, InvoiceDate,
       UnitPrice, CustomerID, Country, SourceFile, LoadedAt,
       Quantity * UnitPrice AS Revenue,
       CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(day(InvoiceDate) AS INTEGER) AS Day, dayname(InvoiceDate) AS Weekday
FROM invoice_lines
WHERE Quantity > 0 AND UnitPrice > 0 AND NOT {_NAN_PRICE}
  AND Description IS NOT NULL AND CustomerID IS NOT NULL
"""

REJECTED_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       SourceFile, LoadedAt,
       list_filter([CASE WHEN coalesce(Quantity > 0, false) THEN NULL ELSE 'quantity_not_positive' END,
                    CASE WHEN coalesce(UnitPrice > 0 AND NOT {_NAN_PRICE}, false) THEN NULL
                         ELSE 'price_not_positive' END,
                    CASE WHEN Description IS NULL THEN 'missing_description' END,
                    CASE WHEN CustomerID IS NULL THEN 'missing_customer' END], lambda x: x IS NOT NULL) AS Reasons
FROM invoice_lines
WHERE NOT coalesce(Quantity > 0 AND UnitPrice > 0 AND NOT {_NAN_PRICE}
                   AND Description IS NOT NULL AND CustomerID IS NOT NULL, false)
"""

QUALITY_PROFILE_SQL = f"""
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE Quantity < 0) AS r,
         count(*) FILTER (WHERE UnitPrice < 0) AS n,
         count(*) FILTER (WHERE Description IS NULL) AS d,
         count(*) FILTER (WHERE CustomerID IS NULL) AS u
  FROM invoice_lines)
SELECT 'Returns' AS "Check", r AS "Count", CASE WHEN total > 0 THEN r / total END AS Share FROM c
UNION ALL SELECT 'Negative prices', n, CASE WHEN total > 0 THEN n / total END FROM c
UNION ALL SELECT 'Missing descriptions', d, CASE WHEN total > 0 THEN d / total END FROM c
UNION ALL SELECT 'Missing customer IDs', u, CASE WHEN total > 0 THEN u / total END FROM c
"""

NULL_PROFILE_SQL = f"""
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE InvoiceNo IS NULL) AS InvoiceNo,
    count(*) FILTER (WHERE StockCode IS NULL) AS StockCode,
    count(*) FILTER (WHERE Description IS NULL) AS Description,
    count(*) FILTER (WHERE Quantity IS NULL) AS Quantity,
    count(*) FILTER (WHERE InvoiceDate IS NULL) AS InvoiceDate,
    count(*) FILTER (WHERE UnitPrice IS NULL OR {_NAN_PRICE}) AS UnitPrice,
    count(*) FILTER (WHERE CustomerID IS NULL) AS CustomerID,
    count(*) FILTER (WHERE Country IS NULL) AS Country,
    count(*) FILTER (WHERE SourceFile IS NULL) AS SourceFile,
    count(*) FILTER (WHERE LoadedAt IS NULL) AS LoadedAt
  FROM invoice_lines)
SELECT ColumnName, Nulls, n AS "Rows" FROM c
UNPIVOT (Nulls FOR ColumnName IN (InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
                                  CustomerID, Country, SourceFile, LoadedAt))
"""

ROW_LOSS_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS RawRows,
       (SELECT count(*) FROM ({CLEAN_SALES_SQL})) AS SilverRows,
       (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM ({CLEAN_SALES_SQL})) AS RowsRemoved
"""
