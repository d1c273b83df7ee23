"""The gold star: product, customer and date dimensions around the sales fact.

Dimension keys are dense 1..N in code-point order of the natural key and are
renumbered on every build. Dimensions are small next to the fact, so the fact
looks its keys up with a broadcast join when the dimension's counted size allows
it, and with a shuffle join (AQE splits hot keys) beyond that.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_columns, date_key
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.operators.numbering import Numbered, number_rows_counted, row_bytes
from tillroll.schemas import DIM_CUSTOMER_COLUMNS, DIM_DATE_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS

# A dimension is broadcast to the fact's tasks only when both its row count and its
# measured size stay under these bounds; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(dim: DataFrame, rows: int | None = None, size_bytes: int | None = None,
                       max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only for a dimension proven small; otherwise leave it to a shuffle join.

    ``rows`` and ``size_bytes`` are the dimension's known row count and size; what is not
    known is measured with one aggregation over the dimension.
    """
    if rows is None or size_bytes is None:
        measured = dim.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(dim)).alias("bytes")).first()
        rows, size_bytes = measured["rows"], measured["bytes"] or 0
    return F.broadcast(dim) if rows <= max_rows and size_bytes <= max_bytes else dim


def most_frequent_value(df: DataFrame, key: str, attr: str) -> DataFrame:
    """One row per key with the attribute value found on most rows; the smallest value wins ties.

    Pairs holding a null take no part. Rows are first counted per (key, attr) with a
    map-side partial aggregate, so a key holding a large share of the rows shuffles
    only one small partial per task.
    """
    counts = (df.where(F.col(key).isNotNull() & F.col(attr).isNotNull())
              .groupBy(key, attr).agg(F.count(F.lit(1)).alias("_lines")))
    best = F.min(F.struct((-F.col("_lines")).alias("_neg_lines"), F.col(attr).alias("_value")))
    return counts.groupBy(key).agg(best.alias("_best")).select(key, F.col("_best._value").alias(attr))


def assign_surrogate_keys(df: DataFrame, natural_key: str, key_name: str) -> Numbered:
    """Number the rows 1..N in code-point order of the (unique) natural key; also returns N and bytes."""
    return number_rows_counted(df, [F.col(natural_key).asc()], key_name)


def dim_product_counted(silver: DataFrame) -> Numbered:
    products = most_frequent_value(silver, "StockCode", "Description")
    keyed = assign_surrogate_keys(products, "StockCode", "ProductKey")
    return keyed._replace(frame=keyed.frame.select(*DIM_PRODUCT_COLUMNS))


def dim_customer_counted(silver: DataFrame) -> Numbered:
    customers = most_frequent_value(silver, "CustomerID", "Country")
    keyed = assign_surrogate_keys(customers, "CustomerID", "CustomerKey")
    return keyed._replace(frame=keyed.frame.select(*DIM_CUSTOMER_COLUMNS))


def dim_product(silver: DataFrame) -> DataFrame:
    """One keyed row per StockCode, with the cleaned description on most of its lines."""
    return dim_product_counted(silver).frame


def dim_customer(silver: DataFrame) -> DataFrame:
    """One keyed row per CustomerID with a non-null country, holding its most frequent country."""
    return dim_customer_counted(silver).frame


def sales_date_bounds(silver: DataFrame, column: str = "InvoiceDate") -> tuple[dt.date, dt.date]:
    """First and last sale day; empty silver is an error, not an empty calendar."""
    row = silver.agg(F.to_date(F.min(column)).alias("lo"), F.to_date(F.max(column)).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no sales to build a calendar from: the silver layer is empty")
    return row["lo"], row["hi"]


def date_spine(spark, first: dt.date, last: dt.date) -> DataFrame:
    """Every day from ``first`` to ``last``, both included, generated in parallel."""
    days = max(0, (last - first).days + 1)
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("Date"))


def dim_date(silver: DataFrame, allow_empty: bool = False) -> DataFrame:
    """The calendar from the first to the last silver sale, days without sales included.

    Empty silver raises, unless ``allow_empty`` asks for an empty calendar (the star
    builder does, so that its gate reports the empty fact instead).
    """
    try:
        first, last = sales_date_bounds(silver)
    except ValueError:
        if not allow_empty:
            raise
        first, last = dt.date(1970, 1, 2), dt.date(1970, 1, 1)
    spine = date_spine(silver.sparkSession, first, last)
    return (spine.withColumn("DateKey", date_key(F.col("Date")))
            .withColumns(calendar_columns("Date"))
            .select(*DIM_DATE_COLUMNS))


def fact_sales(silver: DataFrame, products: DataFrame, customers: DataFrame,
               product_size: Numbered | None = None, customer_size: Numbered | None = None) -> DataFrame:
    """One fact row per silver line, keys in place of product and customer attributes.

    DateKey is computed from the invoice time, not looked up. An unmatched code or
    customer leaves its key null, which the gate then reports.
    """
    lines = silver.select("InvoiceNo", "StockCode", "CustomerID", "InvoiceDate",
                          "Quantity", "UnitPrice", "Revenue")
    product_keys = products.select("StockCode", "ProductKey")
    customer_keys = customers.select("CustomerID", "CustomerKey")
    product_keys = broadcast_if_small(product_keys, *(_known(product_size)))
    customer_keys = broadcast_if_small(customer_keys, *(_known(customer_size)))
    return (lines.join(product_keys, "StockCode", "left")
            .join(customer_keys, "CustomerID", "left")
            .withColumn("DateKey", date_key(F.col("InvoiceDate")))
            .select(*FACT_COLUMNS))


def _known(size: Numbered | None) -> tuple[int | None, int | None]:
    return (size.rows, size.size_bytes) if size is not None else (None, None)


@dataclass
class Star:
    """The four gold tables."""

    fact_sales: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_product": self.dim_product, "dim_customer": self.dim_customer,
                "dim_date": self.dim_date, "fact_sales": self.fact_sales}


def build_star(silver: DataFrame) -> Star:
    """Dimensions from silver, then the fact keyed against them."""
    products = dim_product_counted(silver)
    customers = dim_customer_counted(silver)
    calendar = dim_date(silver, allow_empty=True)
    fact = fact_sales(silver, products.frame, customers.frame, products, customers)
    return Star(fact, products.frame, customers.frame, calendar)


ALL_DIMENSIONS = ("product", "customer", "date")


def sales_analysis(star: Star, dimensions: tuple[str, ...] = ALL_DIMENSIONS) -> DataFrame:
    """The wide view: every fact row with the attributes of its product, customer and day.

    All joins are many-to-one left joins on the dimension key, so no fact row is lost or
    multiplied. ``dimensions`` names the ones a caller needs; a report that reads no
    customer attribute skips that join entirely.
    """
    wide = star.fact_sales
    cols = list(FACT_COLUMNS)
    if "product" in dimensions:
        wide = wide.join(broadcast_if_small(star.dim_product), "ProductKey", "left")
        cols += ["StockCode", "Description"]
    if "customer" in dimensions:
        wide = wide.join(broadcast_if_small(star.dim_customer), "CustomerKey", "left")
        cols += ["CustomerID", "Country"]
    if "date" in dimensions:
        wide = wide.join(broadcast_if_small(star.dim_date), "DateKey", "left")
        cols += DIM_DATE_COLUMNS[1:]
    return wide.select(*cols)


def wide_from_silver(silver: DataFrame, dimensions: tuple[str, ...] = ALL_DIMENSIONS) -> DataFrame:
    """The wide view built straight from silver, without materialising the fact first.

    Looking each line up by natural key gives its surrogate key and the dimension's
    attributes in one join, where fact-then-widen needs two. Only the dimensions named
    in ``dimensions`` are built and joined; their columns keep the wide view's order
    and meaning (an unmatched line gets nulls, including for StockCode or CustomerID).

    Without the product dimension the line's own StockCode is kept: every non-null code
    in silver has a product row, so it equals the dimension's code, and reports that only
    count distinct codes need not build the dimension at all.
    """
    lines = silver.select("InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity", "UnitPrice",
                          "Revenue").withColumn("DateKey", date_key(F.col("InvoiceDate")))
    head, tail = ["InvoiceNo", "DateKey"], []
    if "product" in dimensions:
        built = dim_product_counted(silver)
        products = built.frame.select(F.col("StockCode").alias("_code"), "ProductKey",
                                      F.col("StockCode").alias("_dim_code"), "Description")
        # The code is carried twice: add its bytes once more to the measured size.
        lines = lines.join(broadcast_if_small(products, built.rows, 2 * built.size_bytes),
                           F.col("StockCode") == F.col("_code"), "left")
        head.append("ProductKey")
        tail += [F.col("_dim_code").alias("StockCode"), "Description"]
    else:
        tail.append("StockCode")
    if "customer" in dimensions:
        built = dim_customer_counted(silver)
        customers = built.frame.select(F.col("CustomerID").alias("_id"), "CustomerKey",
                                       F.col("CustomerID").alias("_dim_id"), "Country")
        lines = lines.join(broadcast_if_small(customers, built.rows, 2 * built.size_bytes),
                           F.col("CustomerID") == F.col("_id"), "left")
        head.append("CustomerKey")
        tail += [F.col("_dim_id").alias("CustomerID"), "Country"]
    if "date" in dimensions:
        # The calendar spans the first to the last sale, so every line's day has a row in it;
        # its attributes are computed on the line instead of joined.
        lines = lines.withColumn("Date", F.to_date("InvoiceDate")).withColumns(calendar_columns("Date"))
        tail += DIM_DATE_COLUMNS[1:]
    return lines.select(*head, "Quantity", "UnitPrice", "Revenue", *tail)


# Test queries over the same tables in DuckDB SQL.
DIM_PRODUCT_SQL = f"""
WITH silver AS ({CLEAN_SALES_SQL}),
pairs AS (SELECT StockCode, Description, count(*) AS n FROM silver
          WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY ALL),
best AS (SELECT StockCode, arg_min(Description, (-n, Description)) AS Description FROM pairs GROUP BY StockCode)
SELECT CAST(row_number() OVER (ORDER BY StockCode) AS BIGINT) AS ProductKey, StockCode, Description FROM best
"""

DIM_CUSTOMER_SQL = f"""
WITH silver AS ({CLEAN_SALES_SQL}),
pairs AS (SELECT CustomerID, Country, count(*) AS n FROM silver
          WHERE CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY ALL),
best AS (SELECT CustomerID, arg_min(Country, (-n, Country)) AS Country FROM pairs GROUP BY CustomerID)
SELECT CAST(row_number() OVER (ORDER BY CustomerID) AS BIGINT) AS CustomerKey, CustomerID, Country FROM best
"""

DIM_DATE_SQL = f"""
WITH silver AS ({CLEAN_SALES_SQL}),
bounds AS (SELECT CAST(min(InvoiceDate) AS DATE) AS lo, CAST(max(InvoiceDate) AS DATE) AS hi FROM silver),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM bounds)
SELECT CAST(strftime(Date, '%Y%m%d') AS INTEGER) AS DateKey, Date,
       CAST(year(Date) AS INTEGER) AS Year, CAST(quarter(Date) AS INTEGER) AS Quarter,
       CAST(month(Date) AS INTEGER) AS MonthNumber, monthname(Date) AS MonthName,
       strftime(Date, '%Y-%m') AS YearMonth, CAST(day(Date) AS INTEGER) AS Day,
       dayname(Date) AS Weekday, CAST(isodow(Date) - 1 AS INTEGER) AS WeekdayNumber,
       isodow(Date) IN (6, 7) AS IsWeekend
FROM days
"""

FACT_SALES_SQL = f"""
WITH silver AS ({CLEAN_SALES_SQL}),
dp AS ({DIM_PRODUCT_SQL}),
dc AS ({DIM_CUSTOMER_SQL})
SELECT s.InvoiceNo, CAST(strftime(s.InvoiceDate, '%Y%m%d') AS INTEGER) AS DateKey,
       dp.ProductKey, dc.CustomerKey, s.Quantity, s.UnitPrice, s.Revenue
FROM silver s
LEFT JOIN dp ON s.StockCode = dp.StockCode
LEFT JOIN dc ON s.CustomerID = dc.CustomerID
"""

SALES_ANALYSIS_SQL = f"""
WITH f AS ({FACT_SALES_SQL}),
dp AS ({DIM_PRODUCT_SQL}),
dc AS ({DIM_CUSTOMER_SQL}),
dd AS ({DIM_DATE_SQL})
SELECT f.InvoiceNo, f.DateKey, f.ProductKey, f.CustomerKey, f.Quantity, f.UnitPrice, f.Revenue,
       dp.StockCode, dp.Description, dc.CustomerID, dc.Country,
       dd.Date, dd.Year, dd.Quarter, dd.MonthNumber, dd.MonthName, dd.YearMonth, dd.Day, dd.Weekday,
       dd.WeekdayNumber, dd.IsWeekend
FROM f
LEFT JOIN dp ON f.ProductKey = dp.ProductKey
LEFT JOIN dc ON f.CustomerKey = dc.CustomerKey
LEFT JOIN dd ON f.DateKey = dd.DateKey
"""
