"""Returned goods: the invoice that sold them, and the price their product sold for at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import ntz_literal
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.operators.products import PRODUCT_PRICE_HISTORY_SQL, product_price_history

_EPOCH = dt.datetime(1970, 1, 1)
_PRODUCT = ["CustomerID", "StockCode"]

# Keys for "at least so many units", as places and the binary digits from there up. _places is the number of
# binary places of the largest sale that is asked for.
_EQUAL = "array(named_struct('place', -1, 'upper', Units))"
_ONES = ("transform(filter(sequence(0, length(bin(Units)) - 1), p -> (shiftright(Units, p) & 1L) = 1), "
         "p -> named_struct('place', p, 'upper', shiftright(Units, p)))")
_ZEROS = ("transform(filter(sequence(0, _places), p -> (shiftright(Units, p) & 1L) = 0), "
          "p -> named_struct('place', p, 'upper', shiftright(Units, p) | 1L))")


def returned_lines(raw: DataFrame) -> DataFrame:
    """Lines that take goods back: a negative quantity on a 'C' invoice."""
    return raw.where((F.col("Quantity") < 0) & F.col("InvoiceNo").startswith("C"))


def _groups(lines: DataFrame) -> DataFrame:
    """Units and first time of each product of a customer on an invoice."""
    return (lines.groupBy("InvoiceNo", *_PRODUCT)
            .agg(F.sum(F.abs("Quantity")).alias("Units"), F.min("InvoiceDate").alias("At")))


def invoice_cancellation_pairs(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Each cancelled product with the latest earlier invoice that sold the customer enough of it.

    "At least so many units" is no equality, so it is cut into a few that are. A number above another
    agrees with it down to some binary place, where it has 1 and the other 0. A sale therefore goes under one
    key for each 1 among its binary places, and a cancellation asks under one key for each 0, besides the
    equal number. Under each key the latest sale so far is carried along in time order. A customer with very
    many invoices costs a row for each binary place of an invoice, never a row for each pair of invoices.
    """
    cancelled = (_groups(returned_lines(raw).where(F.col("CustomerID").isNotNull()))
                 .withColumnRenamed("InvoiceNo", "CancelInvoiceNo"))
    sold = _groups(silver.where(~F.col("InvoiceNo").startswith("C")))
    # Only products that the customer also sent back matter.
    sold = sold.join(cancelled.select(*_PRODUCT).distinct(), _PRODUCT, "left_semi")
    largest = sold.groupBy(*_PRODUCT).agg(F.max(F.length(F.bin("Units"))).alias("_places"))

    offers = sold.select(*_PRODUCT, "At", F.explode(F.expr(f"concat({_EQUAL}, {_ONES})")).alias("_key"),
                         F.struct("At", "InvoiceNo", "Units").alias("_sale"), F.col("InvoiceNo").alias("_tie"),
                         F.lit(None).cast("string").alias("CancelInvoiceNo"))
    wishes = cancelled.join(largest, _PRODUCT).select(
        *_PRODUCT, "At", F.explode(F.expr(f"concat({_EQUAL}, {_ZEROS})")).alias("_key"),
        F.lit(None).cast(offers.schema["_sale"].dataType).alias("_sale"), F.lit(None).cast("string").alias("_tie"), "CancelInvoiceNo")
    # At one time sales come before cancellations (null last), the smallest invoice number last among them.
    so_far = (Window.partitionBy(*_PRODUCT, "_key").orderBy(F.asc("At"), F.desc_nulls_last("_tie"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (offers.unionByName(wishes).withColumn("_sale", F.last("_sale", ignorenulls=True).over(so_far))
             .where(F.col("CancelInvoiceNo").isNotNull() & F.col("_sale").isNotNull()))
    age = -F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), F.col("_sale.At"))
    best = (found.groupBy("CancelInvoiceNo", *_PRODUCT)
            .agg(F.min(F.struct(age.alias("age"), F.col("_sale.InvoiceNo").alias("InvoiceNo"), F.col("_sale.Units").alias("Units"),
                                F.to_date("_sale.At").alias("Date"))).alias("_best")))
    return (cancelled.join(best, ["CancelInvoiceNo", *_PRODUCT], "left")
            .select("CancelInvoiceNo", *_PRODUCT, F.col("Units").alias("CancelledUnits"),
                    F.col("_best.InvoiceNo").alias("OriginalInvoiceNo"), F.col("_best.Units").alias("OriginalUnits"),
                    F.date_diff(F.to_date("At"), F.col("_best.Date")).alias("DaysBetween")))


def returns_at_price_in_force(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Every returned line with the price its product last sold for, up to the day of the return.

    The price is looked up once for each product and day with returns, from a product's days in order,
    and then joined to the lines by product and day, so a product with very many returns is spread by day.
    """
    lines = returned_lines(raw).withColumn("_day", F.to_date("InvoiceDate"))
    days = lines.where(F.col("StockCode").isNotNull()).select("StockCode", F.col("_day").alias("Date")).distinct()
    prices = product_price_history(silver).select("StockCode", "Date", "Price", F.lit(False).alias("_asked"))
    timeline = prices.unionByName(days.select("StockCode", "Date", F.lit(None).cast("double").alias("Price"), F.lit(True).alias("_asked")))
    in_force = F.last("Price", ignorenulls=True).over(Window.partitionBy("StockCode").orderBy("Date", "_asked")
                                                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = (timeline.withColumn("PriceInForce", in_force).where("_asked")
             .select("StockCode", F.col("Date").alias("_day"), "PriceInForce"))
    units = -F.col("Quantity")
    return lines.join(asked, ["StockCode", "_day"], "left").select(
        "InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", units.alias("ReturnedUnits"),
        F.when(~F.isnan("UnitPrice"), F.col("UnitPrice")).alias("RefundPrice"), "PriceInForce",
        (units * F.col("PriceInForce")).alias("ValueInForce"))


# Test queries over the same tables in DuckDB SQL.
INVOICE_CANCELLATION_PAIRS_SQL = f"""
WITH c AS (SELECT InvoiceNo, CustomerID, StockCode, -sum(Quantity) AS u, min(InvoiceDate) AS t FROM invoice_lines
           WHERE Quantity < 0 AND InvoiceNo LIKE 'C%' AND CustomerID IS NOT NULL GROUP BY ALL),
s AS (SELECT InvoiceNo, CustomerID, StockCode, sum(Quantity) AS u, min(InvoiceDate) AS t FROM ({CLEAN_SALES_SQL})
      WHERE InvoiceNo NOT LIKE 'C%' GROUP BY ALL),
p AS (SELECT c.InvoiceNo, c.CustomerID, c.StockCode, c.u, c.t, s.InvoiceNo AS o, s.u AS ou, s.t AS ot,
             row_number() OVER (PARTITION BY c.InvoiceNo, c.CustomerID, c.StockCode ORDER BY s.t DESC NULLS LAST, s.InvoiceNo) AS k
      FROM c LEFT JOIN s ON s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode AND s.t <= c.t AND s.u >= c.u)
SELECT InvoiceNo AS CancelInvoiceNo, CustomerID, StockCode, CAST(u AS BIGINT) AS CancelledUnits, o AS OriginalInvoiceNo,
       CAST(ou AS BIGINT) AS OriginalUnits, CAST(CAST(t AS DATE) - CAST(ot AS DATE) AS INTEGER) AS DaysBetween
FROM p WHERE k = 1
"""

RETURNS_AT_PRICE_IN_FORCE_SQL = f"""
WITH h AS ({PRODUCT_PRICE_HISTORY_SQL}),
r AS (SELECT *, CAST(InvoiceDate AS DATE) AS d FROM invoice_lines WHERE Quantity < 0 AND InvoiceNo LIKE 'C%')
SELECT r.InvoiceNo, r.StockCode, r.CustomerID, r.InvoiceDate, -r.Quantity AS ReturnedUnits,
       CASE WHEN CAST(r.UnitPrice AS VARCHAR) <> 'nan' THEN r.UnitPrice END AS RefundPrice,
       h.Price AS PriceInForce, -r.Quantity * h.Price AS ValueInForce
FROM r ASOF LEFT JOIN h ON r.StockCode = h.StockCode AND r.d >= h.Date
"""
