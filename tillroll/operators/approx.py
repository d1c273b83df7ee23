"""Approximate aggregates for dashboards over very large feeds.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
sketches: each task summarises its rows and only the small sketches shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators.dimensions import date_spine
from tillroll.session import checkpoint

QUANTILES = [("P25", 0.25), ("P50", 0.5), ("P75", 0.75), ("P99", 0.99)]


def approx_monthly_customers(wide: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and orders per month (HyperLogLog++), with exact revenue."""
    return (wide.where(F.col("YearMonth").isNotNull()).groupBy("YearMonth")
            .agg(F.approx_count_distinct("CustomerID", relative_sd).alias("Customers"),
                 F.approx_count_distinct("InvoiceNo", relative_sd).alias("Orders"),
                 money_sum("Revenue").alias("Revenue")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and 99th percentile of invoice value per country.

    ``percentile_approx`` returns values from the data whose rank is within
    1/``accuracy`` of the asked rank.
    """
    q = F.percentile_approx("OrderRevenue", [p for _, p in QUANTILES], accuracy)
    per_country = (orders.where(F.col("Country").isNotNull()).groupBy("Country")
                   .agg(F.count(F.lit(1)).alias("Orders"), q.alias("_q")))
    return per_country.select("Country", "Orders", *[F.col("_q")[i].alias(n) for i, (n, _) in enumerate(QUANTILES)])


def approx_top_products(silver: DataFrame, phi: float = 0.01) -> DataFrame:
    """Stock codes holding at least ``phi`` of all silver lines, with their line counts.

    The lines are read once: a map-side partial count per code shuffles one row per code
    and task, and the per-code totals (one row per product) are materialised so the
    threshold can be taken from their sum without reading the lines again. The counts
    are exact, so they are well within the allowed error.
    """
    per_code = checkpoint(silver.where(F.col("StockCode").isNotNull())
                          .groupBy("StockCode").agg(F.count(F.lit(1)).alias("Lines")))
    total = per_code.agg(F.sum("Lines")).first()[0] or 0
    return per_code.where(F.col("Lines") >= F.lit(phi * total))


#: A day's summary has 2**12 registers: about 1.6 % standard error, 4 KB at most.
SUMMARY_BITS = 12
ACTIVE_DAYS = (7, 30, 90, 365)


def daily_customers(silver: DataFrame) -> DataFrame:
    """A summary of each sale day's customers. Summaries of any days can be merged into one for all of them."""
    return silver.groupBy(F.to_date("InvoiceDate").alias("Date")).agg(
        F.hll_sketch_agg("CustomerID", F.lit(SUMMARY_BITS)).alias("Customers"))


def customers_between(daily: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many customers bought from ``first`` to ``last``, both included, from the daily summaries alone."""
    merged = daily.where(F.col("Date").between(first, last)).agg(F.hll_sketch_estimate(F.hll_union_agg("Customers")))
    return merged.first()[0] or 0


def rolling_active_customers(daily: DataFrame, periods: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """For every day from the first to the last sale, about how many customers bought in the days up to it.

    The window holds one summary for each calendar day, however many lines and customers there are.
    """
    first, last = daily.agg(F.min("Date"), F.max("Date")).first()
    if first is None:
        return daily.select("Date", F.lit(0).alias("Days"), F.lit(0).cast("long").alias("Customers"))
    calendar = date_spine(daily.sparkSession, first, last).join(daily, "Date", "left")

    def active(days: int) -> Column:
        merged = F.hll_union_agg("Customers").over(Window.orderBy("Date").rowsBetween(1 - days, 0))
        return F.struct(F.lit(days).alias("Days"), F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias("Customers"))

    counted = calendar.select("Date", *[active(d).alias(f"d{d}") for d in periods])
    return counted.select("Date", F.inline(F.array(*[f"d{d}" for d in periods])))
