"""Customer analytics: RFM, cohorts, new against returning buyers, buying rhythm, segments.

Lines are first reduced to one row per (customer, day) or (customer, month). Any
window then runs over a single customer's days or months, which stays small even
for a customer that holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum, sql_money_sum
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.operators.dimensions import SALES_ANALYSIS_SQL


def _latest_date(wide: DataFrame):
    """The latest sale day in the view: one scalar."""
    return wide.agg(F.max("Date")).first()[0]


def customer_rfm(wide: DataFrame) -> DataFrame:
    """Recency (days before the last sale day), frequency (orders) and monetary value per customer."""
    reference_day = _latest_date(wide)
    per_customer = (wide.where(F.col("CustomerKey").isNotNull()).groupBy("CustomerKey")
                    .agg(F.any_value("CustomerID", ignoreNulls=True).alias("CustomerID"),
                         F.max("Date").alias("LastPurchase"),
                         F.countDistinct("InvoiceNo").alias("Frequency"),
                         money_sum("Revenue").alias("Monetary")))
    recency = F.datediff(F.lit(reference_day), F.col("LastPurchase")).cast("int")
    return per_customer.select("CustomerKey", "CustomerID", "LastPurchase", recency.alias("RecencyDays"),
                               "Frequency", "Monetary")


def dim_customer_history(silver: DataFrame) -> DataFrame:
    """Which country each customer had from when to when: one row per unbroken run of days with the same one.

    A day's country is the one on most of the customer's lines that day, the smallest on a tie. Lines
    without a country take no part. Lines are counted before the window, which then holds one row per
    customer and purchase day.
    """
    days = (silver.where(F.col("Country").isNotNull())
            .groupBy("CustomerID", F.to_date("InvoiceDate").alias("ValidFrom"), "Country")
            .agg(F.count(F.lit(1)).alias("_lines"))
            .groupBy("CustomerID", "ValidFrom")
            .agg(F.min(F.struct((-F.col("_lines")).alias("lines"), "Country"))["Country"].alias("Country")))
    in_time = Window.partitionBy("CustomerID").orderBy("ValidFrom")
    changes = days.withColumn("_before", F.lag("Country").over(in_time)).where(~F.col("Country").eqNullSafe(F.col("_before")))
    return changes.select("CustomerID", "ValidFrom", F.date_sub(F.lead("ValidFrom").over(in_time), 1).alias("ValidTo"), "Country")


def _customer_months(wide: DataFrame, customer: str) -> DataFrame:
    """One row per (customer, month with a purchase), with the month's revenue as a decimal."""
    return (wide.where(F.col(customer).isNotNull() & F.col("Date").isNotNull())
            .groupBy(customer, F.trunc("Date", "month").alias("Month"))
            .agg(money_sum("Revenue").alias("_revenue")))


def customer_monthly_cohorts(wide: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying 0, 1, 2, ... months later."""
    months = _customer_months(wide, "CustomerKey")
    first = F.min("Month").over(Window.partitionBy("CustomerKey"))
    activity = months.withColumn("Cohort", first).withColumn(
        "MonthsSince", F.months_between("Month", "Cohort").cast("int"))
    counts = activity.groupBy("Cohort", "MonthsSince").agg(F.count(F.lit(1)).alias("Customers"))
    sizes = activity.where(F.col("MonthsSince") == 0).groupBy("Cohort").agg(F.count(F.lit(1)).alias("CohortSize"))
    return (counts.join(sizes, "Cohort")
            .select(F.date_format("Cohort", "yyyy-MM").alias("CohortMonth"), "MonthsSince", "Customers",
                    "CohortSize", (F.col("Customers") / F.col("CohortSize")).alias("Retention")))


def new_vs_returning_customers(wide: DataFrame) -> DataFrame:
    """Per month: first-time buyers against earlier buyers, counted and with their revenue."""
    months = _customer_months(wide, "CustomerID")
    is_new = F.col("Month") == F.min("Month").over(Window.partitionBy("CustomerID"))
    flagged = months.withColumn("_new", is_new)
    zero = F.lit(0.0)
    return (flagged.groupBy("Month")
            .agg(F.count_if(F.col("_new")).alias("NewCustomers"),
                 F.count_if(~F.col("_new")).alias("ReturningCustomers"),
                 F.coalesce(F.sum(F.when(F.col("_new"), F.col("_revenue"))), zero).alias("NewRevenue"),
                 F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_revenue"))), zero)
                 .alias("ReturningRevenue"))
            .select(F.date_format("Month", "yyyy-MM").alias("YearMonth"), "NewCustomers", "ReturningCustomers",
                    "NewRevenue", "ReturningRevenue"))


def customer_purchase_gaps(wide: DataFrame) -> DataFrame:
    """Days between each customer's consecutive purchase days."""
    days = wide.where(F.col("CustomerKey").isNotNull() & F.col("Date").isNotNull()) \
        .select("CustomerKey", "Date").distinct()
    previous = F.lag("Date").over(Window.partitionBy("CustomerKey").orderBy("Date"))
    return (days.withColumn("PrevDate", previous).where(F.col("PrevDate").isNotNull())
            .select("CustomerKey", "Date", "PrevDate", F.datediff("Date", "PrevDate").cast("int").alias("GapDays")))


# Segment rules over recency, frequency and monetary scores (1 low to 3 high).
SEGMENT_RULES = [
    ("Champions", "RScore = 3 AND FScore = 3 AND MScore >= 2"),
    ("Loyal", "RScore >= 2 AND FScore >= 2"),
    ("Big Spenders", "MScore = 3"),
    ("New", "RScore = 3 AND FScore = 1"),
    ("At Risk", "RScore = 1 AND FScore >= 2"),
    ("Hibernating", "RScore = 1"),
]
DEFAULT_SEGMENT = "Needs Attention"


def customer_segments(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Group customers into segments by recency, frequency and spend.

    Each measure is scored 1 to 3 against its tertiles across customers, taken with
    ``percentile_approx`` in one distributed pass; the scores then pick a segment
    by the first matching rule in ``SEGMENT_RULES``.
    """
    rfm = customer_rfm(wide)
    cuts = rfm.agg(
        F.percentile_approx("RecencyDays", [1 / 3, 2 / 3], accuracy).alias("r"),
        F.percentile_approx("Frequency", [1 / 3, 2 / 3], accuracy).alias("f"),
        F.percentile_approx("Monetary", [1 / 3, 2 / 3], accuracy).alias("m"),
    ).first()

    def score(col: str, bounds, higher_is_better: bool = True):
        lo, hi = bounds if bounds else (None, None)
        if lo is None:
            return F.lit(2)
        c = F.col(col)
        s = F.when(c <= F.lit(lo), 1).when(c <= F.lit(hi), 2).otherwise(3)
        return s if higher_is_better else F.lit(4) - s

    scored = rfm.withColumns({
        "RScore": score("RecencyDays", cuts["r"], higher_is_better=False).cast("int"),
        "FScore": score("Frequency", cuts["f"]).cast("int"),
        "MScore": score("Monetary", cuts["m"]).cast("int"),
    })
    segment = F.lit(DEFAULT_SEGMENT)
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.withColumn("Segment", segment)


# Test queries over the same tables in DuckDB SQL.
_W = f"({SALES_ANALYSIS_SQL})"

CUSTOMER_RFM_SQL = f"""
WITH w AS {_W}, ref AS (SELECT max(Date) AS d FROM w)
SELECT CustomerKey, any_value(CustomerID) AS CustomerID, max(Date) AS LastPurchase,
       CAST(date_diff('day', max(Date), (SELECT d FROM ref)) AS INTEGER) AS RecencyDays,
       count(DISTINCT InvoiceNo) AS Frequency, {sql_money_sum('Revenue')} AS Monetary
FROM w WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey
"""

CUSTOMER_MONTHLY_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT CustomerKey, date_trunc('month', Date) AS Month FROM {_W}
           WHERE CustomerKey IS NOT NULL AND Date IS NOT NULL),
a AS (SELECT *, min(Month) OVER (PARTITION BY CustomerKey) AS Cohort FROM m),
b AS (SELECT Cohort, CAST(date_diff('month', Cohort, Month) AS INTEGER) AS MonthsSince FROM a),
c AS (SELECT Cohort, MonthsSince, count(*) AS Customers FROM b GROUP BY ALL),
s AS (SELECT Cohort, count(*) AS CohortSize FROM b WHERE MonthsSince = 0 GROUP BY Cohort)
SELECT strftime(c.Cohort, '%Y-%m') AS CohortMonth, MonthsSince, Customers, CohortSize,
       Customers / CohortSize AS Retention
FROM c JOIN s ON c.Cohort = s.Cohort
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH m AS (SELECT CustomerID, date_trunc('month', Date) AS Month, sum(Revenue) AS r
           FROM {_W} WHERE CustomerID IS NOT NULL AND Date IS NOT NULL GROUP BY ALL),
a AS (SELECT *, Month = min(Month) OVER (PARTITION BY CustomerID) AS is_new FROM m)
SELECT strftime(Month, '%Y-%m') AS YearMonth,
       count(*) FILTER (WHERE is_new) AS NewCustomers, count(*) FILTER (WHERE NOT is_new) AS ReturningCustomers,
       CAST(coalesce(sum(r) FILTER (WHERE is_new), 0) AS DOUBLE) AS NewRevenue,
       CAST(coalesce(sum(r) FILTER (WHERE NOT is_new), 0) AS DOUBLE) AS ReturningRevenue
FROM a GROUP BY Month
"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT CustomerKey, Date FROM {_W} WHERE CustomerKey IS NOT NULL AND Date IS NOT NULL),
g AS (SELECT CustomerKey, Date, lag(Date) OVER (PARTITION BY CustomerKey ORDER BY Date) AS PrevDate FROM d)
SELECT CustomerKey, Date, PrevDate, CAST(date_diff('day', PrevDate, Date) AS INTEGER) AS GapDays
FROM g WHERE PrevDate IS NOT NULL
"""

DIM_CUSTOMER_HISTORY_SQL = f"""
WITH n AS (SELECT CustomerID, CAST(InvoiceDate AS DATE) AS d, Country, count(*) AS n FROM ({CLEAN_SALES_SQL})
           WHERE Country IS NOT NULL GROUP BY ALL),
days AS (SELECT CustomerID, d, arg_min(Country, (-n, Country)) AS Country FROM n GROUP BY ALL),
b AS (SELECT *, lag(Country) OVER (PARTITION BY CustomerID ORDER BY d) AS before FROM days)
SELECT CustomerID, d AS ValidFrom, CAST(lead(d) OVER (PARTITION BY CustomerID ORDER BY d) - 1 AS DATE) AS ValidTo, Country
FROM b WHERE Country IS DISTINCT FROM before
"""
