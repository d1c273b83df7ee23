"""Reports over the wide sales view: KPIs, summaries, rankings and calendars.

Every report is one grouped aggregation (partial aggregation on the map side, one
shuffle on the group key), sorted only when its result is small. Distinct counts
are exact and skip nulls. Sums of money don't depend on the order of rows (see
``tillroll.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import PLACES, digit_sums, money_sum, sql_money_sum, total_of
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.operators.dimensions import DIM_DATE_SQL, SALES_ANALYSIS_SQL


def _present(*cols: str) -> Column:
    """Rows whose group keys are all present: reports never form a group of nulls."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _orders() -> Column:
    return F.countDistinct("InvoiceNo")


#: What an invoice's lines nearly always share, and the month its day lies in.
INVOICE_KEYS = ["InvoiceNo", "DateKey", "CustomerKey", "CustomerID", "Country", "Date"]
MONTH_KEYS = ["Year", "MonthNumber", "MonthName", "YearMonth"]
_REVENUE_DIGITS = [f"_revenue{i}" for i in range(len(PLACES))]


def invoice_totals(wide: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Revenue and units of each invoice, customer and day: far fewer rows than the wide view has.

    Revenue is held as digit sums, which add up exactly. The KPIs and the summaries by month, country and
    invoice come out the same over these rows as over the lines themselves, except that products are gone.
    """
    sums = [digit.alias(name) for name, digit in zip(_REVENUE_DIGITS, digit_sums("Revenue"), strict=True)]
    return wide.groupBy(*(keys or INVOICE_KEYS + MONTH_KEYS)).agg(*sums, F.sum("Quantity").alias("Quantity"))


def _revenue(sales: DataFrame, where: Column | None = None) -> Column:
    """Total revenue of lines, or of totals made from lines; of those rows only that meet ``where``."""
    def counted(name: str) -> Column:
        return F.col(name) if where is None else F.when(where, F.col(name))

    if _REVENUE_DIGITS[0] in sales.columns:
        return total_of([F.sum(counted(name)) for name in _REVENUE_DIGITS])
    return money_sum(counted("Revenue"))


def kpi_summary(wide: DataFrame) -> DataFrame:
    """Six headline figures as (KPI, Value) rows, computed in one aggregation.

    Lines without an invoice number count in total revenue but not in orders, so the
    average order value divides the revenue of numbered lines by the order count.
    """
    totals = wide.agg(
        _revenue(wide).alias("revenue"),
        _orders().alias("orders"),
        F.sum("Quantity").alias("units"),
        F.countDistinct("CustomerID").alias("customers"),
        F.countDistinct("StockCode").alias("products"),
        _revenue(wide, F.col("InvoiceNo").isNotNull()).alias("order_revenue"),
    )
    figures = [
        ("Total Revenue", F.col("revenue")),
        ("Total Orders", F.col("orders")),
        ("Total Units Sold", F.col("units")),
        ("Total Customers", F.col("customers")),
        ("Total Products", F.col("products")),
        # This label keeps its established spelling, which dashboards look it up by.
        ("Average ORder Value", F.try_divide(F.col("order_revenue"), F.col("orders"))),
    ]
    rows = F.inline(F.array(*[
        F.struct(F.lit(name).alias("KPI"), value.cast("double").alias("Value")) for name, value in figures]))
    return totals.select(rows)


def average_order_value(wide: DataFrame) -> DataFrame:
    """Mean revenue per numbered invoice; lines without an invoice number take no part."""
    numbered = wide.where(F.col("InvoiceNo").isNotNull())
    return numbered.agg(F.try_divide(money_sum("Revenue"), _orders()).alias("AverageOrderValue"))


def monthly_sales_summary(wide: DataFrame) -> DataFrame:
    """Revenue, orders, units and customers per calendar month with sales, in time order."""
    return (wide.where(_present(*MONTH_KEYS)).groupBy(*MONTH_KEYS)
            .agg(_revenue(wide).alias("Revenue"), _orders().alias("Orders"),
                 F.sum("Quantity").alias("Units"), F.countDistinct("CustomerID").alias("Customers"))
            .orderBy("Year", "MonthNumber"))


def country_sales_summary(wide: DataFrame) -> DataFrame:
    """The same measures per customer country (the customer's usual country), largest first."""
    return (wide.where(_present("Country")).groupBy("Country")
            .agg(_revenue(wide).alias("Revenue"), _orders().alias("Orders"),
                 F.sum("Quantity").alias("Units"), F.countDistinct("CustomerID").alias("Customers"))
            .orderBy(F.desc("Revenue"), F.asc("Country")))


def product_sales_summary(wide: DataFrame) -> DataFrame:
    """Revenue, units and orders per product, largest revenue first."""
    keys = ["ProductKey", "StockCode", "Description"]
    return (wide.where(_present(*keys)).groupBy(*keys)
            .agg(money_sum("Revenue").alias("Revenue"), F.sum("Quantity").alias("Units"),
                 _orders().alias("Orders"))
            .orderBy(F.desc("Revenue"), F.asc("ProductKey")))


def customer_sales_summary(wide: DataFrame) -> DataFrame:
    """Revenue, units and orders per customer; a customer without a country keeps a null one."""
    return (wide.where(_present("CustomerKey", "CustomerID"))
            .groupBy("CustomerKey", "CustomerID", "Country")
            .agg(money_sum("Revenue").alias("Revenue"), F.sum("Quantity").alias("Units"),
                 _orders().alias("Orders")))


def _first_by_day(col: str) -> Column:
    """The column's value on the invoice's earliest day, smallest customer key first; nulls skipped."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct("DateKey", "CustomerKey")))


def order_summary(wide: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """One row per invoice: revenue, units, distinct products, and its customer, country and date.

    An invoice's lines nearly always share customer and day, so they are added up for these first (or
    taken from ``totals``, the stored ``invoice_totals`` of ``wide``), and products are counted apart:
    neither needs its lines sorted.
    """
    numbered = wide.where(_present("InvoiceNo"))
    products = numbered.groupBy("InvoiceNo").agg(F.countDistinct("StockCode").alias("DistinctProducts"))
    parts = invoice_totals(numbered, INVOICE_KEYS) if totals is None else totals.where(_present("InvoiceNo"))
    orders = parts.groupBy("InvoiceNo").agg(
        _revenue(parts).alias("OrderRevenue"), F.sum("Quantity").alias("OrderUnits"),
        *[_first_by_day(c).alias(c) for c in ("CustomerID", "Country", "Date")])
    return orders.join(products, "InvoiceNo").select("InvoiceNo", "OrderRevenue", "OrderUnits", "DistinctProducts",
                                                     "CustomerID", "Country", "Date")


def top_n(df: DataFrame, order_by: list[Column], n: int, position: str = "Position") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1.

    The limit runs as a distributed top-k (each task keeps its best ``n``), and the
    numbering window only ever sees those ``n`` rows.
    """
    best = df.orderBy(*order_by).limit(n)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order_by)))


def top_products_by_revenue(products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with most revenue, ties to the smaller key."""
    ranked = top_n(products, [F.desc("Revenue"), F.asc("ProductKey")], n)
    return ranked.select("Position", "ProductKey", "StockCode", "Description", "Revenue", "Units", "Orders")


def top_countries_by_revenue(countries: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` countries with most revenue, ties in code-point order of the name."""
    ranked = top_n(countries, [F.desc("Revenue"), F.asc("Country")], n)
    return ranked.select("Position", "Country", "Revenue", "Orders", "Units", "Customers")


def daily_sales_calendar(calendar: DataFrame, wide: DataFrame) -> DataFrame:
    """Sales on every calendar day, zero on days without sales.

    The fact is aggregated to one row per day first; the calendar then joins that small
    result, never the lines themselves.
    """
    daily = (wide.where(_present("DateKey")).groupBy("DateKey")
             .agg(money_sum("Revenue").alias("Revenue"), _orders().alias("Orders"),
                  F.sum("Quantity").alias("Units"), F.count(F.lit(1)).alias("Lines")))
    return (calendar.select("DateKey", "Date", "Weekday", "IsWeekend")
            .join(daily, "DateKey", "left")
            .select("DateKey", "Date", "Weekday", "IsWeekend",
                    F.coalesce("Revenue", F.lit(0.0)).alias("Revenue"),
                    F.coalesce("Orders", F.lit(0)).cast("long").alias("Orders"),
                    F.coalesce("Units", F.lit(0)).cast("long").alias("Units"),
                    F.coalesce("Lines", F.lit(0)).cast("long").alias("Lines")))


def weekday_sales_summary(wide: DataFrame) -> DataFrame:
    """Sales per day of the week, with the number of trading days and revenue per such day."""
    return (wide.where(_present("WeekdayNumber", "Weekday")).groupBy("WeekdayNumber", "Weekday")
            .agg(money_sum("Revenue").alias("Revenue"), _orders().alias("Orders"),
                 F.sum("Quantity").alias("Units"), F.countDistinct("Date").alias("Days"))
            .withColumn("AvgDailyRevenue", F.try_divide(F.col("Revenue"), F.col("Days")))
            .orderBy("WeekdayNumber"))


def hourly_sales_profile(silver: DataFrame) -> DataFrame:
    """Sales per hour of the invoice time, which silver keeps and the fact drops."""
    return (silver.where(_present("InvoiceDate")).groupBy(F.hour("InvoiceDate").alias("Hour"))
            .agg(money_sum("Revenue").alias("Revenue"), _orders().alias("Orders"),
                 F.count(F.lit(1)).alias("Lines"))
            .orderBy("Hour"))


def revenue_rollup(wide: DataFrame) -> DataFrame:
    """Revenue and orders per month, quarter, year and overall, as one rollup."""
    levels = F.grouping_id("Year", "Quarter", "MonthNumber")
    level = (F.when(levels == 0, "month").when(levels == 1, "quarter")
             .when(levels == 3, "year").otherwise("total"))
    return (wide.where(_present("Year", "Quarter", "MonthNumber"))
            .rollup("Year", "Quarter", "MonthNumber")
            .agg(money_sum("Revenue").alias("Revenue"), _orders().alias("Orders"), level.alias("Level"))
            .select("Level", "Year", "Quarter", "MonthNumber", "Revenue", "Orders"))


def country_month_revenue(wide: DataFrame) -> DataFrame:
    """Revenue, orders and customers per (customer country, month) with sales."""
    return (wide.where(_present("Country", "YearMonth")).groupBy("Country", "YearMonth")
            .agg(money_sum("Revenue").alias("Revenue"), _orders().alias("Orders"),
                 F.countDistinct("CustomerID").alias("Customers")))


def product_monthly_revenue(wide: DataFrame) -> DataFrame:
    """Revenue and units per product and month, against the product's previous month with sales.

    Lines are aggregated to (product, month) before the window, so a best-selling product
    contributes one row per month to its window partition, not one per line.
    """
    monthly = (wide.where(_present("ProductKey", "YearMonth"))
               .groupBy("ProductKey", "YearMonth")
               .agg(F.any_value("StockCode", ignoreNulls=True).alias("StockCode"),
                    money_sum("Revenue").alias("Revenue"), F.sum("Quantity").alias("Units")))
    previous = F.lag("Revenue").over(Window.partitionBy("ProductKey").orderBy("YearMonth"))
    return (monthly.withColumn("PrevRevenue", previous)
            .withColumn("RevenueChange", F.col("Revenue") - F.col("PrevRevenue")))


def top_products_per_country(wide: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with most revenue in each customer country.

    Aggregation to (country, product) comes first; the per-country ranking then runs
    on that result, and Spark trims each partition to its top ``n`` before the shuffle.
    """
    sales = (wide.where(_present("Country", "ProductKey"))
             .groupBy("Country", "ProductKey")
             .agg(F.any_value("StockCode", ignoreNulls=True).alias("StockCode"),
                  money_sum("Revenue").alias("Revenue")))
    rank = F.row_number().over(Window.partitionBy("Country").orderBy(F.desc("Revenue"), F.asc("ProductKey")))
    return (sales.withColumn("Position", rank).where(F.col("Position") <= n)
            .select("Country", "Position", "ProductKey", "StockCode", "Revenue"))


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the calendar month before it (null when that month had no sales).

    The previous month is found with an equi-join on the month index, so no window has
    to see all months at once.
    """
    index = F.col("Year") * 12 + F.col("MonthNumber") - 1
    months = monthly.select("Year", "MonthNumber", "YearMonth", "Revenue", index.alias("_t"))
    previous = months.select((F.col("_t") + 1).alias("_t"), F.col("Revenue").alias("PrevMonthRevenue"))
    return (months.join(previous, "_t", "left")
            .select("Year", "MonthNumber", "YearMonth", "Revenue", "PrevMonthRevenue",
                    (F.try_divide(F.col("Revenue"), F.col("PrevMonthRevenue")) - F.lit(1.0)).alias("RevenueGrowth"))
            .orderBy("Year", "MonthNumber"))


def country_attribution_shift(silver: DataFrame, wide: DataFrame) -> DataFrame:
    """Revenue per country by the country on each line against the customer's usual country.

    Reports credit all of a customer's revenue to their most frequent country; this shows
    how much revenue that moves into or out of each country.
    """
    by_line = (silver.where(F.col("Country").isNotNull()).groupBy("Country")
               .agg(money_sum("Revenue").alias("LineRevenue")))
    by_customer = (wide.where(F.col("Country").isNotNull()).groupBy("Country")
                   .agg(money_sum("Revenue").alias("CustomerRevenue")))
    both = by_line.join(by_customer, "Country", "full")
    line = F.coalesce("LineRevenue", F.lit(0.0))
    customer = F.coalesce("CustomerRevenue", F.lit(0.0))
    return both.select("Country", line.alias("LineRevenue"), customer.alias("CustomerRevenue"),
                       (customer - line).alias("Shift"))


# Test queries over the same tables in DuckDB SQL.
_W = f"({SALES_ANALYSIS_SQL}) AS w"

KPI_SUMMARY_SQL = f"""
WITH t AS (
  SELECT {sql_money_sum('Revenue')} AS revenue, count(DISTINCT InvoiceNo) AS orders,
         sum(Quantity) AS units, count(DISTINCT CustomerID) AS customers,
         count(DISTINCT StockCode) AS products,
         {sql_money_sum('CASE WHEN InvoiceNo IS NOT NULL THEN Revenue END')} AS order_revenue
  FROM {_W})
SELECT 'Total Revenue' AS KPI, CAST(revenue AS DOUBLE) AS Value FROM t
UNION ALL SELECT 'Total Orders', CAST(orders AS DOUBLE) FROM t
UNION ALL SELECT 'Total Units Sold', CAST(units AS DOUBLE) FROM t
UNION ALL SELECT 'Total Customers', CAST(customers AS DOUBLE) FROM t
UNION ALL SELECT 'Total Products', CAST(products AS DOUBLE) FROM t
UNION ALL SELECT 'Average ORder Value', CASE WHEN orders > 0 THEN order_revenue / orders END FROM t
"""

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT CASE WHEN count(DISTINCT InvoiceNo) > 0
            THEN {sql_money_sum('Revenue')} / count(DISTINCT InvoiceNo) END AS AverageOrderValue
FROM {_W} WHERE InvoiceNo IS NOT NULL
"""

MONTHLY_SALES_SUMMARY_SQL = f"""
SELECT Year, MonthNumber, MonthName, YearMonth, {sql_money_sum('Revenue')} AS Revenue,
       count(DISTINCT InvoiceNo) AS Orders, CAST(sum(Quantity) AS BIGINT) AS Units,
       count(DISTINCT CustomerID) AS Customers
FROM {_W}
WHERE Year IS NOT NULL AND MonthNumber IS NOT NULL AND MonthName IS NOT NULL AND YearMonth IS NOT NULL
GROUP BY ALL ORDER BY Year, MonthNumber
"""

COUNTRY_SALES_SUMMARY_SQL = f"""
SELECT Country, {sql_money_sum('Revenue')} AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
       CAST(sum(Quantity) AS BIGINT) AS Units, count(DISTINCT CustomerID) AS Customers
FROM {_W} WHERE Country IS NOT NULL GROUP BY ALL ORDER BY Revenue DESC, Country
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
SELECT ProductKey, StockCode, Description, {sql_money_sum('Revenue')} AS Revenue,
       CAST(sum(Quantity) AS BIGINT) AS Units, count(DISTINCT InvoiceNo) AS Orders
FROM {_W} WHERE ProductKey IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL
GROUP BY ALL ORDER BY Revenue DESC, ProductKey
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
SELECT CustomerKey, CustomerID, Country, {sql_money_sum('Revenue')} AS Revenue,
       CAST(sum(Quantity) AS BIGINT) AS Units, count(DISTINCT InvoiceNo) AS Orders
FROM {_W} WHERE CustomerKey IS NOT NULL AND CustomerID IS NOT NULL GROUP BY ALL
"""

ORDER_SUMMARY_SQL = f"""
SELECT InvoiceNo, {sql_money_sum('Revenue')} AS OrderRevenue, CAST(sum(Quantity) AS BIGINT) AS OrderUnits,
       count(DISTINCT StockCode) AS DistinctProducts,
       arg_min(CustomerID, (DateKey, CustomerKey)) FILTER (WHERE CustomerID IS NOT NULL) AS CustomerID,
       arg_min(Country, (DateKey, CustomerKey)) FILTER (WHERE Country IS NOT NULL) AS Country,
       arg_min(Date, (DateKey, CustomerKey)) FILTER (WHERE Date IS NOT NULL) AS Date
FROM {_W} WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, ProductKey) AS INTEGER) AS Position,
       ProductKey, StockCode, Description, Revenue, Units, Orders
FROM ({PRODUCT_SALES_SUMMARY_SQL}) ORDER BY Revenue DESC, ProductKey LIMIT 5
"""

TOP_COUNTRIES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Country) AS INTEGER) AS Position,
       Country, Revenue, Orders, Units, Customers
FROM ({COUNTRY_SALES_SUMMARY_SQL}) ORDER BY Revenue DESC, Country LIMIT 5
"""

DAILY_SALES_CALENDAR_SQL = f"""
WITH d AS (
  SELECT DateKey, {sql_money_sum('Revenue')} AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
         CAST(sum(Quantity) AS BIGINT) AS Units, count(*) AS Lines
  FROM {_W} WHERE DateKey IS NOT NULL GROUP BY DateKey)
SELECT c.DateKey, c.Date, c.Weekday, c.IsWeekend, coalesce(d.Revenue, 0.0) AS Revenue,
       coalesce(d.Orders, 0) AS Orders, coalesce(d.Units, 0) AS Units, coalesce(d.Lines, 0) AS Lines
FROM ({DIM_DATE_SQL}) AS c LEFT JOIN d ON c.DateKey = d.DateKey
"""

WEEKDAY_SALES_SUMMARY_SQL = f"""
SELECT WeekdayNumber, Weekday, {sql_money_sum('Revenue')} AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
       CAST(sum(Quantity) AS BIGINT) AS Units, count(DISTINCT Date) AS Days,
       {sql_money_sum('Revenue')} / count(DISTINCT Date) AS AvgDailyRevenue
FROM {_W} WHERE WeekdayNumber IS NOT NULL AND Weekday IS NOT NULL GROUP BY ALL ORDER BY WeekdayNumber
"""

HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(hour(InvoiceDate) AS INTEGER) AS Hour, {sql_money_sum('Revenue')} AS Revenue,
       count(DISTINCT InvoiceNo) AS Orders, count(*) AS Lines
FROM ({CLEAN_SALES_SQL}) WHERE InvoiceDate IS NOT NULL GROUP BY ALL ORDER BY Hour
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CASE grouping(Year, Quarter, MonthNumber) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS Level,
       Year, Quarter, MonthNumber, {sql_money_sum('Revenue')} AS Revenue, count(DISTINCT InvoiceNo) AS Orders
FROM {_W} WHERE Year IS NOT NULL AND Quarter IS NOT NULL AND MonthNumber IS NOT NULL
GROUP BY ROLLUP (Year, Quarter, MonthNumber)
"""

COUNTRY_MONTH_REVENUE_SQL = f"""
SELECT Country, YearMonth, {sql_money_sum('Revenue')} AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
       count(DISTINCT CustomerID) AS Customers
FROM {_W} WHERE Country IS NOT NULL AND YearMonth IS NOT NULL GROUP BY ALL
"""

PRODUCT_MONTHLY_REVENUE_SQL = f"""
WITH m AS (
  SELECT ProductKey, YearMonth, any_value(StockCode) AS StockCode, {sql_money_sum('Revenue')} AS Revenue,
         CAST(sum(Quantity) AS BIGINT) AS Units
  FROM {_W} WHERE ProductKey IS NOT NULL AND YearMonth IS NOT NULL GROUP BY ProductKey, YearMonth)
SELECT ProductKey, YearMonth, StockCode, Revenue, Units,
       lag(Revenue) OVER (PARTITION BY ProductKey ORDER BY YearMonth) AS PrevRevenue,
       Revenue - lag(Revenue) OVER (PARTITION BY ProductKey ORDER BY YearMonth) AS RevenueChange
FROM m
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
WITH s AS (
  SELECT Country, ProductKey, any_value(StockCode) AS StockCode, {sql_money_sum('Revenue')} AS Revenue
  FROM {_W} WHERE Country IS NOT NULL AND ProductKey IS NOT NULL GROUP BY Country, ProductKey),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY Revenue DESC, ProductKey) AS INTEGER)
                AS Position FROM s)
SELECT Country, Position, ProductKey, StockCode, Revenue FROM r WHERE Position <= 3
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT *, Year * 12 + MonthNumber - 1 AS t FROM ({MONTHLY_SALES_SUMMARY_SQL}))
SELECT a.Year, a.MonthNumber, a.YearMonth, a.Revenue, b.Revenue AS PrevMonthRevenue,
       CASE WHEN b.Revenue <> 0 THEN a.Revenue / b.Revenue END - 1.0 AS RevenueGrowth
FROM m a LEFT JOIN m b ON a.t = b.t + 1
"""

COUNTRY_ATTRIBUTION_SHIFT_SQL = f"""
WITH l AS (SELECT Country, {sql_money_sum('Revenue')} AS LineRevenue FROM ({CLEAN_SALES_SQL})
           WHERE Country IS NOT NULL GROUP BY Country),
c AS (SELECT Country, {sql_money_sum('Revenue')} AS CustomerRevenue FROM {_W} WHERE Country IS NOT NULL
      GROUP BY Country)
SELECT coalesce(l.Country, c.Country) AS Country, coalesce(LineRevenue, 0.0) AS LineRevenue,
       coalesce(CustomerRevenue, 0.0) AS CustomerRevenue,
       coalesce(CustomerRevenue, 0.0) - coalesce(LineRevenue, 0.0) AS Shift
FROM l FULL JOIN c ON l.Country = c.Country
"""
