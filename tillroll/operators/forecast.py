"""Revenue forecast for the coming months from the monthly sales summary.

The model is a least-squares linear trend over the month index times a seasonal
index per calendar month (the mean ratio of actual revenue to trend in that month),
so a series with a December peak keeps it. The summary holds one row per month, so
the fit is a single small aggregation; the trend's two coefficients are the only
values brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month


def _month_index(year: F.Column, month: F.Column) -> F.Column:
    return year * 12 + month - 1


def monthly_revenue_forecast(monthly: DataFrame, horizon: int = 3, seasonal: bool = True) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after the last month with sales.

    Returns Year, MonthNumber, YearMonth, TrendRevenue, SeasonalIndex and
    ForecastRevenue (trend times index). Calendar months never seen keep an index of 1;
    with fewer than 12 months of history the index is 1 throughout.
    """
    series = monthly.select(_month_index(F.col("Year"), F.col("MonthNumber")).alias("t"),
                            "MonthNumber", F.col("Revenue").cast("double").alias("y"))
    fit = series.agg(
        F.covar_pop("t", "y").alias("cov"), F.var_pop("t").alias("var"),
        F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"),
        F.max("t").alias("last_t"), F.countDistinct("t").alias("months"),
    ).first()
    spark = monthly.sparkSession
    empty = "Year int, MonthNumber int, YearMonth string, TrendRevenue double, SeasonalIndex double, " \
            "ForecastRevenue double"
    if fit is None or fit["months"] == 0:
        return spark.createDataFrame([], empty)
    slope = fit["cov"] / fit["var"] if fit["var"] else 0.0
    intercept = fit["mean_y"] - slope * fit["mean_t"]

    def trend(t: F.Column) -> F.Column:
        return F.lit(intercept) + F.lit(slope) * t

    if seasonal and fit["months"] >= 12:
        index = (series.where(trend(F.col("t")) > 0)
                 .groupBy("MonthNumber").agg(F.avg(F.col("y") / trend(F.col("t"))).alias("SeasonalIndex")))
    else:
        index = spark.createDataFrame([], "MonthNumber int, SeasonalIndex double")
    ahead = spark.range(1, horizon + 1).select((F.lit(fit["last_t"]) + F.col("id")).cast("int").alias("t"))
    future = ahead.select("t", (F.floor(F.col("t") / 12)).cast("int").alias("Year"),
                          (F.col("t") % 12 + 1).cast("int").alias("MonthNumber"))
    # At most twelve index rows: one per calendar month.
    with_index = future.join(F.broadcast(index), "MonthNumber", "left")
    seasonal_index = F.coalesce(F.col("SeasonalIndex"), F.lit(1.0))
    return with_index.select(
        "Year", "MonthNumber", year_month(F.make_date("Year", "MonthNumber", F.lit(1))).alias("YearMonth"),
        trend(F.col("t")).alias("TrendRevenue"), seasonal_index.alias("SeasonalIndex"),
        (trend(F.col("t")) * seasonal_index).alias("ForecastRevenue"),
    ).orderBy("Year", "MonthNumber")
