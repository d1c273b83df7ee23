"""Reports without an exact SQL answer, checked against their stated bounds or a brute-force version."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx, customers, forecast
from tillroll.plans import reports

from conftest import sample


@pytest.fixture(scope="module")
def root():
    return sample("sf0.01")


def test_approx_monthly_customers_within_error(spark, root):
    approx_rows = {r["YearMonth"]: r for r in reports.approx_monthly_customers(spark, root).collect()}
    exact = {r["YearMonth"]: r for r in reports.monthly_sales_summary(spark, root).collect()}
    assert approx_rows.keys() == exact.keys()
    errors = []
    for month, e in exact.items():
        a = approx_rows[month]
        assert a["Revenue"] == e["Revenue"]
        for col in ("Customers", "Orders"):
            errors.append(abs(a[col] - e[col]) / e[col])
    assert max(errors) <= 0.10
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_order_value_quantiles_rank_within_one_percent(spark, root):
    orders = reports.order_summary(spark, root).where(F.col("Country").isNotNull()).toPandas()
    got = reports.approx_order_value_quantiles(spark, root).toPandas().set_index("Country")
    for country, group in orders.groupby("Country"):
        values = np.sort(group["OrderRevenue"].to_numpy())
        n = len(values)
        assert got.loc[country, "Orders"] == n
        for name, q in approx.QUANTILES:
            target = math.ceil(q * n)
            lo = np.searchsorted(values, got.loc[country, name], side="left") + 1
            hi = np.searchsorted(values, got.loc[country, name], side="right")
            closest = min(abs(r - target) for r in range(lo, hi + 1))
            assert closest <= 0.01 * n + 1e-9, (country, name)


def test_active_customers_of_any_period(spark, root):
    silver = reports.silver_lines(spark, root)
    days = silver.select(F.to_date("InvoiceDate").alias("d"), "CustomerID").distinct().toPandas()
    found = reports.rolling_active_customers(spark, root).toPandas()
    assert len(found) == 4 * ((days["d"].max() - days["d"].min()).days + 1)
    off = []
    for date, length, customers in found.sample(400, random_state=1).itertuples(index=False):
        exact = days[(days["d"] <= date) & (days["d"] > date - dt.timedelta(int(length)))]["CustomerID"].nunique()
        assert customers == 0 if exact == 0 else customers > 0
        off.append(abs(customers - exact) / max(exact, 1))
    assert max(off) <= 0.10 and np.mean(np.array(off) <= 0.05) >= 0.95
    first, last = days["d"].min(), days["d"].min() + dt.timedelta(45)
    exact = days[days["d"] <= last]["CustomerID"].nunique()
    assert abs(approx.customers_between(approx.daily_customers(silver), first, last) - exact) <= 0.05 * exact


def test_heavy_hitters_respect_threshold(spark, root):
    silver = reports.silver_lines(spark, root)
    exact = {r["StockCode"]: r["count"] for r in silver.groupBy("StockCode").count().collect()}
    total = sum(exact.values())
    got = {r["StockCode"]: r["Lines"] for r in approx.approx_top_products(silver, 0.01).collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.005 * total:
            assert code not in got
    for code, lines in got.items():
        assert abs(lines - exact[code]) <= 0.005 * total


def test_forecast_trend_matches_least_squares(spark):
    # Twenty-four made-up months with a trend and a December peak.
    months = [(2020 + i // 12, i % 12 + 1, 1000.0 + 50 * i + (400.0 if i % 12 == 11 else 0.0)) for i in range(24)]
    monthly = spark.createDataFrame(months, "Year int, MonthNumber int, Revenue double")
    got = forecast.monthly_revenue_forecast(monthly, horizon=3).toPandas()
    t = np.array([y * 12 + m - 1 for y, m, _ in months], dtype=float)
    y = np.array([r for _, _, r in months])
    slope, intercept = np.polyfit(t, y, 1)
    future_t = t[-1] + np.arange(1, 4)
    assert np.allclose(got["TrendRevenue"], intercept + slope * future_t)
    assert list(got["YearMonth"]) == ["2022-01", "2022-02", "2022-03"]
    trend = intercept + slope * t
    jan = np.mean([y[i] / trend[i] for i in range(24) if i % 12 == 0])
    assert got["SeasonalIndex"].iloc[0] == pytest.approx(jan)


def test_segments_follow_tertile_scores(spark, root):
    wide = reports.wide_view(spark, root, ("customer", "date"))
    seg = customers.customer_segments(wide).toPandas()
    assert seg["CustomerKey"].is_unique
    assert set(seg["Segment"]) <= {name for name, _ in customers.SEGMENT_RULES} | {customers.DEFAULT_SEGMENT}
    for col, score, better_high in (("Frequency", "FScore", True), ("Monetary", "MScore", True),
                                    ("RecencyDays", "RScore", False)):
        order = seg.sort_values(col)[score].to_numpy()
        diffs = np.diff(order)
        assert (diffs >= 0).all() if better_high else (diffs <= 0).all()
    assert isinstance(seg, pd.DataFrame)
