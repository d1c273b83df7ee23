"""Plan shape of the reports: filters reach the scan, no Python in the plan, no whole-table windows."""

from __future__ import annotations

import pytest

from tillroll.plans import reports

from conftest import sample

REPORTS = ["clean_sales", "sales_analysis", "kpi_summary", "monthly_sales_summary", "country_sales_summary",
           "product_sales_summary", "order_summary", "customer_rfm", "customer_purchase_gaps",
           "product_monthly_revenue", "top_products_per_country", "product_revenue_concentration",
           "duplicate_line_report", "late_line_report"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm_and_partitioned(spark, name):
    df = getattr(reports, name)(spark, sample("sf0.001"))
    plan = plan_text(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # A window spec lists partition keys first, then the sort order; a spec that starts with
    # the sort order (or the frame) has no partition keys, and its whole input meets in one task.
    for line in plan.splitlines():
        for spec in line.split("windowspecdefinition(")[1:]:
            first = spec.split(", ")[0]
            assert not (first.startswith("specifiedwindowframe") or " ASC NULLS" in first
                        or " DESC NULLS" in first), line


def test_cleaning_filters_are_pushed_to_the_scan(spark):
    df = reports.clean_sales(spark, sample("sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,0)" in plan


def test_reports_read_only_the_columns_they_use(spark):
    df = reports.hourly_sales_profile(spark, sample("sf0.001"))
    plan = plan_text(df)
    assert "SourceFile" not in plan and "LoadedAt" not in plan and "Country" not in plan
