"""Ready-to-run reports over a folder of landing tables.

Each function takes a session and the folder holding ``invoice_lines.parquet``
(and, where needed, the other landing tables), rebuilds what it reads from the
raw lines, and returns the report as a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    approx, baskets, cleaning, concentration, customers, dimensions, forecast, marts, products, quality,
    reconciliation, returns,
)
from tillroll.operators.dimensions import Star
from tillroll.sources.layers import staged
from tillroll.sources.tables import read_invoice_lines, read_table


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_invoice_lines(spark, root)


def silver_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sales(raw_lines(spark, root))


def star_schema(spark: SparkSession, root: str) -> Star:
    return dimensions.build_star(silver_lines(spark, root))


def wide_view(spark: SparkSession, root: str,
              dims: tuple[str, ...] = dimensions.ALL_DIMENSIONS) -> DataFrame:
    """The wide view with only the dimensions a report reads."""
    return dimensions.wide_from_silver(silver_lines(spark, root), dims)


# Bronze to silver and raw-data profiles.

def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    return silver_lines(spark, root)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.rejected_lines(raw_lines(spark, root))


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.quality_profile(raw_lines(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.null_profile(raw_lines(spark, root))


def row_loss_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.row_loss_report(raw_lines(spark, root))


# The star.

def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_product(silver_lines(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_customer(silver_lines(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.dim_date(silver_lines(spark, root))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return star_schema(spark, root).fact_sales


def sales_analysis(spark: SparkSession, root: str) -> DataFrame:
    return wide_view(spark, root)


# Summaries over the wide view.

def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.kpi_summary(wide_view(spark, root, ("customer",)))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return marts.average_order_value(silver_lines(spark, root))


def monthly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_sales_summary(wide_view(spark, root, ("customer", "date")))


def country_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.country_sales_summary(wide_view(spark, root, ("customer",)))


def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_sales_summary(wide_view(spark, root, ("product",)))


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_sales_summary(wide_view(spark, root, ("customer",)))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.order_summary(wide_view(spark, root, ("customer", "date")))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_products_by_revenue(product_sales_summary(spark, root))


def top_countries_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_countries_by_revenue(country_sales_summary(spark, root))


def daily_sales_calendar(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_lines(spark, root)
    return marts.daily_sales_calendar(dimensions.dim_date(silver), wide_view(spark, root, ()))


def weekday_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.weekday_sales_summary(wide_view(spark, root, ("date",)))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return marts.hourly_sales_profile(silver_lines(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return marts.revenue_rollup(wide_view(spark, root, ("date",)))


def country_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    return marts.country_month_revenue(wide_view(spark, root, ("customer", "date")))


def product_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_monthly_revenue(wide_view(spark, root, ("product", "date")))


def top_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_products_per_country(wide_view(spark, root, ("product", "customer")))


# Checks.

def validate_star(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_lines(spark, root)
    return quality.validate_star(silver, dimensions.build_star(silver))


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_lines(spark, root)
    return quality.check_row_counts(silver, dimensions.build_star(silver).fact_sales)


def check_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_fact_keys(star_schema(spark, root))


def check_positive_measures(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_positive_measures(silver_lines(spark, root))


def check_unique_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_dimension_keys(star_schema(spark, root))


def product_description_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_description_conflicts(silver_lines(spark, root))


def customer_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_country_conflicts(silver_lines(spark, root))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_lines(spark, root)
    silver = cleaning.clean_sales(raw)
    star = dimensions.build_star(silver)
    tables = {"bronze": raw, "silver": silver, **star.tables(),
              "sales_analysis": dimensions.sales_analysis(star)}
    return quality.table_shapes(tables)


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_line_report(raw_lines(spark, root))


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_line_report(raw_lines(spark, root))


# Concentration, customers and products.

def product_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return concentration.product_revenue_concentration(product_sales_summary(spark, root))


def customer_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return concentration.customer_revenue_concentration(customer_sales_summary(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_rfm(wide_view(spark, root, ("customer", "date")))


def customer_monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_monthly_cohorts(wide_view(spark, root, ("customer", "date")))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_vs_returning_customers(wide_view(spark, root, ("customer", "date")))


def customer_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_purchase_gaps(wide_view(spark, root, ("customer", "date")))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_segments(wide_view(spark, root, ("customer", "date")))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return products.product_price_history(silver_lines(spark, root))


def return_lines_summary(spark: SparkSession, root: str) -> DataFrame:
    return products.return_lines_summary(raw_lines(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return products.basket_size_distribution(order_summary(spark, root))


# Market baskets.

def _baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.baskets_from_wide(wide_view(spark, root, ()))


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_pair_counts(_baskets(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequent_itemsets(_baskets(spark, root))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return baskets.association_rules(baskets.frequent_itemsets(_baskets(spark, root)))


# Approximate dashboards.

def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_customers(wide_view(spark, root, ("customer", "date")))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(order_summary(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(silver_lines(spark, root))


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.monthly_revenue_forecast(monthly_sales_summary(spark, root))


# Further reports in the same domain.

def product_return_rate(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_lines(spark, root)
    return products.product_return_rate(raw, cleaning.clean_sales(raw))


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_revenue_growth(monthly_sales_summary(spark, root))


def country_attribution_shift(spark: SparkSession, root: str) -> DataFrame:
    return marts.country_attribution_shift(silver_lines(spark, root), wide_view(spark, root, ("customer",)))


# Returns, customer history and reconciliation.

def invoice_cancellation_pairs(spark: SparkSession, root: str) -> DataFrame:
    return returns.invoice_cancellation_pairs(raw_lines(spark, root), silver_lines(spark, root))


def returns_at_price_in_force(spark: SparkSession, root: str) -> DataFrame:
    return returns.returns_at_price_in_force(raw_lines(spark, root), silver_lines(spark, root))


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return customers.dim_customer_history(silver_lines(spark, root))


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Active customers of the days up to each day, from daily summaries that are saved first."""
    return approx.rolling_active_customers(staged(approx.daily_customers(silver_lines(spark, root)), "daily-customers"))


def file_control_totals(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.file_control_totals(raw_lines(spark, root))


def reconcile_warehouse_sales(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.reconcile_sales(star_schema(spark, root).fact_sales, read_table(spark, root, "wh_sales"))


def warehouse_row_differences(spark: SparkSession, root: str) -> DataFrame:
    star = star_schema(spark, root)
    gold = reconciliation.described_sales(star.fact_sales, star.dim_product, star.dim_customer)
    held = reconciliation.described_sales(*(read_table(spark, root, t) for t in ("wh_sales", "wh_product", "wh_customer")))
    return reconciliation.row_differences(gold, held)
