"""The batch jobs: raw lines to a checked gold star, and gold to saved reports.

``build_gold_star`` rebuilds bronze, silver and gold in full on every run and
publishes gold only after ``validate_star`` passes. ``run_analytics`` reads gold,
checks it, saves the wide view and four summaries, and returns the KPIs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillroll.operators import cleaning, dimensions, marts, quality
from tillroll.plans import feeds
from tillroll.schemas import SILVER_ADDED
from tillroll.session import scratch_path
from tillroll.sources import layers
from tillroll.sources.tables import read_invoice_lines

SHAPE_SCHEMA = StructType([StructField("TableName", StringType()), StructField("Rows", LongType()),
                           StructField("Columns", IntegerType())])


def _report(df: DataFrame, root: str, name: str) -> None:
    """Small diagnostic tables go next to the layers they describe."""
    layers.write_table(df, layers.layer_path(root, "reports", name))


def build_gold(spark: SparkSession, raw: DataFrame, root: str, set_aside_unkeyed: bool = False) -> DataFrame:
    """Raw lines to bronze, silver and a validated gold star under ``root``.

    ``raw`` needs the eight source columns; any others ride along to silver. With
    ``set_aside_unkeyed``, cleaned lines that no dimension can hold go to
    ``silver/unkeyed_lines`` instead of failing the checks.

    Each layer is written and read back before the next one starts, so every later
    step scans Parquet instead of recomputing the earlier ones. Returns the rows and
    columns of the four gold tables. Raises ``CheckFailed`` (and writes no gold) when
    any check fails.
    """
    bronze = layers.read_table(spark, layers.write_bronze(raw, root))
    counts = cleaning.bronze_counts(bronze)
    profile, loss = cleaning.reports_from_counts(spark, counts)
    _report(profile, root, "quality_profile")
    _report(loss, root, "row_loss_report")

    sales, kept = cleaning.clean_sales(bronze), counts["kept"]
    if set_aside_unkeyed:
        sales, unkeyed = cleaning.split_unkeyed(sales)
        layers.write_table(unkeyed, layers.layer_path(root, "silver", "unkeyed_lines"))
        kept -= layers.read_table(spark, layers.layer_path(root, "silver", "unkeyed_lines")).count()
    silver_path = layers.write_silver(sales, root)
    layers.write_table(cleaning.rejected_lines(bronze), layers.layer_path(root, "silver", "rejected_lines"))
    silver = layers.read_table(spark, silver_path, [*raw.columns, *SILVER_ADDED])
    _report(quality.product_description_conflicts(silver), root, "product_description_conflicts")
    _report(quality.customer_country_conflicts(silver), root, "customer_country_conflicts")

    star = dimensions.build_star(silver)
    # The fact is read for the checks, for choosing file bounds and for the write.
    star = replace(star, fact_sales=layers.staged(star.fact_sales, "fact"))
    checks = quality.validate_star(silver, star, silver_rows=kept)
    _report(checks, root, "validate_star")
    quality.raise_on_failure(checks, "validate_star")

    layers.write_gold(star, root)
    gold = layers.read_gold(spark, root)
    sizes = layers.table_sizes(gold.tables())
    return spark.createDataFrame(sizes, SHAPE_SCHEMA)


def run_analytics_job(spark: SparkSession, gold_root: str, out_root: str) -> DataFrame:
    """Gold star to the saved wide view and summaries; returns the KPIs (not saved).

    Stops before computing anything when a fact key is null or orphaned, or when a
    quantity, price or revenue is not above zero (an empty view fails too).
    """
    star = layers.read_gold(spark, gold_root)
    quality.raise_on_failure(quality.analysis_gate(star), "gold star checks")
    wide = dimensions.sales_analysis(star)

    wide_path = layers.layer_path(out_root, "analysis", "sales_analysis")
    layers.write_table(wide, wide_path)
    saved = layers.read_table(spark, wide_path)
    # Added up once for the KPIs and all summaries that don't need products.
    totals = layers.staged(marts.invoice_totals(saved), "invoice-totals")
    summaries = {
        "monthly_sales_summary": marts.monthly_sales_summary(totals),
        "country_sales_summary": marts.country_sales_summary(totals),
        "product_sales_summary": marts.product_sales_summary(saved),
        "order_summary": marts.order_summary(saved, totals),
    }
    for name, df in summaries.items():
        layers.write_table(df, layers.layer_path(out_root, "analysis", name))
    products = saved.select("StockCode").distinct()
    return marts.kpi_summary(totals.unionByName(products, allowMissingColumns=True))


def build_gold_star(spark: SparkSession, root: str) -> DataFrame:
    """Build the gold star from the landed lines in ``root`` into a fresh work folder."""
    return build_gold(spark, read_invoice_lines(spark, root), scratch_path(spark, "gold"))


def build_gold_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Build gold from the landed lines, CSV exports and workbooks in ``root`` together; returns the fact."""
    work = scratch_path(spark, "gold-all-feeds")
    layers.write_table(feeds.quarantine_export_lines(spark, root), layers.layer_path(work, "bronze", "unparsed_export_lines"))
    build_gold(spark, feeds.all_feeds(spark, root), work, set_aside_unkeyed=True)
    return layers.read_gold(spark, work).fact_sales


def run_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Build gold from the landed lines in ``root``, then run the analysis job over it."""
    work = scratch_path(spark, "analytics")
    build_gold(spark, read_invoice_lines(spark, root), work)
    return run_analytics_job(spark, work, work)


def _gold_shapes_sql() -> str:
    from tillroll.operators.dimensions import DIM_CUSTOMER_SQL, DIM_DATE_SQL, DIM_PRODUCT_SQL, FACT_SALES_SQL
    return (f"SELECT 'dim_product' AS TableName, count(*) AS \"Rows\", 3 AS Columns FROM ({DIM_PRODUCT_SQL}) "
            f"UNION ALL SELECT 'dim_customer', count(*), 3 FROM ({DIM_CUSTOMER_SQL}) "
            f"UNION ALL SELECT 'dim_date', count(*), 11 FROM ({DIM_DATE_SQL}) "
            f"UNION ALL SELECT 'fact_sales', count(*), 7 FROM ({FACT_SALES_SQL})")


# Test queries over the same tables in DuckDB SQL.
BUILD_GOLD_STAR_SQL = _gold_shapes_sql()
