"""Warehouse reports computed from gold and the warehouse's current dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import warehouse
from tillroll.plans.reports import star_schema
from tillroll.sources.tables import read_table


def conform_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.conform_to_warehouse(star_schema(spark, root))


def check_warehouse_key_mapping(spark: SparkSession, root: str) -> DataFrame:
    star = star_schema(spark, root)
    return warehouse.check_warehouse_key_mapping(star.dim_product, star.dim_customer,
                                                 read_table(spark, root, "wh_product"),
                                                 read_table(spark, root, "wh_customer"))


def fact_sales_warehouse_keys(spark: SparkSession, root: str) -> DataFrame:
    star = star_schema(spark, root)
    products = warehouse.merge_dimension_keys(star.dim_product, read_table(spark, root, "wh_product"),
                                              "dim_product", "Description")
    customers = warehouse.merge_dimension_keys(star.dim_customer, read_table(spark, root, "wh_customer"),
                                               "dim_customer", "Country")
    return warehouse.fact_with_merged_keys(star.fact_sales, star.dim_product, star.dim_customer,
                                           products, customers)
