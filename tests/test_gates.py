"""Every check passes on good lines and fails on an input made to break it."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import cleaning, dimensions, quality
from tillroll.operators.dimensions import Star

from edge_rows import EDGE, edge_lines


def checks_of(spark, rows):
    silver = cleaning.clean_sales(edge_lines(spark, rows))
    return {r["Check"]: r["Violations"] for r in quality.validate_star(silver, dimensions.build_star(silver)).collect()}


def test_null_stock_code_fails_product_key(spark):
    bad = EDGE + [("2001", None, "mystery", 1, dt.datetime(2011, 1, 3), 1.0, "9", "France")]
    assert checks_of(spark, bad)["null_product_key"] == 1


def test_customer_without_country_fails_customer_key(spark):
    bad = EDGE + [("2002", "10", "red mug", 1, dt.datetime(2011, 1, 3), 1.0, "77", None)]
    assert checks_of(spark, bad)["null_customer_key"] == 1


def test_empty_silver_fails(spark):
    only_returns = [r for r in EDGE if r[3] is not None and r[3] < 0]
    got = checks_of(spark, only_returns)
    assert got["quantity_positive"] == 1 and got["unit_price_positive"] == 1
    with pytest.raises(ValueError):
        dimensions.dim_date(cleaning.clean_sales(edge_lines(spark, only_returns)))


def test_orphan_and_duplicate_keys_are_found(spark):
    silver = cleaning.clean_sales(edge_lines(spark))
    star = dimensions.build_star(silver)
    fewer = Star(star.fact_sales, star.dim_product.where("ProductKey <> 1"),
                 star.dim_customer.unionByName(star.dim_customer), star.dim_date)
    keys = {r["Check"]: r["Violations"] for r in quality.check_fact_keys(fewer).collect()}
    assert keys["orphan_product_key"] == 3
    unique = {r["TableName"]: r["Duplicates"] for r in quality.check_unique_dimension_keys(fewer).collect()}
    assert unique["dim_customer"] == 2


def test_positive_measures_fail_on_empty_and_negative(spark):
    silver = cleaning.clean_sales(edge_lines(spark))
    fact = dimensions.build_star(silver).fact_sales
    empty = quality.check_positive_measures(fact.limit(0)).collect()
    assert not any(r["Passed"] for r in empty)
    negative = quality.check_positive_measures(fact.selectExpr("*").withColumn("Revenue", fact.Revenue * -1))
    got = {r["ColumnName"]: r["Passed"] for r in negative.collect()}
    assert got == {"Quantity": True, "UnitPrice": True, "Revenue": False}


def test_raise_on_failure(spark):
    bad = EDGE + [("2001", None, "mystery", 1, dt.datetime(2011, 1, 3), 1.0, "9", "France")]
    silver = cleaning.clean_sales(edge_lines(spark, bad))
    with pytest.raises(quality.CheckFailed):
        quality.raise_on_failure(quality.validate_star(silver, dimensions.build_star(silver)))
