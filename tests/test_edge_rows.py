"""Cleaning, the star and the reports on thirteen hand-written lines with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import cleaning, dimensions, marts, quality

from edge_rows import RAW_SCHEMA, edge_lines


@pytest.fixture(scope="module")
def raw(spark):
    return edge_lines(spark)


@pytest.fixture(scope="module")
def star(raw):
    return dimensions.build_star(cleaning.clean_sales(raw))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_profile_counts(raw):
    got = {r["Check"]: r["Count"] for r in cleaning.quality_profile(raw).collect()}
    assert got == {"Returns": 1, "Negative prices": 1, "Missing descriptions": 2, "Missing customer IDs": 2}


def test_row_loss(raw):
    assert rows(cleaning.row_loss_report(raw)) == [(13, 6, 7)]


def test_rejected_lines_cover_the_rest(raw):
    rejected = cleaning.rejected_lines(raw)
    assert rejected.count() == 7
    reasons = {r["InvoiceNo"]: r["Reasons"] for r in rejected.collect()}
    assert reasons["1007"] == ["price_not_positive", "missing_description", "missing_customer"]
    assert reasons["1008"] == ["price_not_positive"]
    assert reasons["C1004"] == ["quantity_not_positive"]


def test_normalised_names_keep_blank_as_empty(raw):
    names = sorted(r["Description"] for r in cleaning.clean_sales(raw).collect())
    assert names == ["", "BLUE MUG", "COFFEE TIN", "RED MUG", "RED MUG", "TEA TIN"]


def test_conflicts(raw):
    silver = cleaning.clean_sales(raw)
    assert sorted(rows(quality.product_description_conflicts(silver))) == [("10", 2), ("2", 2)]
    assert rows(quality.customer_country_conflicts(silver)) == [("10", 2)]


def test_dimensions(star):
    assert sorted(rows(star.dim_product)) == [(1, "10", "RED MUG"), (2, "2", "COFFEE TIN"), (3, "2A", "")]
    assert sorted(rows(star.dim_customer)) == [(1, "10", "Austria"), (2, "9", "France")]
    cal = {r["DateKey"]: (r["Weekday"], r["WeekdayNumber"], r["IsWeekend"]) for r in star.dim_date.collect()}
    assert cal == {20101231: ("Friday", 4, False), 20110101: ("Saturday", 5, True),
                   20110102: ("Sunday", 6, True), 20110103: ("Monday", 0, False)}


def test_kpis(star):
    got = {r["KPI"]: r["Value"] for r in marts.kpi_summary(dimensions.sales_analysis(star)).collect()}
    assert got == {"Total Revenue": 36.25, "Total Orders": 3.0, "Total Units Sold": 13.0,
                   "Total Customers": 2.0, "Total Products": 3.0, "Average ORder Value": 36.25 / 3}


def test_summaries(star):
    wide = dimensions.sales_analysis(star)
    assert rows(marts.monthly_sales_summary(wide)) == [
        (2010, 12, "December", "2010-12", 14.0, 1, 5, 1), (2011, 1, "January", "2011-01", 22.25, 2, 8, 1)]
    assert rows(marts.country_sales_summary(wide)) == [("Austria", 22.25, 2, 8, 1), ("France", 14.0, 1, 5, 1)]
    assert rows(marts.product_sales_summary(wide)) == [
        (1, "10", "RED MUG", 20.0, 8, 2), (2, "2", "COFFEE TIN", 16.0, 4, 2), (3, "2A", "", 0.25, 1, 1)]
    assert sorted(rows(marts.order_summary(wide))) == [
        ("1001", 14.0, 5, 2, "9", "France", dt.date(2010, 12, 31)),
        ("1002", 10.0, 4, 1, "10", "Austria", dt.date(2011, 1, 2)),
        ("1003", 12.25, 4, 2, "10", "Austria", dt.date(2011, 1, 3))]


def test_gate_passes(raw, star):
    checks = quality.validate_star(cleaning.clean_sales(raw), star)
    assert all(r["Passed"] for r in checks.collect())


def test_one_pass_counts_give_the_same_reports(spark, raw):
    profile, loss = cleaning.reports_from_counts(spark, cleaning.bronze_counts(raw))
    assert sorted(rows(profile)) == sorted(rows(cleaning.quality_profile(raw)))
    assert rows(loss) == rows(cleaning.row_loss_report(raw))


def test_only_lines_whose_hash_recurs_are_grouped_whole(spark, capsys):
    day = dt.datetime(2011, 1, 1)
    lines = [("1", None, "mug", 1, day, 0.0, None, "France", "a.csv", day), ("1", None, "mug", 1, day, -0.0, None, "France", "b.csv", day),
             ("1", "10", "mug", 1, day, float("nan"), "9", None, "a.csv", day), ("1", "10", "mug", 1, day, float("nan"), "9", None, "a.csv", day),
             ("1", "10", "mug", 2, day, 1.0, "9", None, "a.csv", day)]
    report = quality.duplicate_line_report(spark.createDataFrame(lines, RAW_SCHEMA))
    assert sorted((r["StockCode"] or "", r["Occurrences"], r["Files"]) for r in report.collect()) == [("", 2, 2), ("10", 2, 1)]
    report.explain()
    assert "LeftSemi" in capsys.readouterr().out
