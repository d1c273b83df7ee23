"""Returns, customer history, landed files and control totals, worked by hand on made-up lines."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators import customers, reconciliation, returns
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.concentration import revenue_concentration
from tillroll.session import scratch_path
from tillroll.sources import landed

LINE = ("InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, UnitPrice double, "
        "CustomerID string, Country string, SourceFile string, LoadedAt timestamp_ntz")


def line(invoice, quantity, day, hour=0, code="A", customer="7", price=1.0, country="Peru", file="f", loaded=1):
    return (invoice, code, "cup", quantity, dt.datetime(2024, 1, 1, hour) + dt.timedelta(day), price, customer, country, file,
            dt.datetime(2024, 2, loaded))


def pairs(spark, rows):
    raw = spark.createDataFrame(rows, LINE)
    found = returns.invoice_cancellation_pairs(raw, clean_sales(raw)).collect()
    return {r["CancelInvoiceNo"]: tuple(r)[3:] for r in found}


def test_a_cancellation_finds_the_latest_sale_of_enough_units(spark):
    rows = [line("1", 10, 1), line("2", 4, 2), line("3", 5, 3), line("30", 5, 3), line("4", 3, 4), line("5", 50, 9),
            line("C1", -5, 5), line("C2", -6, 5), line("C3", -11, 5), line("C4", -2, 4), line("C4", -1, 4), line("C5", -5, 0),
            line("C6", -1, 5, code="B"), line("C7", -1, 5, customer=None)]
    assert pairs(spark, rows) == {"C1": (5, "3", 5, 2), "C2": (6, "1", 10, 4), "C3": (11, None, None, None), "C4": (3, "4", 3, 0),
                                  "C5": (5, None, None, None), "C6": (1, None, None, None)}


def test_a_customer_with_very_many_invoices(spark):
    count = 3000
    rows = [line(str(i), 1 + i * 37 % 501, i // 24, i % 24) for i in range(count)]
    rows += [line(f"C{i}", -(1 + i * 53 % 600), i // 24, i % 24) for i in range(0, count, 3)]
    found = pairs(spark, rows)
    for i in range(0, count, 3):
        units = 1 + i * 53 % 600
        best = next((j for j in range(i, -1, -1) if 1 + j * 37 % 501 >= units), None)
        expected = (units, None, None, None) if best is None else (units, str(best), 1 + best * 37 % 501, i // 24 - best // 24)
        assert found[f"C{i}"] == expected


def test_returns_take_the_price_of_their_day(spark):
    raw = spark.createDataFrame([line("1", 1, 2, price=2.0), line("2", 1, 5, price=3.0), line("C1", -2, 1), line("C2", -2, 4, price=float("nan")),
                                 line("C3", -2, 5), line("C3", -2, 5)], LINE)
    found = returns.returns_at_price_in_force(raw, clean_sales(raw)).orderBy("InvoiceNo").collect()
    assert [(r["InvoiceNo"], r["RefundPrice"], r["PriceInForce"], r["ValueInForce"]) for r in found] == [
        ("C1", 1.0, None, None), ("C2", None, 2.0, 4.0), ("C3", 1.0, 3.0, 6.0), ("C3", 1.0, 3.0, 6.0)]


def test_periods_of_a_customer_have_no_gap_and_no_overlap(spark):
    raw = [line("1", 1, 9, country="Chile"), line("2", 1, 1), line("3", 1, 3), line("4", 1, 3, country="Chile"), line("5", 1, 4, country=None),
           line("6", 1, 6, country="Chile"), line("7", 1, 6, country="Chile"), line("8", 1, 6), line("9", 1, 12)]
    found = customers.dim_customer_history(clean_sales(spark.createDataFrame(raw, LINE))).orderBy("ValidFrom").collect()
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    assert [tuple(r) for r in found] == [("7", day(1), day(2), "Peru"), ("7", day(3), day(11), "Chile"), ("7", day(12), None, "Peru")]


def test_money_sums_do_not_depend_on_the_order_of_rows(spark):
    amounts = spark.range(40_000).select(F.col("id"), F.when(F.col("id") % 997 == 0, 1e15).otherwise(0.00004 + F.col("id") / 7).alias("v"))
    sums = {amounts.repartition(n, F.xxhash64("id", F.lit(n))).agg(money_sum("v")).first()[0] for n in (1, 3, 8, 17)}
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(math.fsum(r["v"] for r in amounts.collect()), rel=1e-15)


def test_control_totals_are_the_nearest_double(spark):
    prices = [0.1, 0.2, 0.3, 1e15, 0.00004, 7.7, 1e-9]
    rows = [line(str(i), 3, 1, price=p, file="a") for i, p in enumerate(prices)] + [line("C1", -1, 1, file="b")]
    found = {r["SourceFile"]: tuple(r)[2:] for r in reconciliation.file_control_totals(spark.createDataFrame(rows, LINE)).collect()}
    assert found == {"a": (7, 7, 21, math.fsum(3 * p for p in prices)), "b": (1, 0, 0, 0.0)}


def test_a_swapped_pair_of_rows_is_found_though_totals_agree(spark):
    sale = "InvoiceNo string, DateKey int, StockCode string, CustomerID string, Quantity long, UnitPrice double, Revenue double"
    gold = [("1", 20240101, "A", "7", 1, 2.0, 2.0), ("2", 20240101, "B", None, 1, float("nan"), 3.0)] * 2
    held = [("1", 20240101, "B", "7", 1, 2.0, 2.0), *gold[1:]]
    found = reconciliation.row_differences(spark.createDataFrame(gold, sale), spark.createDataFrame(held, sale)).collect()
    assert sorted((r["StockCode"], r["GoldRows"], r["WarehouseRows"]) for r in found) == [("A", 2, 1), ("B", 0, 1)]


def test_top_share_ends_with_the_rank_that_reaches_it(spark):
    rows = spark.createDataFrame([(1, "a", 2.5), (2, "b", 1.1), (3, "c", 0.7), (4, "d", 0.2)], "k long, name string, Revenue double")
    found = revenue_concentration(rows, "k", "name").orderBy("Rank").collect()
    assert [r["InTopShare"] for r in found] == [True, True, False, False]


def test_a_file_that_lands_again_replaces_its_rows(spark):
    root = scratch_path(spark, "test-landed")

    def merged(*rows):
        landed.merge_into_bronze(spark.createDataFrame(list(rows), LINE), root)
        return sorted((r["SourceFile"], r["InvoiceNo"]) for r in landed.bronze_of_landed_files(spark, root).collect())

    first, other = line("1", 1, 1, file="a", loaded=2), line("2", 1, 1, file="b", loaded=2)
    assert merged(first, first, other) == [("a", "1"), ("a", "1"), ("b", "2")]
    again = line("3", 1, 1, file="a", loaded=5)
    assert merged(first, again) == [("a", "3"), ("b", "2")]
    assert merged(first, again, line("0", 1, 1, file="a", loaded=1)) == [("a", "3"), ("b", "2")]
