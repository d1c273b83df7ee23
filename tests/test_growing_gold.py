"""A star that grows by new deliveries equals one built from all of them, and repeats change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck_over, same_rows, sample
from tillroll.operators.quality import CheckFailed
from tillroll.plans import incremental
from tillroll.session import scratch_path

LINE = ("InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, UnitPrice double, "
        "CustomerID string, Country string, SourceFile string, LoadedAt timestamp_ntz")


def line(invoice, code, name, day, customer, country, file, loaded, quantity=1):
    """A made-up invoice line."""
    return (invoice, code, name, quantity, dt.datetime(2024, 1, day), 2.0, customer, country, file, dt.datetime(2024, 2, loaded))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_yearly_runs_equal_the_whole_table(spark, folder):
    found = incremental.update_gold_incrementally(spark, sample(folder))
    assert found.columns == incremental.GROWN_COLUMNS
    expected = duck_over(sample(folder)).execute(incremental.GROWN_SALES_SQL).fetchall()
    assert same_rows(found.drop("ProductKey", "CustomerKey").collect(), expected)


def test_keys_stay_and_attributes_follow_the_counts(spark):
    root = scratch_path(spark, "test-growing")
    first = [line("1", "B", "old", 5, "7", None, "a", 1), line("1", "C", "cup", 5, "9", "Peru", "a", 1)]
    second = [line("2", "A", "new", 3, "7", "Chile", "b", 2), line("2", "B", "fresh", 3, "8", "Peru", "b", 2),
              line("3", "B", "fresh", 9, "8", "Peru", "b", 2), line("3", "B", "fresh", 9, "8", "Peru", "b", 2)]
    assert incremental.update_gold(spark, spark.createDataFrame(first, LINE), root)
    star = incremental.GrowingGold(spark, root).star()
    assert sorted(map(tuple, star.dim_customer.collect())) == [(1, "7", None), (2, "9", "Peru")]
    both = spark.createDataFrame(first + second, LINE)
    assert incremental.update_gold(spark, both, root)
    assert not incremental.update_gold(spark, both, root)
    star = incremental.GrowingGold(spark, root).star()
    assert sorted(map(tuple, star.dim_product.collect())) == [(1, "B", "FRESH"), (2, "C", "CUP"), (3, "A", "NEW")]
    assert sorted(map(tuple, star.dim_customer.collect())) == [(1, "7", "Chile"), (2, "9", "Peru"), (3, "8", "Peru")]
    assert star.fact_sales.count() == 6
    assert star.dim_date.agg(F.min("DateKey"), F.max("DateKey")).first()[:] == (20240103, 20240109)


def test_a_run_that_stops_before_publishing_changes_nothing(spark, monkeypatch):
    root = scratch_path(spark, "test-stopped")
    lines = spark.createDataFrame([line("1", "B", "old", 5, "7", "Peru", "a", 1)], LINE)

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(incremental.GrowingGold, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.update_gold(spark, lines, root)
    assert incremental.GrowingGold(spark, root).builds == []
    assert incremental.update_gold(spark, lines, root)
    assert incremental.GrowingGold(spark, root).star().fact_sales.count() == 1
    # A line without a stock code can't be keyed, so the run fails and the star stays.
    broken = spark.createDataFrame([line("2", None, "?", 5, "7", "Peru", "b", 2)], LINE)
    with pytest.raises(CheckFailed):
        incremental.update_gold(spark, broken, root)
    assert incremental.GrowingGold(spark, root).star().fact_sales.count() == 1


def test_nothing_landed_and_nothing_sold(spark):
    root = scratch_path(spark, "test-nothing")
    assert not incremental.update_gold(spark, spark.createDataFrame([], LINE), root)
    returned = spark.createDataFrame([line("C1", "B", "old", 5, "7", "Peru", "a", 1, -1)], LINE)
    assert not incremental.update_gold(spark, returned, root)
