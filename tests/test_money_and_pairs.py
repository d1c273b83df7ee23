"""Money totals keep small and very large amounts; product pairs are counted from small baskets."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators import baskets, marts
from tillroll.operators.baskets import frequent_itemsets, product_pair_counts
from tillroll.operators.concentration import revenue_concentration
from tillroll.session import checkpoint


def test_small_amounts_are_not_rounded_away(spark):
    total = spark.range(100_000).select(F.lit(0.00004).alias("v")).agg(money_sum("v")).first()[0]
    assert total == pytest.approx(4.0)


def test_very_large_amounts_add_up(spark):
    assert spark.range(3).select(F.lit(1e15).alias("v")).agg(money_sum("v")).first()[0] == pytest.approx(3e15)


def test_last_cumulative_share_is_one(spark):
    rows = spark.range(1, 1001).select(F.col("id").alias("k"), F.lit("x").alias("name"), (F.col("id") * 0.1).alias("Revenue"))
    ranked = revenue_concentration(rows, "k", "name")
    assert ranked.agg(F.max("CumulativeShare")).first()[0] == 1.0
    assert ranked.where("Rank = 1").first()["k"] == 1000


def test_pairs_of_a_few_baskets(spark):
    sets = spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],), (["b", "c"],), (["d"],)], "items array<string>")
    found = sorted(tuple(r) for r in product_pair_counts(sets, min_invoices=2).collect())
    assert found == [("a", "b", 2, 0.5), ("b", "c", 2, 0.5)]


@pytest.mark.parametrize("support", [0.05, 0.3, 0.34])
def test_itemsets_of_every_size_equal_counting_all_subsets(spark, support):
    rows = [list("abcde")] * 3 + [list("abd")] * 2 + [["a"], ["b", "e"], ["c", "z"], ["e", "y"], ["x"]]
    counts = Counter(s for r in rows for k in range(1, len(r) + 1) for s in combinations(r, k))
    found = frequent_itemsets(spark.createDataFrame([(r,) for r in rows], "items array<string>"), support).collect()
    assert sorted((tuple(r["Items"]), r["Size"], r["Invoices"]) for r in found) == sorted(
        (s, len(s), n) for s, n in counts.items() if n >= support * len(rows))


def test_no_baskets_have_no_itemsets(spark):
    assert frequent_itemsets(spark.createDataFrame([], "items array<string>")).count() == 0


def test_each_size_of_itemsets_starts_from_the_one_before(spark, monkeypatch):
    listed = []

    def watched(df):
        listed.append(df._jdf.queryExecution().optimizedPlan().toString().count("Generate "))
        return checkpoint(df)

    monkeypatch.setattr(baskets, "checkpoint", watched)
    held = [["a", "b", "c", "d", "e", "f"]] * 3 + [["a", "c", "g"], ["g"]]
    found = baskets.frequent_itemsets(spark.createDataFrame([(h,) for h in held], "items array<string>"), 0.5).collect()
    expected = {s: 3 + (set(s) <= {"a", "c"}) for n in range(1, 7) for s in combinations("abcdef", n)}
    assert {tuple(r["Items"]): r["Invoices"] for r in found} == expected and len(found) == len(expected)
    assert max(listed) <= 2


def test_invoice_lines_are_not_sorted_for_their_summary(spark):
    day = date(2024, 5, 1)
    lines = [("1", 1, 1, "c1", "X", day, "p", 2, 1.5), ("1", 1, 1, "c1", "X", day, "q", 1, 0.25), ("1", 1, 1, "c1", "X", day, "q", 1, 0.25),
             ("1", 2, 0, "c0", "Y", date(2024, 5, 2), "p", 1, None), ("2", None, None, None, None, None, None, 1, None)]
    wide = spark.createDataFrame(lines, "InvoiceNo string, DateKey int, CustomerKey long, CustomerID string, Country string, "
                                        "Date date, StockCode string, Quantity long, Revenue double")
    found = marts.order_summary(wide)
    assert sorted(map(tuple, found.collect())) == [("1", 2.0, 5, 2, "c1", "X", day), ("2", None, 1, 0, None, None, None)]
    assert not re.search(r"SortAggregate\(key=\[[^\]]*StockCode", found._jdf.queryExecution().executedPlan().toString())


def test_summaries_over_invoice_totals_equal_those_over_lines(spark):
    days = [(20110105, date(2011, 1, 5)), (20110206, date(2011, 2, 6)), (None, None)]
    rows = []
    for i in range(400):
        (key, day), customer = days[i % 13 % 3], i % 7
        month = (day.year, day.month, f"{day:%B}", f"{day:%Y-%m}") if day else (None,) * 4
        who = (customer, f"c{customer}", "France" if customer % 2 else None) if customer else (None,) * 3
        rows.append((None if i % 11 == 0 else f"i{i % 29}", key, *who, day, *month, i % 5 or None, 0.1 * i, f"p{i % 17}" if i % 17 else None))
    schema = ("InvoiceNo string, DateKey int, CustomerKey bigint, CustomerID string, Country string, Date date, Year int, "
              "MonthNumber int, MonthName string, YearMonth string, Quantity bigint, Revenue double, StockCode string")
    for some in (rows + rows[:90], rows[:1], []):
        wide = spark.createDataFrame(some, schema)
        totals = marts.invoice_totals(wide)
        codes = wide.select("StockCode").distinct()
        pairs = [(marts.monthly_sales_summary(wide), marts.monthly_sales_summary(totals)),
                 (marts.country_sales_summary(wide), marts.country_sales_summary(totals)),
                 (marts.order_summary(wide), marts.order_summary(wide, totals)),
                 (marts.kpi_summary(wide), marts.kpi_summary(totals.unionByName(codes, allowMissingColumns=True)))]
        for lines, added in pairs:
            assert sorted(map(repr, lines.collect())) == sorted(map(repr, added.collect()))
