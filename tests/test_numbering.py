"""Global numbering and running sums agree with a one-machine computation for any partitioning."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators.numbering import number_rows, rank_with_running_sum


@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.text(alphabet="0129AaZ ", min_size=0, max_size=4), min_size=1, max_size=60, unique=True),
       parts=st.integers(min_value=1, max_value=7))
def test_numbering_follows_code_point_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    got = {r["k"]: r["n"] for r in number_rows(df, [F.col("k").asc()], "n", partitions=parts).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    assert got == expected


@settings(max_examples=6, deadline=None)
@given(values=st.lists(st.integers(min_value=1, max_value=500), min_size=1, max_size=50),
       parts=st.integers(min_value=1, max_value=5))
def test_running_sum_matches_cumulative_sum(spark, values, parts):
    rows = [(i, Decimal(v) / 4) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v decimal(28,4)")
    got = rank_with_running_sum(df, [F.desc("v"), F.asc("id")], "rank", "v", "run", "total", partitions=parts)
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = sum(r[1] for r in rows)
    running = 0
    expected = {}
    for rank, (i, v) in enumerate(ordered, start=1):
        running += v
        expected[i] = (rank, running, total)
    assert {r["id"]: (r["rank"], r["run"], r["total"]) for r in got.collect()} == expected


def test_numbering_with_adaptive_partitions(spark):
    keys = [f"{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(7)
    got = number_rows(df, [F.col("k").asc()], "n")
    assert [r["k"] for r in got.orderBy("n").collect()] == keys
    assert got.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (1, 3000, 3000)
