"""Batch jobs: gold is published only after the gate, re-runs replace, loads follow their flags."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.operators.quality import CheckFailed
from tillroll.plans.jobs import build_gold, run_analytics_job
from tillroll.session import OPEN_FILES_CONF
from tillroll.sources import layers

from edge_rows import EDGE, edge_lines


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="tillroll-job-")


def test_gold_rebuild_replaces(spark):
    root = fresh_dir()
    first = sorted(tuple(r) for r in build_gold(spark, edge_lines(spark), root).collect())
    second = sorted(tuple(r) for r in build_gold(spark, edge_lines(spark), root).collect())
    assert first == second == [("dim_customer", 2, 3), ("dim_date", 4, 11), ("dim_product", 3, 3), ("fact_sales", 6, 7)]
    gold = layers.read_gold(spark, root)
    assert [r["ProductKey"] for r in gold.dim_product.orderBy("ProductKey").collect()] == [1, 2, 3]


def test_failed_gate_writes_no_gold(spark):
    root = fresh_dir()
    bad = EDGE + [("2001", None, "mystery", 1, dt.datetime(2011, 1, 3), 1.0, "9", "France")]
    with pytest.raises(CheckFailed):
        build_gold(spark, edge_lines(spark, bad), root)
    with pytest.raises(Exception):
        layers.read_gold(spark, root).fact_sales.count()


def test_analytics_job_saves_reports(spark):
    root = fresh_dir()
    build_gold(spark, edge_lines(spark), root)
    kpis = {r["KPI"]: r["Value"] for r in run_analytics_job(spark, root, root).collect()}
    assert kpis["Total Revenue"] == 36.25
    saved = spark.read.parquet(layers.layer_path(root, "analysis", "monthly_sales_summary"))
    assert saved.count() == 2
    assert spark.read.parquet(layers.layer_path(root, "analysis", "sales_analysis")).count() == 6


def test_months_and_countries_are_added_up_without_the_lines(spark, monkeypatch):
    root, read, write = fresh_dir(), {}, layers.write_table

    def noted(df, path, *args, **kwargs):
        read[path.rsplit("/", 1)[-1]] = " ".join(df.inputFiles())
        write(df, path, *args, **kwargs)

    build_gold(spark, edge_lines(spark), root)
    monkeypatch.setattr(layers, "write_table", noted)
    run_analytics_job(spark, root, root)
    assert "/sales_analysis/" in read["product_sales_summary"]
    assert not any("/sales_analysis/" in read[f"{name}_sales_summary"] for name in ("monthly", "country"))


@pytest.fixture(scope="module")
def gold(spark):
    root = fresh_dir()
    build_gold(spark, edge_lines(spark), root)
    return layers.read_gold(spark, root)


def test_analytics_job_stops_on_orphan_keys(spark):
    root = fresh_dir()
    build_gold(spark, edge_lines(spark), root)
    # Drop one product from the gold dimension so fact rows point at nothing.
    tables = layers.read_gold(spark, root).tables()
    broken = fresh_dir()
    layers.publish({**tables, "dim_product": tables["dim_product"].where("ProductKey <> 2")}, broken)
    with pytest.raises(CheckFailed):
        run_analytics_job(spark, broken, broken)


def test_stopped_publication_keeps_the_earlier_gold(spark):
    root = fresh_dir()
    build_gold(spark, edge_lines(spark), root)
    before = {name: sorted(map(repr, df.collect())) for name, df in layers.read_gold(spark, root).tables().items()}
    tables = layers.read_gold(spark, root).tables()
    failing = tables["fact_sales"].withColumn("Quantity", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        layers.publish({"dim_product": tables["dim_product"].limit(0), "fact_sales": failing}, root)
    assert {name: sorted(map(repr, df.collect())) for name, df in layers.read_gold(spark, root).tables().items()} == before


def test_gold_needs_only_the_source_columns(spark):
    root = fresh_dir()
    build_gold(spark, edge_lines(spark).drop("SourceFile", "LoadedAt"), root)
    assert layers.read_gold(spark, root).fact_sales.count() > 0


def test_lines_without_key_are_set_aside(spark):
    lines = edge_lines(spark)
    sale = lines.where("Quantity > 0 and UnitPrice > 0 and CustomerID is not null and Description is not null").limit(1)
    lost = sale.withColumn("StockCode", F.lit(None).cast("string")).unionByName(
        sale.withColumn("CustomerID", F.lit("no country")).withColumn("Country", F.lit(None).cast("string")))
    root = fresh_dir()
    build_gold(spark, lines.unionByName(lost), root, set_aside_unkeyed=True)
    aside = spark.read.parquet(layers.layer_path(root, "silver", "unkeyed_lines"))
    assert aside.where("StockCode is null").count() == 1
    assert aside.where("CustomerID = 'no country'").count() == 1


def test_silver_is_written_without_sorting_whole_months(spark):
    @F.udf("string")
    def open_files():
        return TaskContext.get().getLocalProperty(OPEN_FILES_CONF)

    rows = spark.range(0, 300, numPartitions=2).select("id", (F.col("id") % 25).alias("Month"), open_files().alias("open"))
    path = f"{fresh_dir()}/months"
    layers.write_table(rows, path, ["Month"], open_files=20)
    saved = spark.read.parquet(path)
    assert {r["open"] for r in saved.collect()} == {"20"}
    # Months beyond the open files are written too.
    assert saved.groupBy("Month").count().where("count = 12").count() == 25
    assert (spark.conf.get(OPEN_FILES_CONF) or "0") == "0"


def test_lines_stay_where_they_are_when_unkeyed_ones_are_split_off(spark):
    day, bare = dt.datetime(2011, 1, 3), "InvoiceNo string, StockCode string, InvoiceDate timestamp_ntz, CustomerID string, Country string"
    keyed = [("1", "a", day, "7", "France"), ("1", "a", day, "7", "France"), ("2", "b", day, "7", None), (None, "b", day, "", "")]
    unkeyed = [("3", None, day, "7", "France"), ("4", "a", None, "7", None), ("5", "a", day, "8", None), ("5", "a", day, "8", None),
               ("6", None, day, "8", "Spain"), ("7", "a", day, None, "France"), ("8", None, None, None, None)]
    split = cleaning.split_unkeyed(spark.createDataFrame(keyed + unkeyed, bare))
    for found, expected in zip(split, (keyed, unkeyed), strict=True):
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert [df.count() for df in cleaning.split_unkeyed(spark.createDataFrame([], bare))] == [0, 0]
