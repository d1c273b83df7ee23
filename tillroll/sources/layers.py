"""Parquet layers: bronze, silver, gold and analysis tables under one root folder.

Every write replaces the previous run's table at that path, so re-running a job
gives the same tables instead of adding to them. Gold is replaced by switching to a new
build, because its four tables belong together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dimensions import Star
from tillroll.schemas import GOLD_TABLES
from tillroll.session import OPEN_FILES_CONF, scratch_path, setting


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, open_files: int = 60) -> None:
    """Replace the table at ``path``.

    A task writes up to ``open_files`` partitions side by side, as its rows come. Only rows of further
    partitions are sorted, which takes memory and disk for whole rows.
    """
    writer = df.write.mode("overwrite")
    if not partition_by:
        writer.parquet(path)
        return
    with setting(df.sparkSession, OPEN_FILES_CONF, str(open_files)):
        writer.partitionBy(*partition_by).parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a layer table; ``columns`` restores the stored order after partition columns moved last."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def staged(df: DataFrame, name: str) -> DataFrame:
    """Compute a table once: written to the shared scratch folder and read back in the same order each time."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path, df.columns)


def write_bronze(raw: DataFrame, root: str) -> str:
    """Raw rows unchanged."""
    path = layer_path(root, "bronze", "invoice_lines")
    write_table(raw, path)
    return path


def write_silver(sales: DataFrame, root: str, table: str = "sales") -> str:
    """Silver partitioned by year and month, so reports over a period read only its files."""
    path = layer_path(root, "silver", table)
    write_table(sales, path, ["Year", "Month"])
    return path


def sorted_for_publish(star: Star, partitions: int | None = None) -> dict[str, DataFrame]:
    """Dimensions ordered by key; the fact range-partitioned and sorted by (DateKey, InvoiceNo).

    Range partitioning spreads one busy day over several files by invoice, and the
    sorted files let readers skip row groups by date. Rows equal in (DateKey, InvoiceNo)
    may come in any order, so the row's position in its input split is added as a last
    range key: one huge invoice, or a mass of identical repeated lines, is then cut
    across several files instead of landing in one task. The fact should be a stored table, as
    a retried task must find its rows in the same positions.
    """
    n = partitions or int(star.fact_sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["DateKey", "InvoiceNo"]
    fact = (star.fact_sales.withColumn("_spread", F.monotonically_increasing_id())
            .repartitionByRange(n, *order, "_spread").sortWithinPartitions(*order).drop("_spread"))
    return {
        "dim_product": star.dim_product.orderBy("ProductKey"),
        "dim_customer": star.dim_customer.orderBy("CustomerKey"),
        "dim_date": star.dim_date.orderBy("DateKey"),
        "fact_sales": fact,
    }


def publish(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write the gold tables as one unit: readers see all of them or none.

    Each build gets a folder of its own, and only then a row in ``gold/published`` that names
    it. A run that stops before that leaves the earlier build in place.
    """
    spark = next(iter(tables.values())).sparkSession
    build = f"build-{uuid.uuid4().hex[:12]}"
    paths = {name: layer_path(root, f"gold/{build}", name) for name in tables}
    for name, df in tables.items():
        write_table(df, paths[name])
    row = spark.range(1).select(F.current_timestamp().alias("PublishedAt"), F.lit(build).alias("Build"))
    row.coalesce(1).write.mode("append").parquet(layer_path(root, "gold", "published"))
    return paths


def write_gold(star: Star, root: str) -> dict[str, str]:
    return publish(sorted_for_publish(star), root)


def gold_path(spark: SparkSession, root: str, table: str) -> str:
    """Where a table of the build published last lies."""
    last = spark.read.parquet(layer_path(root, "gold", "published")).agg(F.max_by("Build", "PublishedAt")).first()[0]
    return layer_path(root, f"gold/{last}", table)


def read_gold(spark: SparkSession, root: str) -> Star:
    """The four gold tables of one build, scanned lazily with their stored column order."""
    folder = gold_path(spark, root, "")
    tables = {name: read_table(spark, f"{folder}{name}", cols) for name, cols in GOLD_TABLES.items()}
    return Star(tables["fact_sales"], tables["dim_product"], tables["dim_customer"], tables["dim_date"])


def table_sizes(tables: dict[str, DataFrame]) -> list[tuple[str, int, int]]:
    """(name, rows, columns) of each table."""
    return [(name, df.count(), len(df.columns)) for name, df in tables.items()]
