"""A gold star that grows by newly landed lines instead of being rebuilt.

Each run adds a build: the fact rows of the lines that are new, and the dimensions as they are from then
on. A build counts once its row is in ``published``, which is written last, so a run that stops before
leaves the star as it was and can simply be repeated. How often each product had which description, and
each customer which country, is stored with the build; the commonest one is found from those counts
without reading old lines again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_columns, date_key, ntz_literal
from tillroll.operators import dimensions, quality
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.dimensions import Star, broadcast_if_small
from tillroll.operators.numbering import number_rows
from tillroll.schemas import DIM_CUSTOMER_COLUMNS, DIM_DATE_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS
from tillroll.session import scratch_path
from tillroll.sources.layers import layer_path, read_table, write_table
from tillroll.sources.ledger import lines_of, read_if_there, unprocessed
from tillroll.sources.tables import read_invoice_lines

LAYER = "growing_gold"
GROWN_COLUMNS = ["InvoiceNo", "DateKey", "ProductKey", "StockCode", "Description", "CustomerKey", "CustomerID",
                 "Country", "Quantity", "UnitPrice", "Revenue"]


class GrowingGold:
    """The builds of a growing star under a root folder. Only one run may write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        published = read_if_there(spark, layer_path(root, LAYER, "published"))
        #: Names of the published builds, oldest first: one a run.
        self.builds = [] if published is None else [r["Build"] for r in published.orderBy("Number").collect()]

    def path(self, build: str, table: str) -> str:
        return layer_path(self.root, f"{LAYER}/{build}", table)

    def last(self, table: str) -> DataFrame | None:
        """A table that each build holds as a whole, as of the last build."""
        return read_table(self.spark, self.path(self.builds[-1], table)) if self.builds else None

    def all(self, table: str) -> DataFrame | None:
        """A table that each build adds to, over all builds."""
        return self.spark.read.parquet(*[self.path(b, table) for b in self.builds]) if self.builds else None

    def star(self) -> Star:
        """The four tables as of the last build."""
        if not self.builds:
            raise ValueError("no build has been published yet")
        return Star(self.all("fact_sales").select(*FACT_COLUMNS), self.last("dim_product"), self.last("dim_customer"),
                    self.last("dim_date"))

    def publish(self, build: str) -> None:
        row = self.spark.range(1).select(F.lit(len(self.builds)).alias("Number"), F.lit(build).alias("Build"))
        row.coalesce(1).write.mode("append").parquet(layer_path(self.root, LAYER, "published"))
        self.builds.append(build)


def add_counts(before: DataFrame | None, silver: DataFrame, key: str, value: str) -> DataFrame:
    """How many lines so far hold each value (null included) of each key."""
    new = silver.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("Lines"))
    both = new if before is None else new.unionByName(before)
    return both.groupBy(key, value).agg(F.sum("Lines").alias("Lines"))


def _dimension(counts: DataFrame, before: DataFrame | None, columns: list[str]) -> DataFrame:
    """One row a natural key with its commonest value. Known keys keep their number, new ones get the next."""
    number, natural, value = columns
    # A known value goes before a missing one; the smallest wins a tie.
    best = F.min(F.struct(F.col(value).isNull().alias("missing"), (-F.col("Lines")).alias("lines"), value))
    named = counts.groupBy(natural).agg(best.alias("_best")).select(natural, F.col(f"_best.{value}").alias(value))
    if before is None:
        return number_rows(named, [F.col(natural).asc()], number).select(*columns)
    known = before.select(natural, number)
    top = known.agg(F.max(number)).first()[0] or 0
    new = number_rows(named.join(known, natural, "left_anti"), [F.col(natural).asc()], "_n")
    return (named.join(known, natural).select(*columns)
            .unionByName(new.withColumn(number, F.col("_n") + F.lit(top)).select(*columns)))


def _calendar(silver: DataFrame, before: DataFrame | None) -> DataFrame:
    """Every day from the first to the last sale so far."""
    first, last = dimensions.sales_date_bounds(silver)
    if before is not None:
        old = before.agg(F.min("Date").alias("first"), F.max("Date").alias("last")).first()
        first, last = min(first, old["first"]), max(last, old["last"])
    days = dimensions.date_spine(silver.sparkSession, first, last)
    return days.withColumn("DateKey", date_key(F.col("Date"))).withColumns(calendar_columns("Date")).select(*DIM_DATE_COLUMNS)


def update_gold(spark: SparkSession, landed: DataFrame, root: str) -> bool:
    """Add the deliveries among ``landed`` that gold doesn't have yet; returns whether there was anything to add.

    ``landed`` may hold processed deliveries again; they are skipped. Raises ``CheckFailed``, and changes
    nothing, when the star would fail its checks. Deliveries without a single valid sale add nothing
    and are looked at again next time.
    """
    gold = GrowingGold(spark, root)
    new = unprocessed(landed, gold.all("deliveries"))
    if new.isEmpty():
        return False
    build = f"build-{uuid.uuid4().hex[:12]}"

    def saved(df: DataFrame, table: str) -> DataFrame:
        write_table(df, gold.path(build, table))
        return read_table(spark, gold.path(build, table), df.columns)

    silver = saved(clean_sales(lines_of(landed, new)), "silver")
    if silver.isEmpty():
        return False
    saved(new, "deliveries")
    names = saved(add_counts(gold.last("product_names"), silver, "StockCode", "Description"), "product_names")
    countries = saved(add_counts(gold.last("customer_countries"), silver, "CustomerID", "Country"), "customer_countries")
    products = saved(_dimension(names, gold.last("dim_product"), DIM_PRODUCT_COLUMNS), "dim_product")
    customers = saved(_dimension(countries, gold.last("dim_customer"), DIM_CUSTOMER_COLUMNS), "dim_customer")
    calendar = saved(_calendar(silver, gold.last("dim_date")), "dim_date")
    fact = saved(dimensions.fact_sales(silver, products, customers), "fact_sales")
    quality.raise_on_failure(quality.validate_star(silver, Star(fact, products, customers, calendar)), "validate_star")
    gold.publish(build)
    return True


def grown_sales(star: Star) -> DataFrame:
    """Every fact row with its product's and customer's attributes."""
    return (star.fact_sales.join(broadcast_if_small(star.dim_product), "ProductKey", "left")
            .join(broadcast_if_small(star.dim_customer), "CustomerKey", "left").select(*GROWN_COLUMNS))


def update_gold_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Build a star from the landed lines in ``folder`` in one run for each year they landed in."""
    lines = read_invoice_lines(spark, folder)
    root = scratch_path(spark, "growing-gold")
    years = sorted(r[0] for r in lines.select(F.year("LoadedAt")).distinct().collect())
    for year in years:
        start, end = (ntz_literal(dt.datetime(y, 1, 1)) for y in (year, year + 1))
        update_gold(spark, lines.where((F.col("LoadedAt") >= start) & (F.col("LoadedAt") < end)), root)
    return grown_sales(GrowingGold(spark, root).star())


# Test query over the same tables in DuckDB SQL: the whole table's star, without its key numbers.
GROWN_SALES_SQL = f"""
SELECT InvoiceNo, DateKey, StockCode, Description, CustomerID, Country, Quantity, UnitPrice, Revenue
FROM ({dimensions.SALES_ANALYSIS_SQL})
"""
