"""Ready-to-run jobs over the raw feeds in a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import scratch_path
from tillroll.sources import export_csv, landed, workbooks
from tillroll.sources.layers import staged
from tillroll.sources.tables import read_invoice_lines, read_table


def ingest_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_csv.ingest_csv(read_table(spark, root, "export_lines"))


def quarantine_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return export_csv.quarantine_export_lines(read_table(spark, root, "export_lines"))


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.ingest_workbooks(read_table(spark, root, "sheet_cells"))


def merge_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed files into a new bronze table and return it."""
    work = scratch_path(spark, "landed-files")
    landed.merge_into_bronze(read_invoice_lines(spark, root), work)
    return landed.bronze_of_landed_files(spark, work)


def union_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Write one bronze table of all feeds and return it."""
    return staged(all_feeds(spark, root), "bronze-all-feeds")


def all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines, CSV exports and workbooks of a folder together, not yet stored."""
    return landed.union_raw_sources(read_invoice_lines(spark, root), ingest_csv(spark, root),
                                    ingest_workbooks(spark, root))
