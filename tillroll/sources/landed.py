"""Landed files: keeping each file's latest delivery, and one bronze table from every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dimensions import broadcast_if_small
from tillroll.schemas import RAW_COLUMNS, SOURCE_COLUMNS, SOURCE_TYPES
from tillroll.session import checkpoint
from tillroll.sources.export_csv import INGEST_CSV_SQL
from tillroll.sources.layers import layer_path
from tillroll.sources.ledger import DELIVERY, lines_of, read_if_there, unprocessed
from tillroll.sources.workbooks import INGEST_WORKBOOKS_SQL


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """(SourceFile, LoadedAt) of the newest delivery of each file: one row per file."""
    return raw.groupBy("SourceFile").agg(F.max("LoadedAt").alias("LoadedAt"))


def merge_landed_files(raw: DataFrame) -> DataFrame:
    """Keep, for every source file, all rows of its latest delivery and nothing older.

    The latest delivery per file is found with a grouped max (partial aggregation on
    the map side, so a file holding many rows does not gather in one task), and the
    lines are then kept with a semi join on (SourceFile, LoadedAt). The result depends
    only on the set of deliveries, not on the order they are read in.
    """
    # One row per source file: materialised once, measured, then broadcast if small.
    latest = broadcast_if_small(checkpoint(latest_deliveries(raw)))
    return raw.join(latest, ["SourceFile", "LoadedAt"], "left_semi").select(*RAW_COLUMNS)


def merge_into_bronze(landed: DataFrame, root: str) -> None:
    """Bring the bronze table of landed files up to date: a file's latest delivery replaces its earlier rows.

    The table has one partition for each source file, and only partitions of files that landed anew are
    replaced. Processed deliveries are recorded afterwards, so a run that stops in between replaces the same
    partitions again with the same rows. ``landed`` may hold recorded deliveries; they are skipped.
    """
    spark = landed.sparkSession
    ledger = read_if_there(spark, layer_path(root, "bronze", "deliveries"))
    new = unprocessed(landed, ledger)
    if new.isEmpty():
        return
    latest = latest_deliveries(new if ledger is None else new.unionByName(ledger.select(*DELIVERY)))
    rows = lines_of(landed, new.join(latest, DELIVERY, "left_semi")).select(*RAW_COLUMNS, F.sha2("SourceFile", 256).alias("File"))
    (rows.hint("rebalance", F.col("File")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("File")
     .parquet(layer_path(root, "bronze", "landed_files")))
    new.write.mode("append").parquet(layer_path(root, "bronze", "deliveries"))


def bronze_of_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table that ``merge_into_bronze`` keeps."""
    return spark.read.parquet(layer_path(root, "bronze", "landed_files")).select(*RAW_COLUMNS)


def _as_bronze(df: DataFrame, source: str, origin: str) -> DataFrame:
    typed = [F.col(c).cast(t).alias(c) for c, t in SOURCE_TYPES.items()]
    return df.select(*typed, F.lit(source).alias("Source"), F.col(origin).alias("Origin"))


def union_raw_sources(landed: DataFrame, csv_lines: DataFrame, workbook_lines: DataFrame) -> DataFrame:
    """All three feeds as one bronze table, labelled by feed and origin file; nothing de-duplicated."""
    return (_as_bronze(landed, "landed", "SourceFile")
            .unionByName(_as_bronze(csv_lines, "csv", "FileName"))
            .unionByName(_as_bronze(workbook_lines, "workbook", "Workbook")))


# Test queries over the same tables in DuckDB SQL.
MERGE_LANDED_FILES_SQL = """
SELECT i.* FROM invoice_lines i
JOIN (SELECT SourceFile, max(LoadedAt) AS LoadedAt FROM invoice_lines GROUP BY SourceFile) l
  ON i.SourceFile = l.SourceFile AND i.LoadedAt = l.LoadedAt
"""

_COLS = ", ".join(SOURCE_COLUMNS)

UNION_RAW_SOURCES_SQL = f"""
SELECT {_COLS}, 'landed' AS Source, SourceFile AS Origin FROM invoice_lines
UNION ALL SELECT {_COLS}, 'csv', FileName FROM ({INGEST_CSV_SQL})
UNION ALL SELECT {_COLS}, 'workbook', Workbook FROM ({INGEST_WORKBOOKS_SQL})
"""
