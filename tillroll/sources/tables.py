"""Reading the landing tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import SOURCE_TYPES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table lazily; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def conform_source(df: DataFrame) -> DataFrame:
    """Cast the eight source columns to their declared types, matched by name.

    Missing source columns are an error; extra columns ride along unchanged after them.
    """
    missing = [c for c in SOURCE_TYPES if c not in df.columns]
    if missing:
        raise ValueError(f"raw lines lack the columns {missing}")
    typed = [df[c].cast(t).alias(c) for c, t in SOURCE_TYPES.items()]
    extras = [df[c] for c in df.columns if c not in SOURCE_TYPES]
    return df.select(*typed, *extras)


def read_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed invoice lines with the source schema applied by column name."""
    return conform_source(read_table(spark, root, "invoice_lines"))
