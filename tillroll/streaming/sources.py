"""Streams of landed invoice lines: Parquet files arriving in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

LANDED_SCHEMA = StructType([
    StructField("InvoiceNo", StringType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", LongType()),
    StructField("InvoiceDate", TimestampNTZType()),
    StructField("UnitPrice", DoubleType()),
    StructField("CustomerID", StringType()),
    StructField("Country", StringType()),
    StructField("SourceFile", StringType()),
    StructField("LoadedAt", TimestampNTZType()),
])


def landed_lines_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files in ``landing_dir`` as a stream, oldest file first, with a fixed schema."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing an earlier attempt of that batch.

    A restarted query replays an unfinished batch with the same id and the same rows, so
    replacing that batch's partition (and nothing else) makes the output exactly-once.
    """
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
