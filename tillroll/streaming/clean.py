"""Streaming bronze to silver: each landed line is cleaned once, exactly as in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import clean_sales
from tillroll.streaming.sources import landed_lines_stream


def start_clean_sales(spark: SparkSession, landing_dir: str, silver_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append cleaned lines to a Parquet silver folder.

    The file sink records committed files in its metadata log and the checkpoint
    records consumed input files, so a stopped query resumes where it left off with
    no line lost or written twice.
    """
    cleaned = clean_sales(landed_lines_stream(spark, landing_dir))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", silver_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The committed silver rows (the sink's metadata log hides files of unfinished batches)."""
    return spark.read.parquet(silver_dir)
