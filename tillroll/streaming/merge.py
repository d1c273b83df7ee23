"""Streaming upsert of landed files into bronze: a file landing again replaces its earlier rows.

Arriving rows are appended, exactly once, to a delivery log (a Parquet file sink,
restartable from its checkpoint). Bronze is the log seen through
``merge_landed_files``: for every source file only its latest delivery counts,
so a redelivered file replaces the earlier copy whatever order batches ran in.
``compact_bronze`` writes that view out as a plain bronze table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.landed import merge_landed_files
from tillroll.streaming.sources import landed_lines_stream


def start_delivery_log(spark: SparkSession, landing_dir: str, log_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append every landed row to the delivery log, once."""
    writer = (landed_lines_stream(spark, landing_dir).writeStream.format("parquet").outputMode("append")
              .option("path", log_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_bronze(spark: SparkSession, log_dir: str) -> DataFrame:
    """Bronze as of the last committed batch: each file's latest delivery, all of its rows."""
    return merge_landed_files(spark.read.parquet(log_dir))


def compact_bronze(spark: SparkSession, log_dir: str, bronze_dir: str) -> None:
    """Materialise the current bronze view as a table, replacing the previous compaction."""
    current_bronze(spark, log_dir).write.mode("overwrite").parquet(bronze_dir)
