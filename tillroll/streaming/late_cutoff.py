"""Hourly revenue that closes each hour once the feed has moved on, dropping lines that land too late.

A line's lateness is how far its invoice time lies behind the latest invoice time
among lines that landed strictly before it. Lines later than ``allowed_lateness``
are dropped (and counted). An hour closes when an invoice time is at least
``allowed_lateness`` past the hour's end, not counting the lines of the newest delivery, as
more lines of that one may follow. It is emitted once at that point: no line counted
afterwards can belong to it. Between batches only the sums of open hours are kept.

The lateness is computed exactly inside each micro-batch: deliveries of the batch
are ordered by LoadedAt, and what landed in earlier batches is summarised by one
state row per batch. Every output is written under its batch id, so a restarted
query that replays a batch replaces that batch's rows instead of adding to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import hour_start, ntz_literal
from tillroll.functions.money import money_sum
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.dimensions import broadcast_if_small
from tillroll.session import checkpoint
from tillroll.streaming.sources import landed_lines_stream, write_batch

def _latest(*times: dt.datetime | None) -> dt.datetime | None:
    return max((t for t in times if t is not None), default=None)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class HourlyLateCutoff:
    """Folders of one hourly late-cutoff query: state, open hours, emitted hours."""

    def __init__(self, root: str, allowed_lateness: dt.timedelta = dt.timedelta(hours=72)):
        self.root = root.rstrip("/")
        self.allowed_lateness = allowed_lateness
        self.state_dir = f"{self.root}/state"
        self.open_dir = f"{self.root}/open"
        self.emitted_dir = f"{self.root}/emitted"

    def _prior(self, spark: SparkSession, batch_id: int):
        """What landed before this batch: overall max invoice time, and that of its last LoadedAt."""
        state = _read_or_none(spark, self.state_dir)
        if state is None:
            return None, None, None
        prior = state.where(F.col("batch_id") < batch_id)
        last = prior.agg(F.max("LastLoadedAt")).first()[0]
        if last is None:
            return None, None, None
        row = prior.agg(
            F.greatest(F.max("MaxBefore"), F.max("MaxAtLast")).alias("overall"),
            F.greatest(F.max("MaxBefore"), F.max(F.when(F.col("LastLoadedAt") < ntz_literal(last), F.col("MaxAtLast"))))
            .alias("before_last"),
        ).first()
        return last, row["overall"], row["before_last"]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delay_seconds = int(self.allowed_lateness.total_seconds())
        last, overall, before_last = self._prior(spark, batch_id)

        # One row per delivery time in this batch (bounded by the files per trigger).
        deliveries = batch.groupBy("LoadedAt").agg(F.max("InvoiceDate").alias("_max"))
        earlier = Window.orderBy("LoadedAt").rowsBetween(Window.unboundedPreceding, -1)
        prior_max = (F.when(ntz_literal(last).isNull(), F.lit(None))
                     .when(F.col("LoadedAt") > ntz_literal(last), ntz_literal(overall))
                     .otherwise(ntz_literal(before_last)))
        seen = deliveries.select("LoadedAt", F.greatest(F.max("_max").over(earlier), prior_max).alias("_seen"))
        lines = batch.join(broadcast_if_small(checkpoint(seen)), "LoadedAt")
        lateness = F.coalesce(F.timestamp_diff("SECOND", F.col("InvoiceDate"), F.col("_seen")), F.lit(0))
        late = lateness > F.lit(delay_seconds)
        sales = clean_sales(lines)

        batch_last = batch.agg(F.max("LoadedAt")).first()[0]
        at_last = F.col("LoadedAt") == ntz_literal(batch_last)
        max_before, max_at_last = batch.agg(F.max(F.when(~at_last, F.col("InvoiceDate"))),
                                            F.max(F.when(at_last, F.col("InvoiceDate")))).first()
        if last is None or batch_last is None or batch_last > last:
            settled = _latest(overall, max_before)
        else:
            settled = _latest(before_last, max_before, max_at_last if batch_last < last else None)

        hours = sales.where(~late).groupBy(hour_start(F.col("InvoiceDate")).alias("WindowStart")).agg(
            money_sum("Revenue").alias("Revenue"), F.count(F.lit(1)).alias("Lines"))
        still_open = self._open_hours(spark, batch_id - 1)
        if still_open is not None:
            hours = hours.unionByName(still_open).groupBy("WindowStart").agg(
                F.sum("Revenue").alias("Revenue"), F.sum("Lines").alias("Lines"))
        hours = checkpoint(hours)
        closed = F.lit(False)
        if settled is not None:
            closed = F.timestamp_add("HOUR", F.lit(1), F.col("WindowStart")) <= ntz_literal(settled - self.allowed_lateness)
        write_batch(hours.where(closed), self.emitted_dir, batch_id)
        write_batch(hours.where(~closed), self.open_dir, batch_id)

        # Written last: a batch counts as done once its state row exists.
        state_row = spark.createDataFrame(
            [(batch_last, max_before, max_at_last, sales.where(late).count())],
            "LastLoadedAt timestamp_ntz, MaxBefore timestamp_ntz, MaxAtLast timestamp_ntz, DroppedLines bigint")
        write_batch(state_row, self.state_dir, batch_id)

    def _open_hours(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Sums of the hours that were still open after a batch."""
        hours = _read_or_none(spark, self.open_dir)
        return None if hours is None else hours.where(F.col("batch_id") == batch_id).drop("batch_id")

    def start(self, spark: SparkSession, landing_dir: str, checkpoint_dir: str, files_per_trigger: int = 1000,
              available_now: bool = True) -> StreamingQuery:
        stream = landed_lines_stream(spark, landing_dir, files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def hourly_revenue(self, spark: SparkSession) -> DataFrame:
        """Every hour with a counted line: emitted (closed) hours and those still open."""
        done = spark.read.parquet(self.state_dir).agg(F.max("batch_id")).first()[0]
        parts = [self.emitted_hours(spark, done), self._open_hours(spark, done)]
        both = [p for p in parts if p is not None]
        return both[0] if len(both) == 1 else both[0].unionByName(both[1])

    def emitted_hours(self, spark: SparkSession, up_to_batch: int | None = None) -> DataFrame | None:
        """Closed hours as they were emitted, each once; None if no hour has closed yet."""
        hours = _read_or_none(spark, self.emitted_dir)
        if hours is None:
            return None
        if up_to_batch is not None:
            hours = hours.where(F.col("batch_id") <= up_to_batch)
        return hours.select("WindowStart", "Revenue", "Lines")

    def dropped_lines(self, spark: SparkSession) -> int:
        """Clean lines dropped for landing too late, over all committed batches."""
        return spark.read.parquet(self.state_dir).agg(F.sum("DroppedLines")).first()[0] or 0
