"""Hand on each invoice once, when no further line of it has landed for a while.

Lines are summed per invoice and delivery inside each task before they are shuffled, so an
invoice with a large share of all lines sends few rows. Spark's state store keeps the sums
of every open invoice, and an event-time timer fires once the feed has moved on by the quiet period.
The feed's time is the latest LoadedAt of any line, also of lines that cleaning drops.

Invoices are followed in groups, by a hash of their number: one call of the state function takes
the new deliveries of a whole group as one table, as a call for each invoice costs far more than its sums.

A line that lands more than the quiet period after its invoice's previous line is late, and so is every
later line of that invoice. Late lines never change an invoice; their sums are kept apart.
An invoice that was handed on leaves its number in the state, to know its late lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.functions.calendar import ntz_literal
from tillroll.functions.money import PLACES, digits, total_of
from tillroll.operators.cleaning import valid_sale
from tillroll.streaming.sources import landed_lines_stream, write_batch

QUIET = dt.timedelta(hours=24)
_DIGITS = [f"d{i}" for i in range(len(PLACES))]
_SUMS = ["Lines", "Units", *_DIGITS]
_SUM_TYPES = ", ".join(f"{name} long" for name in _SUMS)
_DELIVERY = f"InvoiceNo string, Loaded long, {_SUM_TYPES}"
_OPEN = ["First", "Last", *_SUMS]
_STATE = f"Done array<string>, InvoiceNo array<string>, {', '.join(f'{name} array<long>' for name in _OPEN)}"
_RESULT = f"InvoiceNo string, Late boolean, First long, Last long, {_SUM_TYPES}"


def _per_delivery(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per invoice and delivery of each batch; LoadedAt as microseconds."""
    for batch in batches:
        loaded = batch.column("LoadedAt").cast(pa.int64())
        table = pa.table([batch.column("InvoiceNo"), loaded, *(batch.column(name) for name in _SUMS)],
                         names=["InvoiceNo", "Loaded", *_SUMS])
        sums = table.group_by(["InvoiceNo", "Loaded"]).aggregate([(name, "sum") for name in _SUMS])
        columns = ["InvoiceNo", "Loaded", *(f"{name}_sum" for name in _SUMS)]
        yield from sums.select(columns).rename_columns(["InvoiceNo", "Loaded", *_SUMS]).to_batches()


def _follow(quiet: int):
    """The state function: adds new deliveries to a group's open invoices and hands on those that are complete."""
    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        done, numbers, *values = state.get if state.exists else ([], [], *[[]] * len(_OPEN))
        rows = pd.DataFrame({"InvoiceNo": pd.Series(numbers, dtype=object),
                             **{name: np.array(column, dtype="int64") for name, column in zip(_OPEN, values, strict=True)}})
        if not state.hasTimedOut:
            new = pd.concat(chunks).groupby(["InvoiceNo", "Loaded"], as_index=False)[_SUMS].sum()
            new = new.rename(columns={"Loaded": "Last"}).assign(First=lambda d: d["Last"])
            rows = pd.concat([rows, new[rows.columns]]) if len(rows) else new[rows.columns]
        rows = rows.sort_values(["InvoiceNo", "Last"], ignore_index=True)
        # An invoice ends at its first gap; whatever comes after that is late.
        same = rows["InvoiceNo"] == rows["InvoiceNo"].shift()
        gap = same & (rows["Last"].diff() > quiet)
        late = rows["InvoiceNo"].isin(done) | gap.groupby(rows["InvoiceNo"]).cummax()
        on_time = rows[~late].groupby("InvoiceNo")
        sums = on_time[_SUMS].sum().assign(First=on_time["First"].min(), Last=on_time["Last"].max()).reset_index()
        complete = sums["InvoiceNo"].isin(rows["InvoiceNo"][gap]) | (sums["Last"] // 1000 < state.getCurrentWatermarkMs())

        still = sums[~complete]
        state.update(([*done, *sums["InvoiceNo"][complete]], still["InvoiceNo"].tolist(), *(still[name].tolist() for name in _OPEN)))
        if len(still):
            state.setTimeoutTimestamp(int(still["Last"].min()) // 1000)
        out = pd.concat([sums[complete].assign(Late=False), rows[late].assign(Late=True)])
        if len(out):
            yield out[["InvoiceNo", "Late", *_OPEN]]
    return step


def _time(micros: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), ntz_literal(dt.datetime(1970, 1, 1)))


class CompleteInvoices:
    """Folders of one query: complete invoices, and the sums of late lines per invoice and delivery.

    Lines must land in the order of LoadedAt; a line that lags the feed by more than ``quiet`` is not
    read. Lines without LoadedAt or InvoiceNo belong to no invoice. Times are compared to the millisecond.
    ``groups`` is how many groups the invoices are followed in; a query keeps it over its restarts. A batch
    rewrites the state of each group it touches, so more groups suit many small batches over a long history.
    """

    def __init__(self, root: str, quiet: dt.timedelta = QUIET, groups: int = 512):
        self.quiet = quiet
        self.groups = groups
        self.complete_dir = f"{root.rstrip('/')}/complete"
        self.late_dir = f"{root.rstrip('/')}/late"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            found = batch.select("InvoiceNo", "Late", _time("First").alias("FirstLoadedAt"), _time("Last").alias("LastLoadedAt"),
                                 "Lines", "Units", total_of([F.col(d) for d in _DIGITS]).alias("Revenue"))
            write_batch(found.where("not Late").drop("Late"), self.complete_dir, batch_id)
            write_batch(found.where("Late").select("InvoiceNo", F.col("FirstLoadedAt").alias("LoadedAt"), "Lines", "Units",
                                                   "Revenue"), self.late_dir, batch_id)
        finally:
            batch.unpersist()

    def start(self, spark: SparkSession, landing_dir: str, checkpoint_dir: str, files_per_trigger: int = 1000,
              available_now: bool = True) -> StreamingQuery:
        """Take in what has landed since the last run; ``available_now`` stops after that."""
        kept = valid_sale() & F.col("InvoiceNo").isNotNull()
        measures = [F.lit(1).cast("long"), F.col("Quantity"), *digits(F.when(kept, F.col("Quantity") * F.col("UnitPrice")))]
        lines = landed_lines_stream(spark, landing_dir, files_per_trigger).where("LoadedAt is not null").select(
            F.when(kept, F.col("InvoiceNo")).alias("InvoiceNo"), "LoadedAt",
            *[F.when(kept, m).otherwise(0).alias(name) for name, m in zip(_SUMS, measures, strict=True)])
        # Dropped lines stay as rows without InvoiceNo, as they move the feed's time.
        deliveries = (lines.mapInArrow(_per_delivery, _DELIVERY).withColumn("Landed", F.timestamp_micros("Loaded"))
                      .withWatermark("Landed", f"{int(self.quiet.total_seconds())} seconds"))
        group = F.when(F.col("InvoiceNo").isNotNull(), F.pmod(F.xxhash64("InvoiceNo"), F.lit(self.groups)))
        invoices = deliveries.withColumn("Group", group).groupBy("Group").applyInPandasWithState(
            _follow(int(self.quiet.total_seconds() * 1_000_000)), _RESULT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
        writer = invoices.writeStream.foreachBatch(self._write).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def complete(self, spark: SparkSession) -> DataFrame:
        """Every invoice handed on so far, one row each."""
        return spark.read.parquet(self.complete_dir).drop("batch_id")

    def late_lines(self, spark: SparkSession) -> DataFrame:
        """Lines, units and revenue that landed too late, per invoice and delivery."""
        return (spark.read.parquet(self.late_dir).groupBy("InvoiceNo", "LoadedAt")
                .agg(*[F.sum(c).alias(c) for c in ("Lines", "Units", "Revenue")]))
