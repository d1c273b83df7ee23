"""Global numbering and running totals without sending every row to one task.

A bare ``Window.orderBy`` (no ``partitionBy``) moves the whole table into a single
task. Instead the rows are range-partitioned on the sort order, sorted within each
partition and materialised with a reliable checkpoint, so the sampled range bounds
are fixed once. Each partition then only needs the number of rows (and the totals)
of the partitions before it: one number per partition, set by the partition count
rather than by the data, which is brought to the driver and written into the plan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint

_PART = "_range_part"
_LOCAL = "_local_pos"


def _ranged(df: DataFrame, order_by: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort, then fix the layout with a checkpoint.

    Without an explicit partition count, adaptive execution may merge neighbouring
    range partitions of a small input; merged partitions stay in range order.
    ``monotonically_increasing_id`` is the partition index shifted left by 33 bits plus
    the row's position in the partition, so after the local sort it gives each row its
    position within its partition without a second shuffle.
    """
    spread = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    laid_out = (
        spread
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id()
                    - F.shiftleft(F.col(_PART).cast("long"), 33) + F.lit(1))
    )
    return checkpoint(laid_out)


def _prefix_offsets(sizes: dict[int, int]) -> tuple[list[int], int]:
    """Rows before each partition, and the total (partitions are numbered 0..max)."""
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    return offsets, running


def _lookup(values: list, index: Column) -> Column:
    """values[index] for a partition index, as a literal array held in the plan."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + F.lit(1))


def row_bytes(df: DataFrame) -> Column:
    """An upper estimate of a row's size: text in bytes, eight bytes for every other value."""
    parts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) if t == "string" else F.lit(8)
             for c, t in df.dtypes]
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total.cast("long")


class Numbered(NamedTuple):
    """A numbered table with its row count and estimated size in bytes."""

    frame: DataFrame
    rows: int
    size_bytes: int


def number_rows_counted(df: DataFrame, order_by: list[Column], name: str,
                        partitions: int | None = None) -> Numbered:
    """Add ``name`` = 1..N following ``order_by``; also return N and the table's size in bytes.

    ``order_by`` must order the rows totally (end it with a unique key); ties would
    make the numbering depend on the partitioning. Only per-partition row counts and
    byte sizes (two numbers per partition) reach the driver.
    """
    ranged = _ranged(df, order_by, partitions)
    stats = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"),
                                      F.sum(row_bytes(df)).alias("_bytes")).collect()
    offsets, total = _prefix_offsets({r[_PART]: r["_rows"] for r in stats})
    size = sum(r["_bytes"] or 0 for r in stats)
    numbered = ranged.withColumn(name, (_lookup(offsets, F.col(_PART)) + F.col(_LOCAL)).cast("long"))
    return Numbered(numbered.drop(_PART, _LOCAL), total, size)


def number_rows(df: DataFrame, order_by: list[Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by``, which must order the rows totally."""
    return number_rows_counted(df, order_by, name, partitions).frame


def rank_with_running_sum(df: DataFrame, order_by: list[Column], rank_name: str,
                          value: str, running_name: str, total_name: str | None = None,
                          partitions: int | None = None, before_name: str | None = None) -> DataFrame:
    """Add a 1..N rank and the running sum of ``value`` along ``order_by``.

    ``before_name`` adds the running sum of the row before (0 on the first), bit for bit as that row has it.

    Within a partition a window over the partition index gives the local running sum;
    the counts and totals of the partitions before it (one row per partition, brought
    to the driver) supply the offsets. The grand total is the last running sum itself, so
    the last share of it is exactly one.
    """
    ranged = _ranged(df, order_by, partitions)
    local_order = Window.partitionBy(_PART).orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_local_sum", F.sum(value).over(local_order))
    if before_name:
        previous = F.lag("_local_sum").over(Window.partitionBy(_PART).orderBy(*order_by))
        ranged = ranged.withColumn(before_name, previous)
    totals = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"),
                                       F.max_by("_local_sum", _LOCAL).alias("_total")).collect()
    row_offsets, _ = _prefix_offsets({r[_PART]: r["_rows"] for r in totals})
    sum_offsets, grand_total = _prefix_offsets({r[_PART]: r["_total"] or 0 for r in totals})
    value_type = dict(ranged.dtypes)[value]
    out = (ranged
           .withColumn(rank_name, (_lookup(row_offsets, F.col(_PART)) + F.col(_LOCAL)).cast("long"))
           .withColumn(running_name, (F.col("_local_sum") + _lookup(sum_offsets, F.col(_PART))).cast(value_type)))
    if before_name:
        earlier = F.coalesce(F.col(before_name), F.lit(0)) + _lookup(sum_offsets, F.col(_PART))
        out = out.withColumn(before_name, earlier.cast(value_type))
    if total_name:
        out = out.withColumn(total_name, F.lit(grand_total).cast(value_type))
    return out.drop(_PART, _LOCAL, "_local_sum")
