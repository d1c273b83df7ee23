"""Choosing how a table reaches a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of a few numbers a row are sent to all tasks up to this size, and shuffled beyond it.
BROADCAST_ROWS = 1_000_000


def small(table: DataFrame) -> DataFrame:
    """The (materialised) table, marked for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
