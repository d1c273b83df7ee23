"""A record of the deliveries a job has processed, so that a run repeated after a stop skips them.

A delivery is all rows of a source file with the same landing time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.dimensions import broadcast_if_small
from tillroll.session import checkpoint

DELIVERY = ["SourceFile", "LoadedAt"]


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if nothing has been written at the path; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def unprocessed(landed: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """The deliveries among the landed rows that the ledger doesn't hold, each once."""
    deliveries = landed.select(*DELIVERY).distinct()
    return checkpoint(deliveries if ledger is None else deliveries.join(ledger.select(*DELIVERY), DELIVERY, "left_anti"))


def lines_of(landed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """All rows of some deliveries, with their columns as they are."""
    return landed.join(broadcast_if_small(deliveries.select(*DELIVERY)), DELIVERY, "left_semi").select(*landed.columns)
