"""Thirteen hand-written invoice lines covering the cleaning and modelling edge cases.

The rows are made up for the tests; expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

RAW_SCHEMA = StructType([
    StructField("InvoiceNo", StringType()), StructField("StockCode", StringType()),
    StructField("Description", StringType()), StructField("Quantity", LongType()),
    StructField("InvoiceDate", TimestampNTZType()), StructField("UnitPrice", DoubleType()),
    StructField("CustomerID", StringType()), StructField("Country", StringType()),
    StructField("SourceFile", StringType()), StructField("LoadedAt", TimestampNTZType()),
])

LOADED = dt.datetime(2011, 1, 6, 1, 0)


def _t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


EDGE = [
    ("1001", "10", " red mug ", 2, _t("2010-12-31 08:00"), 2.50, "9", "France"),
    ("1001", "10", "RED MUG", 2, _t("2010-12-31 08:00"), 2.50, "9", "France"),        # repeat kept
    ("1001", "2", "tea tin", 1, _t("2010-12-31 08:00"), 4.00, "9", "France"),
    ("1002", "10", "blue mug", 4, _t("2011-01-02 23:59"), 2.50, "10", "Spain"),       # minority name
    ("1003", "2", "coffee tin", 3, _t("2011-01-03 00:00"), 4.00, "10", "Austria"),    # tied modes
    ("1003", "2A", "   ", 1, _t("2011-01-03 00:00"), 0.25, "10", None),               # blank name kept
    ("C1004", "10", "red mug", -2, _t("2011-01-05 09:00"), 2.50, "9", "France"),      # return
    ("1005", "10", "red mug", 0, _t("2011-01-05 09:00"), 2.50, "9", "France"),        # zero quantity
    ("1006", "2", "tea tin", 1, _t("2011-01-05 09:00"), 0.0, "9", "France"),          # zero price
    ("1007", "2", None, 1, _t("2011-01-05 09:00"), -1.0, None, "France"),             # three defects
    ("1008", "2", "tea tin", 1, _t("2011-01-05 09:00"), float("nan"), "9", "France"), # NaN price
    ("1009", "2", "tea tin", 1, _t("2011-01-05 09:00"), 4.00, None, "France"),        # no customer
    ("1010", "2", None, 1, _t("2011-01-05 09:00"), 4.00, "9", "France"),              # no description
]


def edge_lines(spark, rows=None):
    data = [r + ("edge.csv", LOADED) for r in (rows if rows is not None else EDGE)]
    return spark.createDataFrame(data, RAW_SCHEMA)
