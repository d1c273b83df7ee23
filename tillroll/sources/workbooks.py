"""Workbook cells (one row per non-empty cell) to typed raw invoice lines.

Only the first sheet of each workbook counts, and its first row names the
columns, in any order. Cells are matched to header names with a join on
(workbook, column number) and folded into one row per sheet row with a
conditional aggregation, so the work spreads over rows, not over workbooks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dimensions import broadcast_if_small
from tillroll.schemas import SOURCE_COLUMNS
from tillroll.session import checkpoint

# Cell texts that mean "no value", as a spreadsheet reader treats them.
MISSING_TEXTS = ["", "NA", "N/A", "NULL", "NaN"]

TEXT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "CustomerID", "Country"]

# Spreadsheet day serials count from 1899-12-30; serial 25569 is 1970-01-01.
UNIX_EPOCH_SERIAL = 25569
SECONDS_PER_DAY = 86400


def serial_to_timestamp(serial: Column) -> Column:
    """A day serial (fraction = time of day) as a timestamp, rounded to the nearest second."""
    seconds = F.round((serial - F.lit(UNIX_EPOCH_SERIAL)) * F.lit(SECONDS_PER_DAY)).cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch)


def _number_as_text(num: Column) -> Column:
    """Whole numbers print without a decimal part (17850, not 17850.0)."""
    whole = num == F.floor(num)
    return F.when(whole, num.cast("decimal(38,0)").cast("string")).otherwise(num.cast("string"))


def _cell_text(cell_type: Column, text: Column, num: Column) -> Column:
    value = (F.when(cell_type == "s", text)
             .when(cell_type == "n", _number_as_text(num))
             .when(cell_type == "d", F.date_format(serial_to_timestamp(num), "yyyy-MM-dd HH:mm:ss")))
    return F.when(~value.isin(MISSING_TEXTS), value)


def _cell_number(cell_type: Column, text: Column, num: Column) -> Column:
    return (F.when(cell_type.isin("n", "d"), num)
            .when(cell_type == "s", F.when(~text.isin(MISSING_TEXTS), text.try_cast("double"))))


def first_sheet_header(cells: DataFrame) -> DataFrame:
    """(Workbook, ColNum, ColumnName) for the source columns named in row 1 of the first sheet."""
    return (cells.where((F.col("SheetIndex") == 0) & (F.col("RowNum") == 1) & (F.col("CellType") == "s"))
            .where(F.col("TextValue").isin(SOURCE_COLUMNS))
            .select("Workbook", "ColNum", F.col("TextValue").alias("ColumnName"))
            .dropDuplicates(["Workbook", "ColNum"]))


def ingest_workbooks(cells: DataFrame) -> DataFrame:
    """Typed raw lines, one per row after the header of each workbook's first sheet."""
    body = cells.where((F.col("SheetIndex") == 0) & (F.col("RowNum") > 1)) \
        .select("Workbook", "RowNum", "ColNum", "CellType", "TextValue", "NumValue")
    # A few cells per workbook: materialised once, measured, then broadcast if small.
    header = broadcast_if_small(checkpoint(first_sheet_header(cells)))
    named = body.join(header, ["Workbook", "ColNum"], "left")
    t, txt, num = F.col("CellType"), F.col("TextValue"), F.col("NumValue")
    as_text = _cell_text(t, txt, num)
    as_number = _cell_number(t, txt, num)

    def pick(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("ColumnName") == name, value)).alias(name)

    rows = named.groupBy("Workbook", "RowNum").agg(
        *[pick(c, as_text) for c in TEXT_COLUMNS],
        pick("Quantity", as_number),
        pick("InvoiceDate", F.when(t.isin("n", "d"), num)),
        pick("UnitPrice", F.when(t != "e", as_number)),
    )
    return rows.select(
        "Workbook", F.col("RowNum").cast("int").alias("RowNum"),
        "InvoiceNo", "StockCode", "Description",
        F.col("Quantity").try_cast("bigint").alias("Quantity"),
        serial_to_timestamp(F.col("InvoiceDate")).alias("InvoiceDate"),
        F.col("UnitPrice").cast("double").alias("UnitPrice"),
        "CustomerID", "Country",
    )


# Test query over the same tables in DuckDB SQL.
INGEST_WORKBOOKS_SQL = """
WITH h AS (
  SELECT DISTINCT Workbook, ColNum, TextValue AS ColumnName FROM sheet_cells
  WHERE SheetIndex = 0 AND RowNum = 1 AND CellType = 's'
    AND TextValue IN ('InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
                      'CustomerID', 'Country')),
c AS (
  SELECT b.Workbook, b.RowNum, h.ColumnName, b.CellType,
    CASE WHEN b.CellType = 's' THEN b.TextValue
         WHEN b.CellType = 'n' THEN CASE WHEN b.NumValue = floor(b.NumValue)
                                         THEN CAST(CAST(b.NumValue AS HUGEINT) AS VARCHAR)
                                         ELSE CAST(b.NumValue AS VARCHAR) END
         WHEN b.CellType = 'd' THEN strftime(TIMESTAMP '1970-01-01' +
                   to_seconds(CAST(round((b.NumValue - 25569) * 86400) AS BIGINT)), '%Y-%m-%d %H:%M:%S')
    END AS t,
    CASE WHEN b.CellType IN ('n', 'd') THEN b.NumValue
         WHEN b.CellType = 's' AND b.TextValue NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN')
         THEN TRY_CAST(b.TextValue AS DOUBLE) END AS x
  FROM sheet_cells b LEFT JOIN h ON b.Workbook = h.Workbook AND b.ColNum = h.ColNum
  WHERE b.SheetIndex = 0 AND b.RowNum > 1),
v AS (SELECT *, CASE WHEN t IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE t END AS tv FROM c)
SELECT Workbook, CAST(RowNum AS INTEGER) AS RowNum,
  max(tv) FILTER (WHERE ColumnName = 'InvoiceNo') AS InvoiceNo,
  max(tv) FILTER (WHERE ColumnName = 'StockCode') AS StockCode,
  max(tv) FILTER (WHERE ColumnName = 'Description') AS Description,
  TRY_CAST(max(x) FILTER (WHERE ColumnName = 'Quantity') AS BIGINT) AS Quantity,
  TIMESTAMP '1970-01-01' + to_seconds(CAST(round((max(x) FILTER (WHERE ColumnName = 'InvoiceDate'
                                      AND CellType IN ('n', 'd')) - 25569) * 86400) AS BIGINT)) AS InvoiceDate,
  CAST(max(x) FILTER (WHERE ColumnName = 'UnitPrice' AND CellType <> 'e') AS DOUBLE) AS UnitPrice,
  max(tv) FILTER (WHERE ColumnName = 'CustomerID') AS CustomerID,
  max(tv) FILTER (WHERE ColumnName = 'Country') AS Country
FROM v GROUP BY Workbook, RowNum
"""
