"""CSV export lines (every field as text) to typed raw invoice lines, with a quarantine.

Parsing is column expressions only (regular expressions, ``try_`` casts and
``try_make_timestamp_ntz``): a field that does not parse becomes null instead of
failing the job, and ``quarantine_export_lines`` lists where that happened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import sql_whitespace_literal, strip_unicode_space
from tillroll.schemas import SOURCE_COLUMNS

# Field values that mean "no value" in the export.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN"]

TEXT_FIELDS = ["InvoiceNo", "StockCode", "Description", "Country"]
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
WHOLE_WITH_ZERO_DECIMAL = r"^([0-9]+)[.]0$"


def _absent(value: Column) -> Column:
    """Null, empty or a missing-value token."""
    return value.isNull() | value.isin(MISSING_TOKENS)


def _text(name: str) -> Column:
    """Text fields stay exactly as written unless they are missing."""
    c = F.col(name)
    return F.when(~_absent(c), c)


def _trimmed(name: str) -> Column:
    """Numeric, date and customer fields are read without their outer white space."""
    c = strip_unicode_space(F.col(name))
    return F.when(~_absent(c), c)


def parse_quantity(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_invoice_date(text: Column) -> Column:
    """M/D/YYYY H:MM to a timestamp; impossible dates and times (13th month, 25:61) give null."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_PATTERN, i).try_cast("int")

    stamp = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    return F.when(text.rlike(DATE_PATTERN) & (part(5) <= 59), stamp)


def parse_customer(text: Column) -> Column:
    """A whole number written as '12345.0' loses the '.0'; anything else stays as written."""
    return F.when(text.rlike(WHOLE_WITH_ZERO_DECIMAL), F.regexp_extract(text, WHOLE_WITH_ZERO_DECIMAL, 1)) \
        .otherwise(text)


def drop_stray_headers(lines: DataFrame) -> DataFrame:
    """Remove repeated header lines: all eight fields equal to the column names."""
    is_header = F.lit(True)
    for name in SOURCE_COLUMNS:
        is_header = is_header & (F.col(name) == F.lit(name))
    return lines.where(~F.coalesce(is_header, F.lit(False)))


#: Fields read of each record where no header's first line has more.
FEWEST_FIELDS = 64


def _widest_header(spark: SparkSession, path: str, pattern: str) -> int:
    """The largest number of fields that a file's first line can hold."""
    lines = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("id"), F.regexp_count("value", F.lit(",")).alias("commas"))
             .where("commas > 0"))
    first = lines.groupBy("file").agg(F.min_by("commas", F.struct("block", "id")).alias("commas"))
    return (first.agg(F.max("commas")).first()[0] or 0) + 1


def read_export_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """CSV export files as records of text: FileName, LineNumber and the eight fields.

    Fields are found by the names in each file's first record, so files may order their
    columns differently and hold others; a file without one of the eight fails. Quoted fields
    may hold commas and line breaks. LineNumber counts a file's records, its header being 1;
    blank lines don't count. Header records further down stay in, for ``ingest_csv`` to drop.
    """
    fields = [f"f{i}" for i in range(max(FEWEST_FIELDS, _widest_header(spark, path, pattern)))]
    # A file with quoted line breaks is read by one task, so ids run on without gaps within it.
    records = (spark.read.schema(", ".join(f"{f} string" for f in fields))
               .option("multiLine", True).option("escape", '"')
               .option("pathGlobFilter", pattern).option("recursiveFileLookup", True).csv(path)
               .select(F.col("_metadata.file_path").alias("FileName"), F.monotonically_increasing_id().alias("id"),
                       F.array(*fields).alias("fields")))
    headers = records.groupBy("FileName").agg(F.min("id").alias("header_id"), F.min_by("fields", "id").alias("names"))
    headers = headers.withColumn("names", F.transform("names", lambda name: F.btrim(name, F.lit(" \ufeff"))))

    def field(name: str) -> Column:
        place = F.array_position("names", name).cast("int")
        missing = F.raise_error(F.concat(F.lit(f"no column {name} in "), "FileName")).cast("string")
        return F.when(F.coalesce(place, F.lit(0)) > 0, F.get("fields", place - 1)).otherwise(missing).alias(name)
    return (records.join(headers, "FileName").where(F.col("id") > F.col("header_id"))
            .select("FileName", (F.col("id") - F.col("header_id") + 1).alias("LineNumber"), *map(field, SOURCE_COLUMNS)))


def ingest_csv(lines: DataFrame) -> DataFrame:
    """Typed raw lines keyed by FileName and LineNumber; unparseable fields become null."""
    body = drop_stray_headers(lines)
    return body.select(
        "FileName", "LineNumber",
        *[_text(c).alias(c) for c in ("InvoiceNo", "StockCode", "Description")],
        parse_quantity(_trimmed("Quantity")).alias("Quantity"),
        parse_invoice_date(_trimmed("InvoiceDate")).alias("InvoiceDate"),
        parse_price(_trimmed("UnitPrice")).alias("UnitPrice"),
        parse_customer(_trimmed("CustomerID")).alias("CustomerID"),
        _text("Country").alias("Country"),
    )


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """Lines with a field that is present but does not parse, naming the bad fields in order."""
    body = drop_stray_headers(lines)
    checks = [
        ("Quantity", parse_quantity),
        ("InvoiceDate", parse_invoice_date),
        ("UnitPrice", parse_price),
    ]
    flags = []
    for name, parse in checks:
        present = _trimmed(name)
        flags.append(F.when(present.isNotNull() & parse(present).isNull(), F.lit(name)))
    bad = F.array_compact(F.array(*flags))
    return (body.select("FileName", "LineNumber", bad.alias("BadFields"))
            .where(F.size("BadFields") > 0))


# Test queries over the same tables in DuckDB SQL.
_WS = sql_whitespace_literal()


def _sql_trimmed(name: str) -> str:
    return (f"CASE WHEN trim({name}, {_WS}) IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL "
            f"ELSE trim({name}, {_WS}) END")


def _sql_date(text: str) -> str:
    pat = r"'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$'"
    parts = [f"CAST(regexp_extract({text}, {pat}, {i}) AS INTEGER)" for i in range(1, 6)]
    return (f"CASE WHEN regexp_matches({text}, {pat}) THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', "
            f"{parts[2]}, {parts[0]}, {parts[1]}, {parts[3]}, {parts[4]}) AS TIMESTAMP) END")


_PARSED_EXPORT_SQL = f"""
SELECT *,
  {_sql_trimmed('Quantity')} AS q_text, {_sql_trimmed('InvoiceDate')} AS d_text,
  {_sql_trimmed('UnitPrice')} AS p_text, {_sql_trimmed('CustomerID')} AS c_text
FROM export_lines
WHERE NOT coalesce(InvoiceNo = 'InvoiceNo' AND StockCode = 'StockCode' AND Description = 'Description'
  AND Quantity = 'Quantity' AND InvoiceDate = 'InvoiceDate' AND UnitPrice = 'UnitPrice'
  AND CustomerID = 'CustomerID' AND Country = 'Country', false)
"""

_TYPED_EXPORT_SQL = f"""
SELECT *,
  CASE WHEN regexp_matches(q_text, '^[+-]?[0-9]+$') THEN TRY_CAST(q_text AS BIGINT) END AS q,
  {_sql_date('d_text')} AS d,
  CASE WHEN regexp_matches(p_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(p_text AS DOUBLE) END AS p
FROM ({_PARSED_EXPORT_SQL})
"""

INGEST_CSV_SQL = f"""
SELECT FileName, LineNumber,
  CASE WHEN InvoiceNo IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE InvoiceNo END AS InvoiceNo,
  CASE WHEN StockCode IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE StockCode END AS StockCode,
  CASE WHEN Description IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE Description END AS Description,
  q AS Quantity, d AS InvoiceDate, p AS UnitPrice,
  CASE WHEN regexp_matches(c_text, '^([0-9]+)[.]0$') THEN regexp_extract(c_text, '^([0-9]+)[.]0$', 1)
       ELSE c_text END AS CustomerID,
  CASE WHEN Country IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE Country END AS Country
FROM ({_TYPED_EXPORT_SQL})
"""

QUARANTINE_EXPORT_LINES_SQL = f"""
SELECT FileName, LineNumber,
  list_filter([CASE WHEN q_text IS NOT NULL AND q IS NULL THEN 'Quantity' END,
               CASE WHEN d_text IS NOT NULL AND d IS NULL THEN 'InvoiceDate' END,
               CASE WHEN p_text IS NOT NULL AND p IS NULL THEN 'UnitPrice' END], lambda x: x IS NOT NULL) AS BadFields
FROM ({_TYPED_EXPORT_SQL})
WHERE (q_text IS NOT NULL AND q IS NULL) OR (d_text IS NOT NULL AND d IS NULL) OR (p_text IS NOT NULL AND p IS NULL)
"""
