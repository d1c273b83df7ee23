"""Text helpers that keep to the meaning of Python's ``str.upper().strip()``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts (none lies above U+3000).
# Spark's trim() only removes the ASCII space, so tabs and no-break spaces need naming.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing stays."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def normalize_name(col: Column) -> Column:
    """Upper-case, then strip outer white space: a blank name becomes ''."""
    return strip_unicode_space(F.upper(col))


def sql_whitespace_literal() -> str:
    """The white space set as a SQL string literal, for the DuckDB test queries."""
    return "'" + UNICODE_WHITESPACE.replace("'", "''") + "'"
