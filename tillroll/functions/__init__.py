"""Column-level helpers: text normalisation, calendar attributes and exact money sums."""

from tillroll.functions.calendar import calendar_columns, date_key, month_name, weekday_name, weekday_number, year_month
from tillroll.functions.money import money_sum, sql_money_sum
from tillroll.functions.text import UNICODE_WHITESPACE, normalize_name, strip_unicode_space

__all__ = [
    "UNICODE_WHITESPACE", "calendar_columns", "date_key", "money_sum", 
    "month_name", "normalize_name", "sql_money_sum", "strip_unicode_space",
    "weekday_name", "weekday_number", "year_month",
]
