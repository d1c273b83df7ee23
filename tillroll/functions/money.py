"""Sums of money that come out the same however rows are ordered or spread over tasks.

Adding doubles rounds after every step, so the order of rows shows in the last bits. Here each amount
is first cut into whole digits of 24 bits at fixed places. Sums of whole numbers are exact, and only the
few digit sums of a group are put together as doubles, always in the same order.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

DIGIT_BITS = 24
#: Powers of two of the digits' places. The last digit has no upper limit. Parts of an amount below the
#: first place (2e-22) are left out; an amount from 2e-6 has none.
PLACES = (-72, -48, -24, 0, 24)
#: Places for exact totals: amounts from 1e-27 have no part below the first.
EXACT_PLACES = (-144, -120, -96, *PLACES)


def digits(amount: Column | str, places: tuple[int, ...] = PLACES) -> list[Column]:
    """One amount's digit at each place, as whole numbers. An amount that is NaN or infinite is an error."""
    value = F.col(amount) if isinstance(amount, str) else amount
    value = value.cast("double")
    lower = [value * F.lit(2.0 ** -p) % F.lit(2.0 ** DIGIT_BITS) for p in places[:-1]]
    return [digit.cast("long") for digit in [*lower, value * F.lit(2.0 ** -places[-1])]]


def digit_sums(amount: Column | str, places: tuple[int, ...] = PLACES) -> list[Column]:
    """The sum of the amounts' digits at each place; null over no rows. More than 5e11 rows of full digits are an error."""
    return [F.sum(digit) for digit in digits(amount, places)]


def total_of(sums: list[Column]) -> Column:
    """The total as a double, from digit sums at PLACES."""
    total = F.lit(0.0)
    for place, digit in zip(PLACES, sums, strict=True):
        total = total + digit.cast("double") * F.lit(2.0 ** place)
    return total


def money_sum(amount: Column | str) -> Column:
    """Sum of amounts as a double (null over no rows), the same to the last bit in every run."""
    return total_of(digit_sums(amount))


@F.pandas_udf(DoubleType())
def nearest_total(digits: pd.Series) -> pd.Series:
    """The double nearest to the exact total, from arrays of digit sums at EXACT_PLACES."""
    def total(sums) -> float | None:
        if sums is None:
            return None
        # A digit sum may have more bits than a double holds, so it goes in as two parts.
        parts = [(int(s) >> 32, place + 32) for s, place in zip(sums, EXACT_PLACES)]
        parts += [(int(s) & 0xFFFFFFFF, place) for s, place in zip(sums, EXACT_PLACES)]
        return math.fsum(math.ldexp(part, place) for part, place in parts)
    return digits.map(total)


def sql_money_sum(expr: str) -> str:
    """The same sum in SQL, up to the last bits, for the test queries."""
    return f"CAST(fsum({expr}) AS DOUBLE)"
