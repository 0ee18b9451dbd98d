"""Decimal arithmetic that avoids double rounding.

Spark reduces the scale of a high-precision decimal quotient, so ``round(part / total * 100, 4)``
rounds twice and gets the last digit wrong in about 1 in 200 results. These functions instead use
integer division in units of the last decimal place (ULPs).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    lit,
    try_divide,
    try_mod,
    try_sum,
    when,
)

# Column types for prices, market caps, percentages and quality scores.
PRICE_TYPE = "decimal(20,8)"
MARKET_CAP_TYPE = "decimal(30,2)"
PERCENT_TYPE = "decimal(10,4)"
SCORE_TYPE = "decimal(5,2)"


def percent(part: Column, whole: Column) -> Column:
    """Compute ``100 * part / whole`` to four decimal places, rounding half away from zero.

    Return NULL if ``whole`` is 0 or the absolute result is at least 1,000,000.
    """
    abs_part, abs_whole = F.abs(part), F.abs(whole)
    unscaled_pct = call_function("div", abs_part * 2_000_000 + abs_whole, abs_whole * 2)
    sign = when((part < 0) != (whole < 0), -1).otherwise(1)
    return when(
        abs_part < abs_whole * 10_000, unscaled_pct * sign * lit(Decimal("0.0001"))
    ).try_cast(PERCENT_TYPE)


def mean_price(total: Column, count: Column) -> Column:
    """Compute ``total / count`` to eight decimal places, rounding half away from zero."""
    ulp = lit(Decimal("0.00000001"))
    step = count * ulp
    remainder = try_mod(total, step)
    carry = when(remainder * 2 >= step, 1).when(remainder * -2 >= step, -1).otherwise(0)
    return try_divide(
        total - remainder + carry.cast("decimal(1,0)") * step, count
    ).cast(PRICE_TYPE)


def sum_market_cap(market_cap: Column | str) -> Column:
    """Sum market caps exactly, returning NULL if the total overflows ``MARKET_CAP_TYPE``."""
    return try_sum(market_cap).try_cast(MARKET_CAP_TYPE)


def quality_score(valid_count: Column, total_count: Column) -> Column:
    """Compute the percentage of valid records to two decimal places, rounding half to even."""
    valid_pct = try_divide(
        (valid_count * 100).cast("decimal(18,0)"), total_count.cast("decimal(18,0)")
    )
    return bround(valid_pct, 2).cast(SCORE_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or NULL if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
