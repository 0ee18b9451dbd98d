"""Column expressions for price changes, market cap tiers and market cap ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

from marketlake.functions.decimals import PRICE_TYPE, percent

# Inclusive upper rank bounds for the large and mid tiers.
TIER_BOUNDS = (10, 50)


def change(current: Column, previous: Column) -> Column:
    """Return the current price minus the previous price, or NULL if there is no previous price."""
    return (current - previous).try_cast(PRICE_TYPE)


def change_pct(current: Column, previous: Column) -> Column:
    """Return the percentage price change, or NULL if ``previous`` is 0 or the result overflows."""
    return percent(current - previous, previous)


def direction(current: Column, previous: Column) -> Column:
    """Classify a price move as ``gainer``, ``loser`` or ``neutral`` (unchanged or first price)."""
    return (
        when(current > previous, "gainer")
        .when(current < previous, "loser")
        .otherwise("neutral")
    )


def tier(rank: Column, bounds: tuple[int, int] = TIER_BOUNDS) -> Column:
    """Map a reported rank to the ``large``, ``mid`` or ``small`` tier."""
    max_large_rank, max_mid_rank = bounds
    return (
        when(rank <= max_large_rank, "large")
        .when(rank <= max_mid_rank, "mid")
        .otherwise("small")
    )


def market_cap_desc() -> Column:
    """Build a sort key for ``market_cap`` descending (NULLs last), then ``coin_id`` ascending."""
    market_cap = col("market_cap")
    return struct(market_cap.isNull(), -market_cap, "coin_id")
