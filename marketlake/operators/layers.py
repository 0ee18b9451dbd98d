"""Merge logic for the current state (bronze) and daily history (silver) layers.

Each layer has two merge strategies. Scheduled runs use ``current_state`` and
``upsert_daily_snapshot``, which treat incoming rows as the latest and apply the run's timestamp.
Backfills and streams use ``absorb_coins`` and ``merge_daily_aggregates``, which preserve quote
timestamps and produce the same table regardless of batching, ordering or duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, min_by, struct, when

from marketlake.functions.clock import to_utc_date
from marketlake.operators.merge import incoming, latest_per_key, stored, upsert
from marketlake.schemas import BRONZE, MEASURE_COLUMNS, NAME_COLUMNS, SILVER

CURRENT_STATE_COLUMNS = (
    "coin_id",
    *NAME_COLUMNS,
    *MEASURE_COLUMNS,
    "ingestion_id",
    "last_updated",
    "updated_at",
)

_QUOTE_VALUE_COLUMNS = (*NAME_COLUMNS, *MEASURE_COLUMNS, "ingestion_id", "page_id")
_FIRST_SEEN_COLUMNS = ("last_updated", "created_at")
_OPENING_COLUMNS = (*NAME_COLUMNS, "ingestion_id", "opened_at")
_CLOSING_COLUMNS = (*MEASURE_COLUMNS, "processed_at", "last_ingestion_id", "page_id")


def _arrival_order() -> Column:
    """Return the quote sort key. ``page_id`` leads because late pages get higher ingestion ids."""
    return struct("page_id", "ingestion_id")


def _arrived_later(id_col: str) -> Column:
    """Check if the incoming quote is newer: by ``page_id`` if pages differ, else by ``id_col``."""
    incoming_page_id = incoming("page_id")
    stored_page_id = stored("page_id")
    has_higher_id = stored(id_col).isNull() | (incoming(id_col) > stored(id_col))
    return when(
        incoming_page_id != stored_page_id, incoming_page_id > stored_page_id
    ).otherwise(has_higher_id)


def current_state(bronze: DataFrame, quotes: DataFrame, clock: Column) -> DataFrame:
    """Upsert each coin's latest quote by ``ingestion_id``, preserving first-seen timestamps."""
    latest_quotes = latest_per_key(
        quotes.select("coin_id", *_QUOTE_VALUE_COLUMNS), BRONZE.key, ["ingestion_id"]
    )
    timestamps = dict.fromkeys([*_FIRST_SEEN_COLUMNS, "updated_at"], clock)
    updates = latest_quotes.withColumns({**timestamps, "adopted": lit(False)})
    return upsert(bronze, updates, BRONZE.key, [*_QUOTE_VALUE_COLUMNS, "updated_at"])


def upsert_daily_snapshot(
    silver: DataFrame, bronze_changes: DataFrame, clock: Column
) -> DataFrame:
    """Upsert changed bronze rows into silver, using the date of ``clock`` as the snapshot date.

    Measures take the day's latest values; symbol, name and ``ingestion_id`` stay as first written.
    """
    updates = bronze_changes.withColumns(
        {
            "snapshot_date": clock.cast("date"),
            "processed_at": clock,
            "opened_at": clock,
            "last_ingestion_id": col("ingestion_id"),
        }
    )
    return upsert(silver, updates, SILVER.key, _CLOSING_COLUMNS)


def coins_of(quotes: DataFrame, seen_at: str = "created_at") -> DataFrame:
    """Aggregate ``quotes`` into bronze rows with each coin's latest quote and first-seen time."""
    quote_struct = struct(*_QUOTE_VALUE_COLUMNS, col("created_at").alias("updated_at"))
    return (
        quotes.groupBy("coin_id")
        .agg(
            max_by(quote_struct, _arrival_order()).alias("last"),
            F.min(seen_at).alias("first_seen"),
        )
        .select(
            "coin_id",
            "last.*",
            *[col("first_seen").alias(name) for name in _FIRST_SEEN_COLUMNS],
            lit(False).alias("adopted"),
        )
    )


def absorb_coins(bronze: DataFrame, coins: DataFrame) -> DataFrame:
    """Merge the result of ``coins_of`` into bronze, keeping the latest quote for each coin."""
    seen_earlier = ~stored("adopted") & (incoming("created_at") < stored("created_at"))
    update_conditions = {
        **dict.fromkeys(
            [*_QUOTE_VALUE_COLUMNS, "updated_at"], _arrived_later("ingestion_id")
        ),
        **dict.fromkeys(_FIRST_SEEN_COLUMNS, seen_earlier),
    }
    return upsert(bronze, coins, BRONZE.key, update_conditions)


def opening_quote(*columns: str | Column) -> Column:
    """Build an aggregate that selects ``columns`` from the earliest batch's highest-id quote."""
    return min_by(struct(*columns), struct("created_at", bitwise_not("ingestion_id")))


def days_of(quotes: DataFrame, last_names: bool = False) -> DataFrame:
    """Aggregate ``quotes`` into daily silver rows, as if each batch had been processed on arrival.

    ``last_names`` adds the closing quote's symbol and name, required by ``aggregate_days_by_coin``.
    """
    opening = opening_quote(
        *NAME_COLUMNS, "ingestion_id", col("created_at").alias("opened_at")
    )
    closing = struct(
        *MEASURE_COLUMNS,
        col("created_at").alias("processed_at"),
        col("ingestion_id").alias("last_ingestion_id"),
        "page_id",
        *[col(name).alias(f"last_{name}") for name in NAME_COLUMNS if last_names],
    )
    return (
        quotes.groupBy("coin_id", to_utc_date("created_at").alias("snapshot_date"))
        .agg(
            opening.alias("opening"), max_by(closing, _arrival_order()).alias("closing")
        )
        .select(*SILVER.key, "opening.*", "closing.*")
    )


def aggregate_days_by_coin(daily_aggregates: DataFrame) -> DataFrame:
    """Roll up daily aggregates into one bronze row per coin.

    This matches ``coins_of`` on the underlying quotes, because a coin's first quote is a daily
    opening and its last quote is a daily closing.
    """
    closing_columns = {
        name: col(f"last_{name}") for name in (*NAME_COLUMNS, "ingestion_id")
    }
    quotes = daily_aggregates.withColumns(
        {**closing_columns, "created_at": col("processed_at")}
    )
    return coins_of(quotes, seen_at="opened_at")


def merge_daily_aggregates(silver: DataFrame, daily_aggregates: DataFrame) -> DataFrame:
    """Merge ``days_of`` output into silver, keeping the earliest opening and latest closing."""
    opens_earlier = (incoming("opened_at") < stored("opened_at")) | (
        (incoming("opened_at") == stored("opened_at"))
        & (incoming("ingestion_id") > stored("ingestion_id"))
    )
    update_conditions = {
        **dict.fromkeys(_OPENING_COLUMNS, opens_earlier),
        **dict.fromkeys(_CLOSING_COLUMNS, _arrived_later("last_ingestion_id")),
    }
    return upsert(silver, daily_aggregates, SILVER.key, update_conditions)
