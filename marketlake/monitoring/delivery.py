"""Quote delivery checks: duplicates, freshness, completeness and cross-source discrepancies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    lit,
    median,
    min_by,
    sequence,
    struct,
    when,
)

from marketlake.functions.clock import (
    FETCH_INTERVAL_SECONDS,
    to_utc_date,
    fetch_slot,
    parse_utc,
    seconds_between,
    slot_start,
)
from marketlake.functions.decimals import safe_divide
from marketlake.operators.ordered import percentile_of, rank_distinct_values
from marketlake.schemas import MEASURE_COLUMNS
from marketlake.session import materialize_with_metrics


def find_duplicate_observations(quotes: DataFrame) -> DataFrame:
    """Find observations ingested more than once, keyed by ``coin_id`` and ``source_time``."""
    conflict_flags = [F.min(name) != F.max(name) for name in MEASURE_COLUMNS]
    return (
        quotes.filter(col("source_time").isNotNull())
        .groupBy("coin_id", "source_time")
        .agg(
            count("*").alias("copies"),
            count_distinct("created_at").alias("batches"),
            F.min("ingestion_id").alias("first_ingestion_id"),
            F.max("ingestion_id").alias("last_ingestion_id"),
            greatest(*conflict_flags).alias("conflicting"),
        )
        .filter("copies > 1")
    )


def compute_freshness(
    quotes: DataFrame, stale_after_seconds: int = FETCH_INTERVAL_SECONDS
) -> DataFrame:
    """Compute exact statistics of quote age at ingestion, in seconds, per day and source."""
    group_keys = ["load_date", "source_name"]
    age = col("age")
    ages = quotes.select(
        to_utc_date("created_at").alias("load_date"),
        "source_name",
        seconds_between(parse_utc(col("source_time")), col("created_at")).alias("age"),
    )

    def count_quotes_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        rank_distinct_values(ages, group_keys, "age")
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("quotes"),
            count_quotes_if(age.isNull()).alias("undated"),
            count_quotes_if(age > stale_after_seconds).alias("stale"),
            count_quotes_if(age < 0).alias("ahead"),
            percentile_of("age", 50).cast("double").alias("median_age"),
            percentile_of("age", 95).cast("double").alias("p95_age"),
            F.max(age).cast("double").alias("max_age"),
        )
    )


def compute_completeness(
    landing: DataFrame, min_volume_ratio: float = 0.5
) -> DataFrame:
    """Count rows per source and six-hour slot, from its first load to the last load of any source.

    Empty slots are reported as ``missing``, so a source that has stopped permanently still appears.
    A slot is ``thin`` if its row count is below ``min_volume_ratio`` times ``usual_rows``, the
    median over the source's non-empty slots.
    """
    slot, row_count = col("slot"), col("landed")
    loads = landing.groupBy("source_name", "created_at").count()
    by_slot = loads.groupBy("source_name", fetch_slot(col("created_at")).alias("slot"))
    slot_counts, (last_slot,) = materialize_with_metrics(
        by_slot.agg(F.sum("count").alias("landed")), F.max(slot)
    )
    # Window partitions stay small: after aggregation, a source has at most four rows per day.
    source_window = Window.partitionBy("source_name")
    gap_length = (
        coalesce(lead(slot).over(source_window.orderBy(slot)) - 1, lit(last_slot))
        - slot
    )
    is_low_volume = row_count < col("usual_rows") * min_volume_ratio
    return (
        slot_counts.withColumns(
            {
                "usual_rows": median(row_count).over(source_window),
                "quiet_slots": gap_length,
            }
        )
        .withColumn("later", explode(sequence(lit(0), "quiet_slots")))
        .select(
            "source_name",
            slot_start(slot + col("later")).alias("slot_start"),
            when(col("later") == 0, row_count).otherwise(0).alias("landed"),
            "usual_rows",
        )
        .withColumn(
            "verdict",
            when(row_count == 0, "missing").when(is_low_volume, "thin").otherwise("ok"),
        )
    )


def find_price_discrepancies(quotes: DataFrame, min_spread_pct: int = 2) -> DataFrame:
    """Find coins priced at least ``min_spread_pct`` percent apart by named sources in a fetch slot.

    Uses each source's first quote in the slot, which is the closest to the scheduled fetch time.
    """
    first_price = min_by(
        "current_price", struct("extraction_timestamp", "ingestion_id")
    )
    source_price = struct("price", "source_name")
    low = col("low.price")
    high = col("high.price")
    return (
        quotes.filter(col("source_name").isNotNull())
        .groupBy(
            "coin_id",
            fetch_slot(col("extraction_timestamp")).alias("slot"),
            "source_name",
        )
        .agg(first_price.alias("price"))
        .groupBy("coin_id", "slot")
        .agg(
            count("*").alias("sources"),
            F.min(source_price).alias("low"),
            F.max(source_price).alias("high"),
        )
        .filter((high > low) & ((high - low) * 100 >= low * min_spread_pct))
        .select(
            "coin_id",
            slot_start(col("slot")).alias("slot_start"),
            "sources",
            col("low.source_name").alias("low_source"),
            low.alias("low_price"),
            col("high.source_name").alias("high_source"),
            high.alias("high_price"),
            (safe_divide(high - low, low) * 100).alias("spread_pct"),
        )
    )
