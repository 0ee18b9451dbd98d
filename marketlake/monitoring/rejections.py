"""Analysis and repair of rejected quotes, and quality gate simulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from marketlake.functions.clock import to_utc_date
from marketlake.functions.json_text import (
    is_quoted_number,
    with_pushdown_barrier,
    unquote_numbers,
)
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.ordered import running
from marketlake.operators.quotes import (
    QUOTE_COLUMNS,
    parse_and_validate_quotes,
    fits,
    is_valid_quote,
    with_quote_columns,
)
from marketlake.operators.validation import (
    MIN_SCORE,
    meets,
    evaluate_quality_gate,
    quote_rules,
    validate,
    with_rule_fields,
)
from marketlake.schemas import MEASURE_COLUMNS
from marketlake.session import materialize


def count_failures_by_field(landing: DataFrame) -> DataFrame:
    """Count total and single-field validation failures per day, source and payload key."""
    keys = [rule.key for rule in quote_rules()]
    failure_counts = []
    for key in keys:
        failed = array_contains("failed_fields", key)
        failure_counts.append(
            struct(
                lit(key).alias("failed_field"),
                count_if(failed).alias("failures"),
                count_if(failed & (F.size("failed_fields") == 1)).alias(
                    "sole_failures"
                ),
            )
        )
    return (
        validate(landing)
        .groupBy(to_utc_date("created_at").alias("load_date"), "source_name")
        .agg(array(*failure_counts).alias("tallies"), count("*").alias("landed"))
        .select("load_date", "source_name", inline("tallies"), "landed")
        .filter("failures > 0")
        .withColumn("failure_rate", col("failures") / col("landed"))
    )


def repair_quoted_numbers(landing: DataFrame) -> DataFrame:
    """Return rejected quotes that pass validation and schema checks once numbers are unquoted."""
    rules = quote_rules()
    quoted_fields = [when(is_quoted_number(key), key) for key in MEASURE_COLUMNS]
    repaired = (
        with_rule_fields(landing, rules)
        .filter(coalesce(*quoted_fields).isNotNull())
        .withColumn("repaired_fields", array_compact(array(*quoted_fields)))
        .withColumn("fields", with_pushdown_barrier(unquote_numbers(MEASURE_COLUMNS)))
    )
    valid_quotes = with_quote_columns(repaired.filter(meets(rules))).filter(fits())
    return valid_quotes.select("ingestion_id", *QUOTE_COLUMNS, "repaired_fields")


def sample_rejections(landing: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rejected payloads for each combination of failed fields.

    Rows are selected by a hash of their id, so the sample is independent of order and partitioning.
    """
    rejected = materialize(
        validate(landing)
        .filter(~col("valid"))
        .withColumn("failed_fields", array_join("failed_fields", ","))
        .select("failed_fields", "ingestion_id", "payload")
    )
    # Spark applies the row_number limit within each task first, so no stratum is shuffled in full.
    sample_window = Window.partitionBy("failed_fields").orderBy(
        xxhash64(lit(seed), "ingestion_id"), "ingestion_id"
    )
    ranked = rejected.withColumn("draw_no", row_number().over(sample_window))
    # Safe to broadcast: six fields produce at most 63 strata.
    stratum_counts = broadcast(
        rejected.groupBy("failed_fields").agg(count("*").alias("stratum_rows"))
    )
    return (
        ranked.filter(col("draw_no") <= size)
        .join(stratum_counts, "failed_fields")
        .select("failed_fields", "draw_no", "stratum_rows", "ingestion_id", "payload")
    )


def simulate_quality_gate(
    landing: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Simulate releases to bronze when failed batches are deferred until the next passing batch."""
    validated = parse_and_validate_quotes(landing)
    # Group invalid quotes under a NULL coin_id so one parse yields both the scores and the quotes.
    coin_stats = materialize(
        validated.groupBy(
            "created_at", when(is_valid_quote(), col("coin_id")).alias("coin_id")
        ).agg(
            count("*").alias("total_records"),
            count_if("valid").alias("valid_records"),
            F.max("ingestion_id").alias("ingestion_id"),
            max_by("current_price", "ingestion_id").alias("current_price"),
        )
    )
    batch_counts = coin_stats.groupBy("created_at").agg(
        F.sum("total_records").alias("total_records"),
        F.sum("valid_records").alias("valid_records"),
    )
    release_exprs = {"released_at": when(col("passed"), col("created_at"))}
    batch_releases = running(
        evaluate_quality_gate(batch_counts, min_score),
        [],
        [desc("created_at")],
        F.min,
        release_exprs,
    )
    released_quotes = join_group_aggregates(
        coin_stats.filter(col("coin_id").isNotNull()),
        batch_releases.select("created_at", "passed", "released_at").dropna(),
        ["created_at"],
    )
    return released_quotes.groupBy("released_at", "coin_id").agg(
        F.max("ingestion_id").alias("ingestion_id"),
        max_by("current_price", "ingestion_id").alias("current_price"),
        max_by("created_at", "ingestion_id").alias("landed_at"),
        F.sum("total_records").alias("quotes"),
        F.sum(when(col("passed"), 0).otherwise(col("total_records"))).alias(
            "held_quotes"
        ),
    )
