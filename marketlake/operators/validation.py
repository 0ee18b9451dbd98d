"""Validation rules for raw quotes, and batch quality scoring."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    ltrim,
    size,
    when,
)

from marketlake.functions.decimals import quality_score
from marketlake.functions.json_text import (
    field_has_type,
    field_text,
    with_payload_fields,
)
from marketlake.functions.text import rejection_reason

# The percentage of valid rows that a load needs to pass the quality gate.
MIN_SCORE = 95.0


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule for one payload key. ``failed`` is never NULL."""

    key: str
    numeric: bool
    failed: Column
    message: Column


def is_positive(number_text: Column) -> Column:
    """Return whether a numeric string is positive, matching its digits to avoid rounding errors."""
    return number_text.rlike(r"^[0.]*[1-9]")


def required(key: str, label: str | None = None) -> Rule:
    """Build a rule that rejects null, ``""``, numeric zero, false, ``[]`` and ``{}``."""
    text = field_text(key)
    is_empty = (
        when(text.isNull(), True)
        .when(field_has_type(key, "string"), text == "")
        .when(field_has_type(key, "number"), ~is_positive(ltrim(text, lit("-"))))
        .otherwise(text.isin("false", "[]", "{}"))
    )
    return Rule(key, False, is_empty, lit(f"{label or key} is null or empty"))


def positive_number_rule(key: str) -> Rule:
    """Build a rule that requires ``key`` to hold a positive JSON number."""
    text = field_text(key)
    message = concat(lit(f"invalid {key}: "), coalesce(text, lit("None")))
    failed = when(field_has_type(key, "number"), ~is_positive(text)).otherwise(True)
    return Rule(key, True, failed, message)


@cache
def quote_rules() -> tuple[Rule, ...]:
    """Return the default rules, in the order their errors are reported."""
    return (
        required("id", label="coin_id"),
        required("symbol"),
        required("name"),
        positive_number_rule("current_price"),
        positive_number_rule("market_cap"),
        positive_number_rule("market_cap_rank"),
    )


def meets(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes all ``rules``."""
    return ~reduce(operator.or_, [rule.failed for rule in rules])


def with_rule_fields(
    df: DataFrame,
    rules: Sequence[Rule],
    strings: Sequence[str] = (),
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Parse the payload keys used by ``rules``, plus any additional keys, into ``fields``."""
    numeric_by_key = {rule.key: rule.numeric for rule in rules}
    numeric_by_key |= dict.fromkeys(strings, False) | dict.fromkeys(numbers, True)
    return with_payload_fields(
        df,
        strings=tuple(key for key in numeric_by_key if not numeric_by_key[key]),
        numbers=tuple(key for key in numeric_by_key if numeric_by_key[key]),
    )


@lru_cache(maxsize=8)
def _build_validation_columns(
    rules: tuple[Rule, ...],
) -> tuple[Column, dict[str, Column]]:
    def build_failure_array(entries: list) -> Column:
        failures = array(
            *[when(rule.failed, entry) for rule, entry in zip(rules, entries)]
        )
        return when(col("valid"), array()).otherwise(array_compact(failures))

    return meets(rules), {
        "errors": build_failure_array([rule.message for rule in rules]),
        "failed_fields": build_failure_array([rule.key for rule in rules]),
    }


def validate(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Validate each ``payload``, adding ``valid``, ``errors``, ``failed_fields`` and ``fields``."""
    rules = tuple(rules or quote_rules())
    is_valid, error_columns = _build_validation_columns(rules)
    return (
        with_rule_fields(df, rules)
        .withColumn("valid", is_valid)
        .withColumns(error_columns)
    )


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and quarantined rows. Each row appears in exactly one output."""
    rejected = validated.filter(~col("valid")).select(
        "ingestion_id",
        col("payload").alias("source_payload"),
        rejection_reason(col("errors")).alias("rejection_reason"),
        size("errors").alias("error_count"),
        col("created_at").alias("rejected_at"),
    )
    return validated.filter("valid"), rejected


def evaluate_quality_gate(counts: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Score each row of counts. The gate uses the rounded score, so 94.995 passes at 95."""
    total = col("total_records")
    valid = col("valid_records")
    score = quality_score(valid, total)
    return counts.withColumns(
        {
            "invalid_records": total - valid,
            "quality_score": score,
            "passed": score >= min_score,
        }
    )


def quality_metrics(validated: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Compute the counts, score and gate result per batch (rows sharing ``created_at``)."""
    counts = validated.groupBy(col("created_at").alias("batch_ts")).agg(
        count("*").alias("total_records"),
        count_if("valid").alias("valid_records"),
        F.max("ingestion_id").alias("max_ingestion_id"),
    )
    return evaluate_quality_gate(counts, min_score)


def merge_batch_metrics(metrics: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Merge metrics into one row per batch, re-evaluating the gate only for multi-part batches."""
    counts = metrics.groupBy("batch_ts").agg(
        F.sum("total_records").alias("total_records"),
        F.sum("valid_records").alias("valid_records"),
        F.max("max_ingestion_id").alias("max_ingestion_id"),
        when(count("*") == 1, bool_and("passed")).alias("verdict"),
    )
    scored = evaluate_quality_gate(counts, min_score)
    return scored.withColumn("passed", coalesce("verdict", "passed")).drop("verdict")
