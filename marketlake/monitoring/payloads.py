"""Checks on raw source data: page audits, schema drift and column constraint violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    sha2,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.json_text import with_parsed_document
from marketlake.operators.constraints import count_violations, not_null_checks
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.pages import classify_pages
from marketlake.operators.quotes import candidate_quotes, quote_constraint_checks, fits
from marketlake.schemas import BRONZE, MEASURE_COLUMNS, NAME_COLUMNS, SILVER
from marketlake.session import materialize


def audit_pages(pages: DataFrame) -> DataFrame:
    """Report each page's outcome and, if valid, its size and any earlier page it duplicates."""
    objects = F.filter("kinds", lambda kind: kind == "object")
    # Compare digests to avoid shuffling the page bodies.
    page_stats = materialize(
        classify_pages(pages, "kinds").select(
            "page_id",
            "outcome",
            "records",
            array_size(objects).alias("object_records"),
            (col("records") < col("per_page")).alias("short_page"),
            when(col("outcome") == "ok", sha2("body", 256)).alias("digest"),
        )
    )
    duplicate_groups = (
        page_stats.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_of = when(col("original") < col("page_id"), col("original"))
    audited = join_group_aggregates(
        page_stats, duplicate_groups, ["digest"], "left"
    ).withColumn("repeat_of", duplicate_of)
    return audited.drop("digest", "original", "copies")


def normalize_payloads(landing: DataFrame) -> DataFrame:
    """Convert each payload to canonical JSON so that equal values serialize identically."""
    value_types = when(col("document.kind") == "object", col("document.kinds"))
    return with_parsed_document(landing, "payload", "kind", "normal", "kinds").select(
        "ingestion_id",
        coalesce("document.kind", lit("malformed")).alias("json_type"),
        col("document.normal").alias("normalized"),
        array_size(value_types).alias("key_count"),
        array_size(F.filter(value_types, lambda kind: kind == "null")).alias(
            "null_keys"
        ),
    )


def detect_schema_drift(landing: DataFrame) -> DataFrame:
    """Report the frequency and first and last occurrence of each top-level key and JSON type."""
    objects = with_parsed_document(landing, "payload", "keys", "kinds").filter(
        "document.keys IS NOT NULL"
    )
    key_type_pairs = arrays_zip("document.keys", "document.kinds")
    members = objects.select(
        "created_at", posexplode_outer(key_type_pairs).alias("pos", "member")
    )
    # Count each object at its first member to get the total without parsing the payloads again.
    batch_counts = materialize(
        members.groupBy(
            col("member.keys").alias("payload_key"),
            col("member.kinds").alias("json_type"),
            "created_at",
        ).agg(
            count("*").alias("payloads"),
            count_if(zeroifnull("pos") == 0).alias("objects"),
        )
    )
    total_objects = batch_counts.agg(F.sum("objects")).scalar()
    return (
        batch_counts.filter(col("payload_key").isNotNull())
        .groupBy("payload_key", "json_type")
        .agg(
            F.sum("payloads").alias("payloads"),
            (F.sum("payloads") / total_objects).alias("share"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            count("*").alias("batches"),
        )
    )


def count_pending_violations(landing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count bronze constraint violations in valid payloads and silver violations in bronze rows."""
    unique_key = when(fits(), struct("coin_id", "created_at"))
    bronze_violations = count_violations(
        candidate_quotes(landing), quote_constraint_checks(), ("coin_id", unique_key)
    )
    silver_violations = count_violations(
        bronze, not_null_checks([*NAME_COLUMNS, *MEASURE_COLUMNS, "ingestion_id"])
    )
    return bronze_violations.select(lit(BRONZE.layer).alias("target"), "*").union(
        silver_violations.select(lit(SILVER.layer), "*")
    )
