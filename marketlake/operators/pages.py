"""Convert saved API responses into raw quotes with sequential ingestion ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, posexplode, size, when

from marketlake.functions.json_text import with_parsed_document
from marketlake.operators.ordered import running


def classify_pages(pages: DataFrame, document_field: str = "elements") -> DataFrame:
    """Add each page's ``outcome`` and, for valid (``ok``) pages, the ``records`` count.

    Valid pages also get the ``document_field`` column: ``elements`` (normalized JSON) or ``kinds``
    (JSON types only). The other outcomes are ``no_response``, ``http_error``, ``malformed``,
    ``not_array`` and ``empty``.
    """
    status = col("http_status")
    json_type = col("document.kind")
    contents = col("document")[document_field]
    outcome = (
        when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(json_type.isNull(), "malformed")
        .when(json_type != "array", "not_array")
        .when(size(contents) == 0, "empty")
        .otherwise("ok")
    )
    valid_contents = when(col("outcome") == "ok", contents)
    return (
        with_parsed_document(pages, "body", "kind", document_field)
        .withColumn("outcome", outcome)
        .withColumns(
            {document_field: valid_contents, "records": array_size(valid_contents)}
        )
        .drop("document")
    )


def assign_ids(classified_pages: DataFrame, after: int) -> DataFrame:
    """Allocate ids ``first_id`` to ``last_id`` to each page's records, starting at ``after + 1``.

    Ids are contiguous and ordered by ``page_id``, then ``source_name``, regardless of partitioning.
    """
    order_by = ["page_id", "source_name"]
    running_totals = running(
        classified_pages, [], order_by, F.sum, {"through": col("records")}
    )
    first_id = col("through") - col("records") + lit(after + 1)
    return running_totals.select(
        *classified_pages.columns,
        first_id.alias("first_id"),
        (first_id + col("records") - 1).alias("last_id"),
    )


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode classified pages into landing rows. Requires ``first_id`` and ``created_at``."""
    elements = pages.select("*", posexplode("elements").alias("position", "payload"))
    return elements.select(
        (col("first_id") + col("position")).alias("ingestion_id"),
        "source_name",
        col("fetched_at").alias("extraction_timestamp"),
        "payload",
        "created_at",
        "page_id",
        "position",
    )
