"""Helpers for keying documents with NULL or duplicate ids and preserving their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, isnull, struct, xxhash64

from marketlake.session import materialize


def document_key() -> Column:
    """Return a 64-bit hash of ``doc_id`` and ``text``. Rows equal in both count as one document."""
    return xxhash64("doc_id", "text", isnull("text"))


def document_sort_key(*tie_breakers: str) -> Column:
    """Return a sort key of ``doc_id`` (NULLs last), then ``doc_key`` and ``tie_breakers``."""
    return struct(
        isnull("doc_id").alias("anonymous"), "doc_id", "doc_key", *tie_breakers
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add ``doc_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), document_key().alias("doc_key"))


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct into columns, replacing its text field with ``text``."""
    return df.select(col("row").withField("text", text).alias("row")).select("row.*")


def take_ordered(df: DataFrame, limit: int, *order_by: Column | str) -> list[Row]:
    """Collect the first ``limit`` rows sorted by ``order_by``.

    The sort is materialized first. Spark's default top-k plan would send ``limit`` rows from every
    partition to a single node, a cost that grows with the input.
    """
    return materialize(df.orderBy(*order_by)).take(limit)
