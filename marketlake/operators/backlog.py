"""Incremental reads using an ``ingestion_id`` cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit


def scan_since(df: DataFrame, cursor: int) -> DataFrame:
    """Return rows with ``ingestion_id > cursor``. The filter is pushed down to the Parquet scan."""
    return df.filter(col("ingestion_id") > cursor)


def pending(df: DataFrame, cursor: int) -> DataFrame:
    """Return one row with the number of rows after ``cursor`` and the next cursor value."""
    return scan_since(df, cursor).agg(
        count("*").alias("pending_rows"),
        coalesce(F.max("ingestion_id"), lit(cursor)).alias("next_cursor"),
    )
