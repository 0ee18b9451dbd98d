"""Reader for raw API responses saved one per file, as written by ``curl -o``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_extract,
)

from marketlake.operators.constraints import conform_to_schema
from marketlake.schemas import API_PAGES
from marketlake.sources.tables import MAX_BATCH_BYTES

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_response_files(
    spark: SparkSession,
    folder: str,
    source_name: str,
    stream: bool = False,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the ``*.json`` files under ``folder`` as API pages, in batch or streaming mode.

    Each file name must end in its page id, as in ``markets-20250425060000.json``; a missing id
    raises an error. Ids must be unique within the source and increase in the order saved. The
    file's modification time is used as the request time. In streaming mode, each micro-batch
    reads up to ``max_bytes``.
    """
    reader = (
        spark.readStream.option("maxBytesPerTrigger", max_bytes)
        if stream
        else spark.read
    )
    files_df = reader.load(
        folder,
        "binaryFile",
        _FILE_SCHEMA,
        pathGlobFilter="*.json",
        recursiveFileLookup=True,
    )
    page_id = regexp_extract("path", r"(\d+)\.json$", 1).try_cast("bigint")
    missing_id_error = raise_error(
        concat(lit("no page id in the name of "), col("path"))
    )
    pages_df = files_df.select(
        coalesce(page_id, missing_id_error).alias("page_id"),
        lit(source_name).alias("source_name"),
        expr(
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
        ).alias("fetched_at"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("body"),
    )
    return conform_to_schema(pages_df, API_PAGES.fields)
