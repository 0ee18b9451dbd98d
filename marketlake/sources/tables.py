"""Read input tables (``<folder>/<name>.parquet``, file or directory) with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from marketlake.operators.constraints import conform_to_schema
from marketlake.schemas import API_PAGES, Table, to_ddl

# Maximum input size per streaming micro-batch.
MAX_BATCH_BYTES = 4 * 2**30


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` in an input directory."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an input table and fill its tracking columns with their defaults."""
    df = spark.read.schema(to_ddl(table.fields)).parquet(table_path(folder, table))
    return (
        conform_to_schema(df, table.fields + table.tracking) if table.tracking else df
    )


def _underutilizes_cores(df: DataFrame, num_cores: int) -> bool:
    """Return whether one partition holds more than twice a core's share of the rows."""
    num_partitions = df.rdd.getNumPartitions()
    if not num_cores / 2 <= num_partitions <= num_cores * 2:
        return num_partitions < num_cores
    # Parquet row groups are not splittable, so a scan of a few files can be heavily skewed.
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts, default=0) * num_cores > sum(row_counts) * 2


def repartition_small_scan(
    df: DataFrame, unique_key: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan across all cores if it would leave most of them idle.

    Parsing JSON costs far more than shuffling a few partitions. Larger inputs are left unchanged.
    A stream's partitions cannot be counted, so pass a batch read of similar size as ``sized_like``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = _underutilizes_cores(
        df if sized_like is None else sized_like, num_cores
    )
    return df.repartition(num_cores, unique_key) if needs_repartition else df


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved API responses from an input directory."""
    return read_table(spark, folder, API_PAGES)
