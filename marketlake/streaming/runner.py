"""File stream sources for input tables, and helpers shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketlake.operators.constraints import conform_to_schema
from marketlake.schemas import Table, to_ddl
from marketlake.sources.store import TableStore
from marketlake.sources.tables import (
    MAX_BATCH_BYTES,
    read_table,
    repartition_small_scan,
)
from marketlake.sources.warehouse import Warehouse


def stream_table(
    spark: SparkSession, input_dir: str, table: Table, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read an input table's existing and newly arriving Parquet files as a stream.

    Each micro-batch reads whole files up to ``max_bytes`` (always at least one), so a backlog of
    any size is processed and committed incrementally.
    """
    reader = spark.readStream.schema(to_ddl(table.fields)).option(
        "maxBytesPerTrigger", max_bytes
    )
    # Use a glob so that the path can be either a single file or a directory.
    stream = reader.parquet(f"{input_dir}/{{{table.name}.parquet}}")
    stream = repartition_small_scan(
        stream, table.key[0], sized_like=read_table(spark, input_dir, table)
    )
    return conform_to_schema(stream, table.fields + table.tracking)


def each_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Warehouse, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that reopens the store and calls ``write_batch`` for each micro-batch."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse = Warehouse(batch.sparkSession, store.root, store.opening)
        warehouse.require_intact()
        write_batch(warehouse, batch)
        warehouse.note_partitions()

    checkpoint = f"{store.root}/checkpoints/{name}"
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
