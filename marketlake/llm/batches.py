"""Helpers for running vectorized text processing in bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from marketlake.llm.storage import distribute_package

CHUNK_BYTES = 2 * 2**20
CHUNK_ROWS = 4096
_PENDING_COUNTS = 500_000


def readable(text: Column | str) -> Column:
    """Replace NULL with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def runs(sizes: np.ndarray, max_total: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_total``. An oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_stop = np.searchsorted(
            ends, ends[start] - sizes[start] + max_total, "right"
        )
        stop = int(np.clip(max_stop, start + 1, start + CHUNK_ROWS))
        yield slice(start, stop)
        start = stop


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` within the chunk size limits, never splitting a text."""
    return runs(pc.binary_length(texts).to_numpy())


def _iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield each batch, releasing unused Arrow memory to the OS between batches.

    Python workers outlive their tasks and would otherwise retain peak memory that the JVM needs.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` in chunks as an Arrow UDF. The first column must be string or binary."""
    distribute_package(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_releasing_memory(batches):
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunks(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))

    return arrow_udf(apply, result_type)(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute this package to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_iter_releasing_memory(batches)), schema)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
    )


def count_terms(
    df: DataFrame,
    count_chunk: Callable[[pa.RecordBatch], Sequence],
    count_cols: Sequence[str],
    term_type: str = "string",
) -> DataFrame:
    """Sum ``count_cols`` by ``term``. ``count_chunk`` returns these columns for a single chunk.

    Counts are pre-aggregated in each task's Python worker, so frequent terms do not cause skew.
    """
    columns = ["term", *count_cols]

    def sum_by_term(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("term", use_threads=False)
        totals = groups.aggregate([(name, "sum") for name in count_cols])
        return totals.rename_columns(columns).to_batches()

    def count_partition(batches):
        pending = []
        for chunk in iter_text_chunks(batches):
            pending.append(pa.table(list(count_chunk(chunk)), columns))
            if sum(map(len, pending)) > _PENDING_COUNTS:
                yield from sum_by_term(pending)
                pending = []
        if pending:
            yield from sum_by_term(pending)

    schema = ", ".join([f"term {term_type}", *(f"{name} long" for name in count_cols)])
    partial_counts = map_batches(df, count_partition, schema)
    return partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
