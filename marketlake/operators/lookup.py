"""Joins between a large DataFrame and a lookup table whose size depends on the data.

Spark cannot estimate the size of an aggregate, so it shuffles the large side before detecting that
the lookup could have been broadcast. These helpers materialize and measure the lookup first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from marketlake.session import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 32


def _estimate_column_bytes(field: StructField) -> Column:
    """Estimate a column's size in bytes per row of a broadcast table."""
    data_type = field.dataType
    value = col(field.name)
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        content_bytes = array_size(value) * 8
    elif isinstance(data_type, AtomicType):
        content_bytes = lit(0)
    else:
        content_bytes = octet_length(to_json(value))
    return zeroifnull(content_bytes).cast("long") + _BYTES_PER_VALUE


def _prepare_lookup(lookup: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Materialize ``lookup`` and return it, hinted if small, with whether it can be broadcast."""
    lookup, (size_bytes,) = materialize_with_metrics(
        lookup, F.sum(sum(map(_estimate_column_bytes, lookup.schema)))
    )
    if size_bytes is None:
        # Marking the lookup as empty lets the optimizer prune the join and the other side's scan.
        return lookup.limit(0), True
    return (broadcast(lookup), True) if size_bytes <= max_bytes else (lookup, False)


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``lookup`` and add a broadcast hint if it is estimated to fit ``max_bytes``."""
    return _prepare_lookup(lookup, max_bytes)[0]


def skew_join(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join that lets adaptive query execution (AQE) split skewed keys.

    AQE handles skew only when both sides read directly from a shuffle, which an aggregate on the
    join keys does not. Packing the keys into a struct forces a separate shuffle on that side.
    """
    join_key = struct(*keys)
    lookup = aggregates.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(lookup, "_key", how).drop("_key")


def _join_prepared_lookup(
    df: DataFrame, lookup: DataFrame, can_broadcast: bool, keys: Sequence[str], how: str
) -> DataFrame:
    if not can_broadcast:
        return skew_join(df, lookup, keys, how)
    key_aliases = {key: f"_key{i}" for i, key in enumerate(keys)}
    # Prefer plain equality, which lets Spark use its most compact hash table for integer keys.
    needs_null_safe = any(
        df.schema[key].nullable and lookup.schema[key].nullable for key in keys
    )
    operator = "<=>" if needs_null_safe else "="
    join_conditions = [
        expr(f"`{key}` {operator} {alias}") for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``aggregates``, which has one row per key, to a potentially skewed ``df``.

    Small aggregates are broadcast to avoid shuffling ``df``; larger ones use a skew join.
    """
    return _join_prepared_lookup(
        df, *_prepare_lookup(aggregates, MAX_BROADCAST_BYTES), keys, how
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, joining on all columns of ``keys_df``."""
    join_args = *_prepare_lookup(keys_df, MAX_BROADCAST_BYTES), keys_df.columns
    return _join_prepared_lookup(df, *join_args, "semi"), _join_prepared_lookup(
        df, *join_args, "anti"
    )


def make_key_splitter(
    keys_df: DataFrame,
) -> Callable[[DataFrame], tuple[DataFrame, ...]]:
    """Return a reusable ``split_by_keys``, materializing and measuring ``keys_df`` only once."""
    join_args = *_prepare_lookup(keys_df, MAX_BROADCAST_BYTES), keys_df.columns
    return lambda df: tuple(
        _join_prepared_lookup(df, *join_args, how) for how in ("semi", "anti")
    )
