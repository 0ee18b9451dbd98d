"""Key-based merges. Key comparisons are null-safe, so NULL keys match each other."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
)


def stored(name: str) -> Column:
    """Reference a column of the existing row in an ``upsert`` condition."""
    return col(f"stored.{name}")


def incoming(name: str) -> Column:
    """Reference a column of the incoming row in an ``upsert`` condition."""
    return col(f"incoming.{name}")


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return expr(" AND ".join(f"stored.`{key}` <=> incoming.`{key}`" for key in keys))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows``, keeping the latest row per key according to ``order_by``.

    Uses an aggregate instead of a window so that a skewed key is reduced to one row per task
    before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def filter_new_rows(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``target``."""
    existing_keys = target.select(*keys).alias("stored")
    return rows.alias("incoming").join(
        existing_keys, _null_safe_join_condition(keys), "left_anti"
    )


def insert_if_absent(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append ``rows`` with new keys to ``target``, leaving existing rows unchanged."""
    return target.unionByName(filter_new_rows(target, rows, keys))


def _with_unique_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_key`` and assert that it is unique, reusing the shuffle required by the join."""
    keyed = rows.withColumn("_key", struct(*keys))
    with_key_counts = keyed.withColumn(
        "_copies", count("*").over(Window.partitionBy("_key"))
    )
    error_message = concat(lit("duplicate key "), col("_key").cast("string"))
    return with_key_counts.filter(
        assert_true(col("_copies") == 1, error_message).isNull()
    )


def upsert(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    update: Iterable[str] | Mapping[str, Column],
) -> DataFrame:
    """Insert rows with new keys and overwrite the ``update`` columns of matched rows.

    No rows are deleted. Both sides must have the columns of ``target``. A duplicate key on either
    side fails the job, so writing the result commits nothing. ``update`` may map each column to an
    update condition built from ``stored`` and ``incoming``. Incoming NULLs overwrite existing
    values like any other update.
    """
    is_insert = stored("_key").isNull()
    has_incoming = incoming("_key").isNotNull()
    if isinstance(update, Mapping):
        update_conditions = {
            name: is_insert | (has_incoming & condition)
            for name, condition in update.items()
        }
    else:
        update_conditions = dict.fromkeys(update, has_incoming)

    def merge_column(name: str) -> Column:
        return (
            when(update_conditions.get(name, is_insert), incoming(name))
            .otherwise(stored(name))
            .alias(name)
        )

    stored_df = _with_unique_key(target, keys).alias("stored")
    incoming_df = _with_unique_key(rows, keys).alias("incoming")
    return stored_df.join(
        incoming_df, stored("_key") == incoming("_key"), "full"
    ).select(*map(merge_column, target.columns))
