"""Table constraints that Parquet does not enforce: types, lengths, NOT NULL and unique keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketlake.schemas import Field, Table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


class Check(NamedTuple):
    """A column-level rule and the predicate that is true for rows that violate it."""

    column: str
    rule: str
    broken: Column


def coerce(value: Column, field: Field) -> Column:
    """Cast ``value`` to the field's type, rounding half up. Return NULL if it does not fit."""
    if field.max_length is not None:
        text = value.cast("string")
        return when(length(text) <= field.max_length, text)
    is_integral = field.type in ("int", "bigint")
    if not is_integral and not field.type.startswith("decimal"):
        return value.try_cast(field.type)
    # Rescaling 1e-99999999 as a decimal would take minutes; as a double it underflows to 0.
    is_zero = value.try_cast("double") == 0
    rounded = value.try_cast("decimal(19,0)" if is_integral else field.type)
    return when(is_zero, 0).otherwise(rounded).try_cast(field.type)


def get_coercion_rule(field: Field) -> str:
    """Return the rule name to report when ``coerce`` fails for ``field``."""
    return "bad_text" if field.type == "string" else "overflow"


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select ``fields`` in order, defaulting missing columns and coercing mismatched types."""
    dtypes = dict(df.dtypes)
    select_exprs = []
    for field in fields:
        if field.name not in dtypes:
            select_exprs.append(
                f"CAST({field.default} AS {field.type}) AS {field.name}"
            )
            continue
        if dtypes[field.name] != field.type:
            df = df.withColumn(field.name, coerce(col(field.name), field))
        select_exprs.append(field.name)
    return df.selectExpr(*select_exprs)


def not_null_checks(columns: Iterable[str]) -> list[Check]:
    """Build a NOT NULL check for each column."""
    return [Check(name, "missing", col(name).isNull()) for name in columns]


def build_table_checks(table: Table, dtypes: dict[str, str]) -> list[Check]:
    """Build the row-level checks for ``table`` that columns with these ``dtypes`` could fail."""
    checks = not_null_checks(field.name for field in table.fields if field.required)
    for field in table.fields:
        if field.max_length is not None or dtypes[field.name] != field.type:
            value = col(field.name)
            coercion_failed = value.isNotNull() & coerce(value, field).isNull()
            checks.append(Check(field.name, get_coercion_rule(field), coercion_failed))
    return checks


def violated_rules(checks: Iterable[Check]) -> Column:
    """Return a row's failed checks as an array of ``column: rule`` labels."""
    labels = [when(check.broken, f"{check.column}: {check.rule}") for check in checks]
    return array_compact(array(*labels))


def count_violations(
    df: DataFrame, checks: list[Check], unique_key: tuple[str, Column] | None = None
) -> DataFrame:
    """Count violations in a single pass, returning one row per check.

    ``unique_key`` is a ``(label, key)`` pair. It adds a ``duplicate_key`` rule that counts all rows
    after the first for each non-null key.
    """
    rules = [
        (check.column, check.rule, f"broken_{i}") for i, check in enumerate(checks)
    ]
    count_exprs = [
        count_if(check.broken).alias(f"broken_{i}") for i, check in enumerate(checks)
    ]
    count_exprs.append(count("*").alias("rows_checked"))
    if unique_key is None:
        totals = df.agg(*count_exprs)
    else:
        label, key = unique_key
        rules.append((label, "duplicate_key", "repeats"))
        counts_by_key = (
            df.groupBy(key.alias("key"))
            .agg(*count_exprs)
            .withColumn(
                "repeats", when(col("key").isNotNull(), col("rows_checked") - 1)
            )
            .drop("key")
        )
        totals = counts_by_key.agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in counts_by_key.columns]
        )
    result_structs = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            col(count_col).alias("violations"),
        )
        for column, rule, count_col in rules
    ]
    return totals.select(inline(array(*result_structs)), "rows_checked")


def violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each constraint of ``table``, including key uniqueness."""
    unique_key = (",".join(table.key), struct(*table.key))
    return count_violations(df, build_table_checks(table, dict(df.dtypes)), unique_key)


def enforce_unique_key(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df``, or raise ``ConstraintError`` on a duplicate key. Reads only key columns."""
    if (
        duplicate := df.groupBy(*table.key)
        .count()
        .filter("count > 1")
        .orderBy(*table.key)
        .first()
    ):
        raise ConstraintError(f"duplicate key for {table.name}: {duplicate.asDict()}")
    return df


def enforce_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the schema of ``table``, raising ``ConstraintError`` on any violation."""
    failed_checks = violations(df, table).filter("violations > 0").collect()
    if failed_checks:
        details = "; ".join(
            f"{row.column_name}: {row.rule} ({row.violations})" for row in failed_checks
        )
        raise ConstraintError(f"rows do not fit {table.name}: {details}")
    return conform_to_schema(df, table.fields)
