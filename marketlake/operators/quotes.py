"""Parse valid payloads into the six typed quote columns."""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from marketlake.functions.json_text import field_has_type, field_text, string_field
from marketlake.operators.constraints import (
    Check,
    violated_rules,
    coerce,
    get_coercion_rule,
)
from marketlake.operators.validation import (
    meets,
    quote_rules,
    validate,
    with_rule_fields,
)
from marketlake.schemas import QUOTE_FIELDS

QUOTE_COLUMNS = [field.name for field in QUOTE_FIELDS]
# Maps column names to payload keys where the two differ.
_PAYLOAD_KEYS = {"coin_id": "id", "coin_name": "name"}


@cache
def _typed_fields() -> Column:
    columns = []
    for field in QUOTE_FIELDS:
        key = _PAYLOAD_KEYS.get(field.name, field.name)
        is_scalar = ~field_has_type(key, "array", "object")
        columns.append(
            when(is_scalar, coerce(field_text(key), field)).alias(field.name)
        )
    # Use a generator so that downstream filters do not re-evaluate the decimal casts.
    return inline(array(struct(*columns)))


def with_quote_columns(parsed: DataFrame) -> DataFrame:
    """Add the six typed columns from ``fields``; values that cannot be coerced become NULL."""
    return parsed.drop(*QUOTE_COLUMNS).select("*", _typed_fields())


@cache
def fits() -> Column:
    """Return whether all six columns of a valid payload were coerced to non-null values."""
    return reduce(operator.and_, [col(name).isNotNull() for name in QUOTE_COLUMNS])


def is_valid_quote() -> Column:
    """Return whether a ``parse_and_validate_quotes`` row passed validation and type coercion."""
    return col("valid") & fits()


def quote_constraint_checks() -> list[Check]:
    """Return one check per quote column that detects coercion failures in valid payloads."""
    return [
        Check(f.name, get_coercion_rule(f), col(f.name).isNull()) for f in QUOTE_FIELDS
    ]


def parse_and_validate_quotes(df: DataFrame) -> DataFrame:
    """Add the ``validate`` results and typed columns to every row, parsing each payload once."""
    return with_quote_columns(validate(df))


def candidate_quotes(
    df: DataFrame, strings: tuple[str, ...] = (), numbers: tuple[str, ...] = ()
) -> DataFrame:
    """Return typed rows with a valid ``payload``, including those that fail type coercion."""
    rules = quote_rules()
    return with_quote_columns(
        with_rule_fields(df, rules, strings, numbers).filter(meets(rules))
    )


def project_quotes(
    df: DataFrame, strings: tuple[str, ...] = (), numbers: tuple[str, ...] = ()
) -> DataFrame:
    """Return rows whose ``payload`` passes validation and coercion, adding the six typed columns.

    ``strings`` and ``numbers`` list additional payload keys to keep in ``fields``.
    """
    return candidate_quotes(df, strings, numbers).filter(fits())


def project_quotes_with_source_time(df: DataFrame) -> DataFrame:
    """Apply ``project_quotes`` and add the source timestamp as a string in ``source_time``."""
    quotes = project_quotes(df, strings=("last_updated",))
    return quotes.withColumn("source_time", string_field("last_updated"))


def set_aside(df: DataFrame, checks: list[Check], target: str) -> DataFrame:
    """Report the rows rejected from ``target`` because they violate any of ``checks``."""
    return df.filter(reduce(operator.or_, [check.broken for check in checks])).select(
        lit(target).alias("target"),
        "ingestion_id",
        "coin_id",
        violated_rules(checks).alias("violations"),
    )
