"""Match key normalization and audit message formatting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    format_string,
    lit,
    nullif,
    size,
    translate,
    trim,
    when,
)


def match_key(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, returning NULL if the result is empty."""
    return nullif(translate(trim(text), ascii_uppercase, ascii_lowercase), lit(""))


def rejection_reason(errors: Column) -> Column:
    """Join an array of error messages into one line, or return NULL if there are none."""
    return when(size(errors) > 0, array_join(errors, " | "))


def failure_text(task: Column, error: Column) -> Column:
    """Format a failed run's error message, prefixed with the failing task's name."""
    return format_string(
        "[task: %s] %s",
        coalesce(task, lit("unknown")),
        coalesce(error, lit("Unknown error")),
    )
