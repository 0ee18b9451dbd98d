"""Test each report against a hand-computed result, independently of its SQL definition."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from marketlake.catalog import discover_queries
from tests.support import (
    BASE_TIME,
    add_rows,
    day,
    selected_cases,
    run_cases_concurrently,
)
from tests.worked_examples import EXAMPLES


def shorthand(value) -> str:
    if isinstance(value, datetime):
        return f"h{(value - BASE_TIME) / timedelta(hours=1):g}"
    if isinstance(value, date):
        return f"d{(value - day(0)).days}"
    if isinstance(value, float | Decimal):
        return f"{round(float(value), 12) + 0.0:g}"
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_report(name):
        return discover_queries()[name](
            spark, add_rows(tmp_dir / name, **EXAMPLES[name][0])
        ).collect()

    tmp_dir = tmp_path_factory.mktemp("examples")
    return run_cases_concurrently(run_report, selected_cases(request))


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_worked_example(results, name):
    actual = [" ".join(map(shorthand, row)) for row in results[name,].result()]
    assert sorted(actual) == sorted(
        line.strip() for line in EXAMPLES[name][1].splitlines()
    )
