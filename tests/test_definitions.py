"""Compare each exact query with its SQL definition, and check queries on empty tables."""

import os

import pytest

from marketlake.catalog import discover_queries
from marketlake.definitions import list_statement_names
from tests.support import (
    assert_matches_definition,
    selected_cases,
    run_cases_concurrently,
)

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if name in list_statement_names()]
CASES = [(name, tables) for name in EXACT_QUERIES for tables in ("sample", "odd")]
# Exclude the run history, which lists failed runs even when the input is empty.
CASES += [(name, "empty") for name in QUERIES if name != "warehouse_run_history"]
# These queries carry running totals across range partitions.
RANGE_QUERIES = [
    "run_ledger",
    "quality_gate_release",
    "quote_freshness",
    "rank_consistency",
    "run_outages",
    "prices_in_top_coin",
    "market_breadth",
    "market_concentration",
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd, empty):
    data_dirs = {"odd": odd, "empty": empty}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = request.getfixturevalue("sample")

    def compare(name, tables):
        data_dir = data_dirs[tables]
        result_df = QUERIES[name](spark, data_dir)
        if name in EXACT_QUERIES:
            assert_matches_definition(result_df, data_dir, name)
        else:
            assert result_df.collect() == []

    return run_cases_concurrently(compare, selected_cases(request))


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_its_definition(request, comparisons, name, tables):
    request.getfixturevalue(tables)
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", RANGE_QUERIES)
def test_result_does_not_depend_on_partition_boundaries(
    spark, odd, many_partitions, name
):
    assert_matches_definition(QUERIES[name](spark, odd), odd, name)
