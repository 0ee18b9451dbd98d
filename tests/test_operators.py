"""Tests comparing the generic operators with brute-force results on small datasets."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketlake.operators.components import connected_components
from marketlake.operators.constraints import (
    ConstraintError,
    conform_to_schema,
    enforce_constraints,
    violations,
)
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.merge import (
    incoming,
    insert_if_absent,
    latest_per_key,
    stored,
    upsert,
)
from marketlake.operators.ordered import (
    as_of_join,
    median_of,
    percentile_of,
    running,
    rank_distinct_values,
)
from marketlake.operators.reports import top_coin
from marketlake.operators.runs import latest_metrics
from marketlake.schemas import QUALITY_LOG, SILVER, Field, Table
from tests.support import day, frame, hour, make_snapshot, sorted_tuples

ROW_SCHEMA = "key string, kept int, changed int"
PRICES = Table(
    "test",
    "prices",
    (
        Field("code", "string", required=True, max_length=3),
        Field("price", "decimal(4,2)"),
    ),
    key=("code",),
)


def test_upsert_overwrites_only_the_listed_columns(spark):
    target_df = spark.createDataFrame(
        [("a", 1, 1), ("b", None, 2), (None, 3, 3)], ROW_SCHEMA
    )
    source_df = spark.createDataFrame(
        [("b", 9, None), ("c", 9, 9), (None, 9, 9)], ROW_SCHEMA
    )
    merged_df = upsert(target_df, source_df, ["key"], ["changed"])
    assert sorted_tuples(merged_df) == [
        (None, 3, 9),
        ("a", 1, 1),
        ("b", None, None),
        ("c", 9, 9),
    ]


def test_upsert_supports_conditional_updates(spark):
    target_df = spark.createDataFrame([("a", 1, 5), ("b", 1, 5)], ROW_SCHEMA)
    source_df = spark.createDataFrame([("a", 2, 4), ("b", 2, 6)], ROW_SCHEMA)
    merged_df = upsert(
        target_df,
        source_df,
        ["key"],
        {"changed": incoming("changed") > stored("changed")},
    )
    assert sorted_tuples(merged_df) == [("a", 1, 5), ("b", 1, 6)]


def test_insert_if_absent_preserves_existing_rows(spark):
    target_df = spark.createDataFrame([("a", 1, 1), (None, 1, 1)], ROW_SCHEMA)
    source_df = spark.createDataFrame(
        [("a", 2, 2), (None, 2, 2), ("b", 2, 2)], ROW_SCHEMA
    )
    merged_df = insert_if_absent(target_df, source_df, ["key"])
    assert sorted_tuples(merged_df) == [(None, 1, 1), ("a", 1, 1), ("b", 2, 2)]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = spark.createDataFrame([("a", 1, 7), ("a", 2, None), ("b", 1, 8)], ROW_SCHEMA)
    assert sorted_tuples(latest_per_key(df, ["key"], ["kept"])) == [
        ("a", 2, None),
        ("b", 1, 8),
    ]


def test_join_group_aggregates_is_null_safe(spark):
    df = spark.createDataFrame([("a", 1, 1), (None, 2, 2), (None, 3, 3)], ROW_SCHEMA)
    joined_df = join_group_aggregates(df, df.groupBy("key").count(), ["key"])
    assert sorted_tuples(joined_df, "kept", "count") == [(1, 1), (2, 2), (3, 2)]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_totals_span_range_partitions(spark, many_partitions, inclusive):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), n, rng.randrange(9))
        for n in range(400)
    ]
    totals_df = running(
        spark.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        F.sum,
        {"total": col("value")},
        inclusive,
    )
    expected = []
    for key, position, _ in rows:
        group = [row for row in rows if row[0] == key]
        window_values = [
            value for _, other, value in group if other < position + inclusive
        ]
        expected.append(
            (
                position,
                sum(window_values) if window_values else None,
                sum(row[2] for row in group),
            )
        )
    assert sorted_tuples(totals_df, "at", "total", "total_overall") == expected


def test_as_of_join_matches_latest_row_and_breaks_ties_by_highest_id(
    spark, many_partitions
):
    rng = random.Random(2)
    right_rows = [(rng.randrange(5, 40) * 3, row_id) for row_id in range(50)]
    left_rows = [
        (rng.choice([60, None, rng.randrange(130)]), row_id) for row_id in range(300)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(left_rows, "at int, probe int"),
        spark.createDataFrame(right_rows, "since int, id int"),
        ("at", "probe"),
        ("since", "id"),
        "mark",
    )
    assert sorted_tuples(joined_df, "probe", "mark") == [
        (
            left_id,
            max(
                (row for row in right_rows if ts is not None and row[0] <= ts),
                default=None,
            ),
        )
        for ts, left_id in left_rows
    ]


def test_percentiles_are_exact_and_skip_nulls(spark, many_partitions):
    groups = {
        "even": [1, 2, 4, 8],
        "hot": [5] * 90 + list(range(110)),
        "none": [],
        "one": [3],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles_df = (
        rank_distinct_values(
            spark.createDataFrame(rows, "key string, value int"), ["key"], "value"
        )
        .groupBy("key")
        .agg(median_of("value"), percentile_of("value", 50), percentile_of("value", 95))
    )
    assert sorted_tuples(percentiles_df) == [
        ("even", 3.0, 2, 8),
        ("hot", 9.5, 9, 99),
        ("none", None, None, None),
        ("one", 3.0, 3, 3),
    ]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(300, 600), 300)
    edges = [(n, n + 1) for n in range(250)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    edges += [(999, n) for n in range(900, 1000)]
    parents = list(range(1000))

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parents[high] = low
    roots_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert sorted_tuples(roots_df) == [
        (node, find(node)) for node in range(1000) if find(node) != node
    ]


def test_conform_to_schema_fills_defaults_and_rounds_to_declared_types(spark):
    fields = [
        *PRICES.fields,
        Field("rank", "int"),
        Field("label", "string", default="upper(code)"),
    ]
    df = spark.createDataFrame(
        [("abc", "1.005", 2.5, "x")], ["code", "price", "rank", "extra"]
    )
    assert sorted_tuples(conform_to_schema(df, fields)) == [
        ("abc", Decimal("1.01"), 3, "ABC")
    ]


def test_constraint_violations_are_counted_and_rejected(spark):
    df = spark.createDataFrame(
        [("abc", 1.0), ("abc", 99.995), ("abcd", None), (None, 1.0)],
        "code string, price double",
    )
    assert sorted_tuples(violations(df, PRICES)) == [
        ("code", "bad_text", 1, 4),
        ("code", "duplicate_key", 1, 4),
        ("code", "missing", 1, 4),
        ("price", "overflow", 1, 4),
    ]
    with pytest.raises(ConstraintError, match="price: overflow"):
        enforce_constraints(df, PRICES)
    valid_df = df.filter("code = 'abc' AND price < 2")
    assert sorted_tuples(enforce_constraints(valid_df, PRICES)) == [
        ("abc", Decimal("1.00"))
    ]


def test_top_coin_requires_rank_one_and_breaks_ties_by_cap_then_id(spark):
    rows = [
        make_snapshot(coin, 0, cap=cap) for coin, cap in (("b", 5), ("a", 5), ("0", 4))
    ]
    rows += [make_snapshot("z", date, cap=9, rank=2) for date in (0, 1)]
    assert sorted_tuples(top_coin(frame(spark, SILVER, rows))) == [(day(0), "a", 5)]


def test_latest_metrics_returns_latest_row_or_zeros_when_empty(spark):
    rows = [
        {"metric_id": 9, "execution_timestamp": hour(0), "total_records": 1},
        {"metric_id": 1, "execution_timestamp": hour(1), "total_records": 2},
        {
            "metric_id": 2,
            "execution_timestamp": hour(1),
            "total_records": 3,
            "valid_records": 3,
        },
    ]
    assert sorted_tuples(latest_metrics(frame(spark, QUALITY_LOG, rows))) == [
        (3, 3, None)
    ]
    assert sorted_tuples(latest_metrics(frame(spark, QUALITY_LOG, []))) == [(0, 0, 0)]
