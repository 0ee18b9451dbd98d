"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from marketlake.catalog import discover_queries
from marketlake.operators.lookup import broadcast_if_small, skew_join
from marketlake.operators.merge import filter_new_rows, upsert
from marketlake.operators.quotes import project_quotes_with_source_time
from marketlake.operators.reports import dominance, compute_performers_since
from marketlake.schemas import LANDING
from marketlake.sources.layers import read_silver
from marketlake.sources.store import Load, TableStore
from marketlake.sources.tables import read_table, repartition_small_scan
from tests.support import (
    add_rows,
    day,
    final_plan,
    frame,
    landed,
    payload,
    settings,
    make_snapshot,
    sorted_tuples,
)

QUERIES = discover_queries()
# The JVM does not JIT-compile methods with more than this many bytes of bytecode.
JIT_LIMIT = 8000


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each hash shuffle in the plan."""
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_read_since_prunes_older_partitions_and_pushes_down_filter(spark, root):
    store = TableStore(spark, root)
    for load_end in (10, 20):
        df = frame(spark, LANDING, [landed(load_end, payload())])
        store.append(LANDING, df, Load(load_end - 10, load_end))
    incremental_df = store.read_since(LANDING, 10)
    assert all("load_end=20" in file for file in incremental_df.inputFiles())
    assert "GreaterThan(ingestion_id,10)" in final_plan(incremental_df)


def test_initial_write_skips_join_with_missing_table(spark, root):
    empty_df = TableStore(spark, root).read(LANDING).select(*LANDING.columns)
    source_df = frame(spark, LANDING, [landed(1, payload())])
    assert "Join" not in final_plan(filter_new_rows(empty_df, source_df, LANDING.key))
    assert "Join" not in final_plan(
        upsert(empty_df, source_df, LANDING.key, ["payload"])
    )


def test_filters_on_typed_quotes_do_not_reparse_json(spark, odd):
    quotes_df = project_quotes_with_source_time(read_table(spark, odd, LANDING))
    plan = final_plan(
        quotes_df.filter("current_price > 1 AND symbol > 'a'").select("source_time")
    )
    # The second parse is the conditional one for numbers with exponents.
    assert plan.count("parseJson") == 2
    assert "ReadSchema: struct<payload:string>" in plan
    # The Python UDF receives only the payloads that the JVM parser rejected.
    assert len(re.findall("EvalPython", plan)) == 1
    assert re.search(r"ArrowEvalPython \[read\(_read#\d+\.refused\)", plan)


def test_generated_parsing_code_is_below_jit_limit(spark, odd, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        project_quotes_with_source_time(read_table(spark, odd, LANDING)).explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


def test_only_skewed_scans_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(1000 * cores, numPartitions=cores)
    assert repartition_small_scan(balanced_df, "id") is balanced_df
    if cores > 2:
        assert get_shuffle_keys(
            final_plan(repartition_small_scan(balanced_df.filter("id < 1000"), "id"))
        ) == ["id"]


def test_dominance_shuffles_only_the_daily_totals(spark, odd):
    plan = final_plan(dominance(read_silver(spark, odd)))
    assert get_shuffle_keys(plan) == ["snapshot_date"]
    assert "BroadcastHashJoin" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "coin_identity_history",
        "max_drawdown",
        "moving_average_crossovers",
        "period_returns",
        "price_ema",
        "price_spikes",
        "price_streaks",
        "rolling_volatility",
        "snapshot_forward_fill",
    ],
)
def test_per_coin_metrics_use_one_shuffle(spark, odd, name):
    assert get_shuffle_keys(final_plan(QUERIES[name](spark, odd))) == ["coin_id"]


@pytest.mark.parametrize(
    "name", ["top_movers", "quarantine_sample", "capped_index_weights"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(QUERIES[name](spark, odd))
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, max_bytes, join):
    df = spark.range(100).selectExpr("id", "CAST(id AS string) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = broadcast_if_small(df.filter("id < 2").select("key"), max_bytes)
        joined_df = skew_join(df, lookup_df, ["key"], "inner")
        assert join in final_plan(joined_df)
    assert sorted_tuples(joined_df) == [(0, "0"), (1, "1")]


def test_old_history_is_read_only_for_a_returning_coin(spark, tmp_path):
    history = [make_snapshot("steady", date) for date in range(12)] + [
        make_snapshot("away", 0, price=7)
    ]
    folder = add_rows(tmp_path, silver_snapshots=history)
    assert "Join" not in final_plan(
        compute_performers_since(read_silver(spark, folder), day(11))
    )

    add_rows(folder, silver_snapshots=[make_snapshot("away", 11)])
    performers_df = compute_performers_since(read_silver(spark, folder), day(11))
    assert "BroadcastHashJoin" in final_plan(performers_df)
    assert sorted_tuples(performers_df, "coin_id", "previous_price") == [
        ("away", 7),
        ("steady", 1),
    ]


def test_skewed_partition_is_split_when_joining_group_aggregates(spark):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert "skew=true" in final_plan(joined_df)
