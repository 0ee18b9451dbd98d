"""Feed health reports built from run events and data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.clock import fetch_slot, seconds_between
from marketlake.functions.decimals import safe_divide
from marketlake.operators.ordered import median_of, running, rank_distinct_values
from marketlake.operators.runs import (
    METRIC_COUNTS,
    aggregate_run_events,
    metric_count,
    latest_metric_struct,
)


def _get_feed_runs(events: DataFrame) -> DataFrame:
    return aggregate_run_events(events).filter(col("dag_id").isNotNull())


def summarize_feed_quality(events: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Return each feed's latest quality metrics and its all-time quality score."""
    total = col("total_records")
    valid = col("valid_records")
    run_metrics = quality_log.groupBy("run_id").agg(
        latest_metric_struct().alias("newest"),
        count("*").alias("metric_rows"),
        F.sum(when(total.isNotNull(), valid)).alias("valid"),
        F.sum(when(valid.isNotNull(), total)).alias("total"),
    )
    return (
        _get_feed_runs(events)
        .join(run_metrics, "run_id", "left")
        .groupBy("dag_id")
        .agg(
            F.max("newest").alias("newest"),
            zeroifnull(F.sum("metric_rows")).alias("metric_rows"),
            safe_divide(F.sum("valid") * 100.0, F.sum("total")).alias("overall_score"),
        )
        .select(
            "dag_id",
            "newest.metric_id",
            *[metric_count("newest", name).alias(name) for name in METRIC_COUNTS],
            "metric_rows",
            "overall_score",
        )
    )


def summarize_reliability(events: DataFrame) -> DataFrame:
    """Return run outcomes, median duration, top failing task and missed six-hour slots per feed."""
    runs = _get_feed_runs(events)
    status = col("status")
    successes = count_if(status == "success")
    failures = count_if(status == "failed")
    expected_slots = F.max("slot") - F.min("slot") + 1
    outcomes = (
        runs.withColumn("slot", fetch_slot(col("start_time")))
        .groupBy("dag_id")
        .agg(
            count("*").alias("runs"),
            successes.alias("successes"),
            failures.alias("failures"),
            count_if(status == "running").alias("still_running"),
            safe_divide(successes, successes + failures).alias("success_rate"),
            zeroifnull(expected_slots - count_distinct("slot")).alias("missed_slots"),
        )
    )
    median_durations = (
        rank_distinct_values(
            runs.filter(status == "success"), ["dag_id"], "duration_seconds"
        )
        .groupBy("dag_id")
        .agg(median_of("duration_seconds").alias("median_seconds"))
    )
    top_failing_tasks = (
        runs.filter(status == "failed")
        .groupBy("dag_id", "failed_task")
        .count()
        .groupBy("dag_id")
        .agg(
            min_by("failed_task", struct(-col("count"), "failed_task")).alias(
                "worst_task"
            )
        )
    )
    return (
        outcomes.join(median_durations, "dag_id", "left")
        .join(top_failing_tasks, "dag_id", "left")
        .select(*outcomes.columns[:-1], "median_seconds", "worst_task", "missed_slots")
    )


def find_outages(events: DataFrame) -> DataFrame:
    """Find each feed's outages (consecutive failed runs) and their time to recovery.

    Failed runs belong to the same outage if they share the same next successful run.
    """
    finished_runs = _get_feed_runs(events).filter("status <> 'running'")
    run_end = struct("end_time", "run_id")
    runs_with_recovery = running(
        finished_runs.select("dag_id", "end_time", "run_id", "status"),
        ["dag_id"],
        [desc("end_time"), desc("run_id")],
        F.min,
        {"recovery": when(col("status") == "success", run_end)},
    )
    failed_at = col("first.end_time")
    recovered_at = col("recovery.end_time")
    return (
        runs_with_recovery.filter("status = 'failed'")
        .groupBy("dag_id", "recovery")
        .agg(F.min(run_end).alias("first"), count("*").alias("failed_runs"))
        .select(
            col("first.run_id").alias("first_run_id"),
            "dag_id",
            failed_at.alias("failed_at"),
            "failed_runs",
            recovered_at.alias("recovered_at"),
            seconds_between(failed_at, recovered_at)
            .cast("double")
            .alias("outage_seconds"),
        )
    )
