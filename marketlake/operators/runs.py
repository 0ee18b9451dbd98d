"""Build the run audit by aggregating start and end events and attaching quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    nullifzero,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.clock import duration_seconds
from marketlake.functions.text import failure_text
from marketlake.operators.ordered import as_of_join, running
from marketlake.schemas import RUN_COUNTS, RUN_FIELDS

RUN_COLUMNS = [field.name for field in RUN_FIELDS]
METRIC_COUNTS = ("total_records", "valid_records", "invalid_records")
_METRIC_ORDER = ("execution_timestamp", "metric_id")


def aggregate_run_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per run with its earliest start and the outcome of its latest end event.

    Duplicate and out-of-order events have no effect. ``failed_task`` names the task of a failed
    run, and ``extra_aggs`` are additional aggregates over a run's events.
    """
    status = col("status")
    event_struct = struct("event_ts", "event_id", "status", "task_id", "error_text")
    runs = events.groupBy("run_id").agg(
        F.min("dag_id").alias("dag_id"),
        F.min(when(status == "running", col("event_ts"))).alias("start_time"),
        F.max(when(status.isin("success", "failed"), event_struct)).alias("ending"),
        *extra_aggs,
    )
    end_event = col("ending")
    is_failed = end_event["status"] == "failed"
    return runs.withColumns(
        {
            "end_time": end_event["event_ts"],
            "duration_seconds": duration_seconds(
                col("start_time"), end_event["event_ts"]
            ),
            "status": coalesce(end_event["status"], lit("running")),
            "error_message": when(
                is_failed, failure_text(end_event["task_id"], end_event["error_text"])
            ),
            "failed_task": when(
                is_failed, coalesce(end_event["task_id"], lit("unknown"))
            ),
        }
    ).drop("ending")


def audited_count(count: Column, status: Column) -> Column:
    """Return the count to audit: NULL while running, and NULL instead of 0 for a failed run."""
    return when(status == "success", count).when(status == "failed", nullifzero(count))


def latest_metric_struct() -> Column:
    """Aggregate to the latest quality metric, as a struct that sorts chronologically."""
    return F.max(struct(*_METRIC_ORDER, *METRIC_COUNTS))


def metric_count(metric_col: str, name: str) -> Column:
    """Return a count from the ``metric_col`` struct, even if NULL, or 0 if the struct is NULL."""
    return when(col(metric_col).isNull(), 0).otherwise(col(metric_col)[name])


def latest_metrics(quality_log: DataFrame) -> DataFrame:
    """Return one row with the latest quality metric's counts, or zeros if the log is empty."""
    latest = quality_log.agg(latest_metric_struct().alias("newest"))
    return latest.select(
        *[metric_count("newest", name).alias(name) for name in METRIC_COUNTS]
    )


def _run_counts(metric_col: str) -> list[Column]:
    return [
        audited_count(metric_count(metric_col, source), col("status")).alias(name)
        for name, source in zip(RUN_COUNTS, METRIC_COUNTS)
    ]


def _with_latest_metric_as_of_end(
    events: DataFrame, quality_log: DataFrame
) -> DataFrame:
    runs = aggregate_run_events(events).select(*RUN_COLUMNS)
    return as_of_join(
        runs, quality_log, ("end_time", "run_id"), _METRIC_ORDER, "on_record"
    )


def build_run_audit(events: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Return runs with the latest counts as of their end time, whichever run wrote them."""
    runs = _with_latest_metric_as_of_end(events, quality_log)
    return runs.select(*RUN_COLUMNS, *_run_counts("on_record"))


def build_run_ledger(events: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Return runs with their own counts, flagged where ``build_run_audit`` uses another run's."""
    run_metrics = quality_log.groupBy("run_id").agg(latest_metric_struct().alias("own"))
    as_of_metric = col("on_record")
    is_misattributed = as_of_metric.isNotNull() & ~as_of_metric["run_id"].eqNullSafe(
        col("run_id")
    )
    return (
        _with_latest_metric_as_of_end(events, quality_log)
        .join(run_metrics, "run_id", "left")
        .select(
            *RUN_COLUMNS,
            "own.metric_id",
            *_run_counts("own"),
            is_misattributed.alias("misattributed"),
        )
    )


def runs_to_events(runs: DataFrame) -> DataFrame:
    """Convert warehouse audit rows into the start and end events that the run reports read."""
    template = "named_struct('event_id', 2 * run_id + {}, 'event_ts', {}, 'status', {})"
    event_exprs = template.format(0, "start_time", "'running'"), template.format(
        1, "end_time", "status"
    )
    return runs.select(
        "run_id",
        "dag_id",
        col("failed_task").alias("task_id"),
        regexp_replace("error_message", r"^\[task: .*?\] ", "").alias("error_text"),
        inline(array(*map(expr, event_exprs))),
    ).filter(isnotnull("event_ts"))


def runs_to_quality_log(runs: DataFrame) -> DataFrame:
    """Build a quality log from the counts of warehouse runs that validated at least one quote."""
    counts = [
        zeroifnull(source).alias(name)
        for source, name in zip(RUN_COUNTS, METRIC_COUNTS)
    ]
    return runs.filter(isnotnull("quality_score")).select(
        col("run_id").alias("metric_id"),
        "run_id",
        col("end_time").alias("execution_timestamp"),
        *counts,
    )


def build_run_history(runs: DataFrame) -> DataFrame:
    """Return scheduled runs with the latest counts as of their end, and failure recovery times."""
    with_metrics = as_of_join(
        runs,
        runs_to_quality_log(runs),
        ("end_time", "run_id"),
        _METRIC_ORDER,
        "on_record",
    )
    success_times = {"next_success": when(col("status") == "success", col("run_clock"))}
    scheduled = with_metrics.filter(isnotnull("run_clock"))
    return running(scheduled, [], [desc("run_id")], F.min, success_times).select(
        "run_clock",
        "status",
        "failed_task",
        "refused_pages",
        "quality_score",
        *_run_counts("on_record"),
        when(col("status") == "failed", col("next_success")).alias("recovered_at"),
    )
