"""Write an audit record at the start and end of every warehouse run."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql.functions import lit

from marketlake.functions.clock import duration_seconds, stamp, utc_now
from marketlake.functions.decimals import SCORE_TYPE
from marketlake.functions.text import failure_text
from marketlake.operators.runs import audited_count
from marketlake.plans.landing import LandingReport
from marketlake.plans.quality import QualityReport
from marketlake.schemas import RUN_COUNTS, WAREHOUSE_RUNS
from marketlake.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass
class Run:
    """The state of a pipeline run. ``task`` is the current stage."""

    run_id: int
    feed: str
    start_time: datetime
    clock: datetime | None = None
    task: str | None = None
    landing: LandingReport | None = None
    quality: QualityReport | None = None
    gold_dates: list[date] = field(default_factory=list)


def _write_run_record(
    store: TableStore, run: Run, status: str, error: str | None = None
) -> None:
    start = stamp(run.start_time)
    end = stamp(None if status == "running" else utc_now())
    columns = {
        "run_id": lit(run.run_id).cast("bigint"),
        "dag_id": lit(run.feed),
        "start_time": start,
        "end_time": end,
        "duration_seconds": duration_seconds(start, end),
        "status": lit(status),
        "run_clock": stamp(run.clock),
        "refused_pages": lit(run.landing and sum(run.landing.refused.values())).cast(
            "bigint"
        ),
        "quality_score": lit(run.quality and run.quality.quality_score).cast(
            SCORE_TYPE
        ),
    }
    for name, count in zip(RUN_COUNTS, run.quality or (0, 0, 0)):
        columns[name] = audited_count(lit(count).cast("bigint"), lit(status))
    if status == "failed":
        columns["failed_task"] = lit(run.task).cast("string")
        columns["error_message"] = failure_text(lit(run.task), lit(error))
    store.replace(
        WAREHOUSE_RUNS, store.spark.range(1, numPartitions=1).withColumns(columns)
    )


def _finalize_run(
    store: TableStore, run: Run, status: str, error: str | None = None
) -> None:
    """Write the final status, logging audit errors so they never fail a run or mask its error."""
    try:
        _write_run_record(store, run, status, error)
    except Exception:
        log.exception("could not close run %d as %s", run.run_id, status)


@contextmanager
def audited_run(
    store: TableStore, feed: str, clock: datetime | None = None
) -> Iterator[Run]:
    """Record the block as a run: ``running`` on entry, then ``success`` or ``failed`` on exit."""
    run = Run(
        (store.highest_partition(WAREHOUSE_RUNS) or 0) + 1, feed, utc_now(), clock
    )
    _write_run_record(store, run, "running")
    try:
        yield run
    except Exception as error:
        _finalize_run(store, run, "failed", str(error) or None)
        raise
    _finalize_run(store, run, "success")
