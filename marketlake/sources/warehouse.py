"""A table store that tracks the progress of each pipeline stage."""

from __future__ import annotations

import json
from collections.abc import Iterable
from contextlib import closing, suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from marketlake.functions.clock import as_utc
from marketlake.schemas import (
    BRONZE,
    BY_LOAD,
    CURSORS,
    LANDING,
    MEDALLION_TABLES,
    SILVER,
    STAGING,
    WAREHOUSE_RUNS,
)
from marketlake.sources.store import Load, TableStore
from marketlake.sources.tables import table_path

QUALITY_STAGE = "quality_check"
BRONZE_STAGE = "bronze_upsert"
SILVER_STAGE = "silver_upsert"
GOLD_STAGE = "gold_upsert"

# The table that each stage consumes.
STAGE_INPUTS = {
    QUALITY_STAGE: LANDING,
    BRONZE_STAGE: STAGING,
    SILVER_STAGE: BRONZE,
    GOLD_STAGE: SILVER,
}
# Tables overwritten by partition swap. A crash during a swap can lose the partition.
_REPLACED_TABLES = [
    t for t in MEDALLION_TABLES if t.partition != BY_LOAD and t != WAREHOUSE_RUNS
]


class MissingPartitionError(RuntimeError):
    """A previously written partition no longer exists."""


class ClockError(ValueError):
    """A run's timestamp is earlier than the latest recorded run or silver partition."""


@dataclass(frozen=True)
class Progress:
    """Pipeline state persisted between runs. Timestamps and dates are ISO strings."""

    revision: int = 0
    cursors: dict[str, int] = field(default_factory=dict)
    """The highest ingestion id that each stage has consumed."""
    clock: str | None = None
    """The timestamp of the latest scheduled run."""
    last_counts: list[int] | None = None
    """The total and valid row counts of the latest load."""
    filing: list | None = None
    """The run timestamp and highest ingestion id of the in-progress silver load."""
    changed_dates: list[str] | None = None
    """The silver dates written since the last gold refresh, or None if unknown."""
    opening_history: int | None = None
    """The modification time of the initial silver table as of the last gold refresh."""
    settled_before: str | None = None
    """The cutoff date before which settled prices are used instead of the full history."""
    partitions: dict[str, list[str]] = field(default_factory=dict)
    """The expected partitions of each table overwritten by partition swap."""


class Warehouse(TableStore):
    """The medallion tables and their ``Progress``.

    Progress revisions alternate between two JSON files, so a crash during a write leaves the
    previous revision intact, and the read cost does not grow with the number of runs.
    """

    def _slot(self, revision: int):
        return self._locate(f"{self.path(CURSORS)}/progress-{revision % 2}")

    @cached_property
    def progress(self) -> Progress:
        """The latest valid revision, falling back to the initial cursors table."""
        revisions = []
        for fs, path in map(self._slot, (0, 1)):
            if fs.exists(path):
                with closing(fs.open(path)) as stream, suppress(ValueError):
                    revisions.append(
                        Progress(**json.loads(bytes(stream.readAllBytes())))
                    )
        if revisions:
            return max(revisions, key=lambda progress: progress.revision)
        if not self.opens_with(CURSORS):
            return Progress()
        rows = (
            self.read(CURSORS).filter(col("stage_name").isin(*STAGE_INPUTS)).collect()
        )
        return Progress(
            cursors={row.stage_name: row.last_ingestion_id or 0 for row in rows}
        )

    def record(self, **changes) -> None:
        """Persist a new progress revision if any field changed."""
        progress = replace(self.progress, **changes)
        if progress != self.progress:
            progress = replace(progress, revision=progress.revision + 1)
            fs, path = self._slot(progress.revision)
            with closing(fs.create(path)) as stream:
                stream.write(json.dumps(asdict(progress)).encode())
            self.progress = progress

    def seed_cursors(self) -> None:
        """Initialize missing stage cursors to 0, leaving existing cursors unchanged."""
        self.record(cursors=dict.fromkeys(STAGE_INPUTS, 0) | self.progress.cursors)

    def initialize(self) -> None:
        """Create missing tables and seed missing cursors. Safe to call on an existing warehouse."""
        for table in MEDALLION_TABLES:
            self.make_folder(self.path(table))
        self.seed_cursors()

    def require_intact(self) -> None:
        """Raise ``MissingPartitionError`` on a missing partition to prevent empty or stale reads."""
        for table in _REPLACED_TABLES:
            expected = self.progress.partitions.get(table.name)
            if expected and (
                missing := sorted(set(expected) - set(self.partitions(table)))
            ):
                message = f"{self.path(table)} has lost {table.partition.name} {', '.join(missing)}"
                raise MissingPartitionError(
                    f"{message}; restore or rebuild it before the next run"
                )

    def note_partitions(self) -> None:
        """Add the current partitions to those that ``require_intact`` expects."""
        known = self.progress.partitions
        merged = {
            t.name: sorted({*known.get(t.name, ()), *self.partitions(t)})
            for t in _REPLACED_TABLES
        }
        self.record(partitions=merged)

    def accept_losses(self) -> None:
        """Reset the expected partitions so that runs can continue after unrecoverable data loss."""
        self.record(partitions={}, settled_before=None)
        self.note_partitions()

    def advance_clock(self, clock: datetime) -> None:
        """Record a scheduled run's timestamp, rejecting one that would backdate new prices."""
        run_time = as_utc(clock).isoformat()
        latest_time = max([self.progress.clock or "", *self.partitions(SILVER)])
        if run_time < latest_time:
            raise ClockError(
                f"the clock {run_time} lies before {latest_time}, which is already filed"
            )
        self.record(clock=run_time)

    def _opening_history(self) -> int | None:
        if not self.opens_with(SILVER):
            return None
        fs, path = self._locate(table_path(self.opening, SILVER))
        return fs.getFileStatus(path).getModificationTime()

    def announce_dates(self, dates: Iterable[date] | None) -> None:
        """Mark silver dates for the next gold refresh before writing them. None marks all dates."""
        pending = self.progress.changed_dates
        full_refresh = dates is None or pending is None
        self.record(
            changed_dates=None if full_refresh else sorted({*pending, *map(str, dates)})
        )

    def announced_dates(self) -> list[date] | None:
        """Return the silver dates pending a gold refresh, or None if any date may have changed."""
        progress = self.progress
        if (
            progress.changed_dates is None
            or progress.opening_history != self._opening_history()
        ):
            return None
        return list(map(date.fromisoformat, progress.changed_dates))

    def clear_dates(self) -> None:
        """Record that gold is up to date with silver."""
        self.record(changed_dates=[], opening_history=self._opening_history())

    def cursor(self, stage: str) -> int:
        """Return the highest id consumed by ``stage``, or 0 if its cursor is missing or NULL."""
        if stage not in STAGE_INPUTS:
            raise ValueError(
                f"unknown stage {stage!r}; expected one of {', '.join(STAGE_INPUTS)}"
            )
        return self.progress.cursors.get(stage, 0)

    def move_cursor(self, stage: str, position: int) -> None:
        """Advance or rewind the cursor of ``stage`` to the ingestion id ``position``."""
        if position < self.cursor(stage) and stage == GOLD_STAGE:
            self.announce_dates(None)
        self.note_partitions()
        cleared_fields = {"filing": None} if stage == SILVER_STAGE else {}
        self.record(cursors=self.progress.cursors | {stage: position}, **cleared_fields)

    def unread(self, stage: str) -> DataFrame:
        """Return the input rows that ``stage`` has not yet processed."""
        cursor = self.cursor(stage)
        return self.read_since(STAGE_INPUTS[stage], cursor)

    def next_load(
        self, stage: str, after: int | None = None
    ) -> tuple[DataFrame, Load | None]:
        """Return the input rows past the cursor (or ``after``) and their id range, None if empty."""
        cursor = self.cursor(stage) if after is None else after
        df = self.read_since(STAGE_INPUTS[stage], cursor)
        latest_row = df.select("ingestion_id").orderBy(desc("ingestion_id")).first()
        return df, latest_row and Load(cursor, latest_row.ingestion_id)
