"""Storage for partitioned Parquet tables, using Spark's built-in partitioned writer."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, to_json

from marketlake.operators.backlog import scan_since
from marketlake.operators.constraints import conform_to_schema
from marketlake.operators.lookup import split_by_keys
from marketlake.operators.merge import filter_new_rows
from marketlake.schemas import (
    BRONZE,
    BY_DATE,
    BY_LOAD,
    CURSORS,
    LANDING,
    RUN_ID,
    SILVER,
    STAGING,
    SINGLE_PARTITION,
    Table,
    to_ddl,
)
from marketlake.session import materialize_with_metrics, new_scratch_path
from marketlake.sources.tables import read_table, table_path

# Tables that can be seeded from the opening directory, grouped by write mode.
_APPENDED_TABLES = (LANDING, STAGING, CURSORS)
_OVERWRITTEN_TABLES = (BRONZE, SILVER)
# Each append is written to its own subpartition.
_APPEND_ID_COLUMN = "append_id"
# Dynamic overwrite only replaces partitions that receive rows, so clearing one needs a marker row.
_EMPTY_MARKER = "vacant"


class Load(NamedTuple):
    """An ingestion id range from ``after`` (exclusive) to ``through`` (inclusive)."""

    after: int
    through: int


def get_load_range(rows: DataFrame) -> Load | None:
    """Return the smallest ingestion id range covering ``rows``, or None if it is empty."""
    min_id, max_id = rows.agg(F.min("ingestion_id"), F.max("ingestion_id")).first()
    return None if max_id is None else Load(min_id - 1, max_id)


def _prepare_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the storage schema and rebalance multi-partition writes.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    rows = conform_to_schema(rows, table.stored_fields)
    is_single_partition = table.partition in (BY_LOAD, SINGLE_PARTITION, RUN_ID)
    return rows if is_single_partition else rows.hint("rebalance", table.partition.name)


class TableStore:
    """A single-writer store for tables under ``<root>/<layer>/<name>``.

    ``opening`` is an input directory of seed tables that predate this store. They are read in
    place and never copied or modified: appended rows are unioned with them, and overwritten
    partitions take precedence over theirs. ``root`` defaults to a new scratch directory.
    Each table uses either appends or partition overwrites, never both.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, opening: str | None = None
    ):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self.opening = opening
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._printed = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        if opening is not None:
            self.require_folder(opening)

    def own_tables(self) -> TableStore:
        """Return a view of this store that excludes the seed tables."""
        return TableStore(self.spark, self.root)

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.layer}/{table.name}"

    def _locate(self, location: str):
        path = self._hadoop_path(location)
        return path.getFileSystem(self._hadoop_conf), path

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at ``location``."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def require_folder(self, location: str) -> None:
        """Raise if ``location`` is missing, so a mistyped path is not read as empty tables."""
        if not self.exists(location):
            raise FileNotFoundError(f"no such folder: {location}")

    def make_folder(self, location: str) -> None:
        """Create a directory if it does not exist."""
        fs, path = self._locate(location)
        fs.mkdirs(path)

    def partitions(self, table: Table) -> list[str]:
        """Return the partition values written to this store, using a single directory listing."""
        fs, pattern = self._locate(f"{self.path(table)}/{table.partition.name}=*")
        if not (statuses := fs.globStatus(pattern)):
            return []
        # Format the paths as one string in the JVM to avoid Py4J round trips for each path.
        paths = self._printed(self._paths_of(statuses))
        return re.findall(rf"/{table.partition.name}=([^/,}}]*)[,}}]", paths)

    def highest_partition(self, table: Table) -> int | None:
        """Return the highest load or run number written to this store, or None if there is none."""
        return max(map(int, self.partitions(table)), default=None)

    def opens_with(self, table: Table) -> bool:
        """Return whether the ``opening`` directory provides seed data for ``table``."""
        if self.opening is None or table not in _APPENDED_TABLES + _OVERWRITTEN_TABLES:
            return False
        return self.exists(table_path(self.opening, table))

    def _written(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        base_path = self.path(table)
        schema = f"{to_ddl(table.stored_fields)}, {_EMPTY_MARKER} boolean"
        paths = [f"{base_path}/{table.partition.name}={value}" for value in partitions]
        rows = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return rows.filter(f"{_EMPTY_MARKER} IS NULL").drop(_EMPTY_MARKER)

    def _scan(self, table: Table, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Read the seed rows and the partitions that match ``partition_filter``.

        Files in other partitions are never listed.
        """
        partition_col = table.partition.name
        written_partitions = self.partitions(table)
        dfs = []
        if selected_partitions := list(filter(partition_filter, written_partitions)):
            dfs.append(
                self._written(table, selected_partitions).drop(_APPEND_ID_COLUMN)
            )
        if self.opens_with(table):
            rows = conform_to_schema(
                read_table(self.spark, self.opening, table), table.stored_fields
            )
            dfs.append(
                rows.filter(~col(partition_col).isin(written_partitions))
                if table in _OVERWRITTEN_TABLES
                else rows
            )
        if not dfs:
            null_exprs = [
                f"CAST(NULL AS {field.type}) AS {field.name}"
                for field in table.stored_fields
            ]
            # A provably empty relation lets the optimizer eliminate any join with it.
            return self.spark.range(1).selectExpr(*null_exprs).filter("false")
        return reduce(DataFrame.unionByName, dfs)

    def read(self, table: Table, partitions: Sequence | None = None) -> DataFrame:
        """Read the current table, or only the given partitions. A missing table reads as empty."""
        if partitions is None:
            rows = self._scan(table, lambda _: True)
        else:
            partition_values = set(map(str, partitions))
            rows = self._scan(table, lambda value: value in partition_values)
            rows = rows.filter(col(table.partition.name).isin(list(partitions)))
        return rows.selectExpr(*table.all_columns)

    def read_from(self, table: Table, start_date: date) -> DataFrame:
        """Read the date partitions of ``table`` on or after ``start_date``."""
        rows = self._scan(table, lambda value: value >= str(start_date))
        return rows.filter(col(BY_DATE.name) >= start_date).selectExpr(
            *table.all_columns
        )

    def read_since(self, table: Table, cursor: int) -> DataFrame:
        """Read the rows of ``table`` whose ingestion id is greater than ``cursor``."""
        if table.partition != BY_LOAD:
            return scan_since(self.read(table), cursor)
        loads_df = self._scan(table, lambda load_end: int(load_end) > cursor)
        return scan_since(loads_df.drop(BY_LOAD.name), cursor)

    def _write(
        self, table: Table, rows: DataFrame, partitions_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions in ``rows``, and clear any others in ``partitions_df``."""
        if partitions_df is not None:
            markers_df = partitions_df.coalesce(1).withColumn(_EMPTY_MARKER, lit(True))
            rows = rows.unionByName(markers_df, allowMissingColumns=True)
        partition_cols = [
            name
            for name in (table.partition.name, _APPEND_ID_COLUMN)
            if name in rows.columns
        ]
        writer = rows.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(table), mode="overwrite")

    def replace(self, table: Table, rows: DataFrame, emptying: Sequence = ()) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged.

        Partitions in ``emptying`` are cleared even if they receive no new rows. Nothing changes
        until the job commits, so ``rows`` may be derived from the table itself.
        """
        partitions_df = None
        if emptying:
            partition_values = lit(list(map(str, emptying))).cast(
                f"array<{table.partition.type}>"
            )
            partitions_df = self.spark.range(1).select(
                explode(partition_values).alias(table.partition.name)
            )
        self._write(table, _prepare_for_write(table, rows), partitions_df)

    def append(self, table: Table, rows: DataFrame, load: Load | None = None) -> None:
        """Append ``rows``. Appends to load-partitioned logs require ``load`` and are atomic.

        The rows are staged and then renamed into a new directory. Spark's append mode shares one
        staging directory across jobs, so it would also commit files left by a killed job.
        """
        if table.partition == BY_LOAD:
            rows = rows.withColumn(BY_LOAD.name, lit(load.through).cast(BY_LOAD.type))
        self._write(
            table,
            _prepare_for_write(table, rows).withColumn(
                _APPEND_ID_COLUMN, lit(str(uuid.uuid4()))
            ),
        )

    def append_absent(self, table: Table, rows: DataFrame, load: Load) -> None:
        """Append the rows of ``load`` whose keys are not yet stored, so retries are idempotent."""
        existing_df = self.read_since(table, load.after).filter(
            col("ingestion_id") <= load.through
        )
        # Usually none of the rows exist yet, so the join and its shuffle can be skipped.
        self.append(
            table,
            (
                rows
                if existing_df.isEmpty()
                else filter_new_rows(existing_df, rows, table.key)
            ),
            load,
        )

    def appended(self, table: Table) -> DataFrame | None:
        """Return the appended rows and their partition columns, or None before the first append."""
        partitions = self.partitions(table)
        return self._written(table, partitions) if partitions else None

    def withdraw(
        self,
        table: Table,
        deletes_df: DataFrame,
        keep: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite each append subpartition with a row in ``deletes_df`` as ``keep(its rows)``.

        ``deletes_df`` must be derived from ``appended``. Unaffected loads are not read.
        """
        partitions_df, partitions = self.staged(
            table, deletes_df.select(table.partition.name, _APPEND_ID_COLUMN).distinct()
        )
        if partitions:
            retained_df = keep(self._written(table, partitions))
            self._write(
                table, split_by_keys(retained_df, partitions_df)[0], partitions_df
            )

    def touched(self, table: Table, rows: DataFrame) -> list:
        """Collect the partition values in ``rows``: dates or shards, so the list is small."""
        return [
            value
            for (value,) in conform_to_schema(rows, [table.partition])
            .distinct()
            .collect()
        ]

    def staged(self, table: Table, rows: DataFrame) -> tuple[DataFrame, list]:
        """Materialize ``rows`` and collect their distinct partition values in the same job."""
        field = table.partition
        partition_expr = (
            col(field.name) if field.name in rows.columns else expr(field.default)
        )
        rows, (partitions_json,) = materialize_with_metrics(
            rows, to_json(collect_set(partition_expr))
        )
        parse_value = date.fromisoformat if field.type == "date" else int
        return rows, list(map(parse_value, json.loads(partitions_json)))

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        by: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``combine(existing rows, rows)``.

        With ``by``, only existing rows that match ``rows`` on those keys are combined. The rest
        are copied without a shuffle, which is faster when few rows change in a large partition.
        """
        if table.partition == SINGLE_PARTITION:
            self.replace(table, combine(self.read(table), rows))
            return
        rows, partitions = self.staged(table, rows)
        if not partitions:
            return
        existing_df = self.read(table, partitions)
        if not by:
            self.replace(table, combine(existing_df, rows))
            return
        matched_df, unmatched_df = split_by_keys(
            existing_df, rows.select(*by).distinct()
        )
        merged_df = _prepare_for_write(table, combine(matched_df, rows))
        self._write(
            table, merged_df.union(conform_to_schema(unmatched_df, table.stored_fields))
        )
