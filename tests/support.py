"""Helpers for building small synthetic input tables and comparing query results."""

from __future__ import annotations

import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from marketlake import schemas
from marketlake.definitions import definition
from marketlake.plans.schedule import EXPORTED_REPORTS

INPUT_TABLES = {
    table.name: table
    for table in (
        schemas.API_PAGES,
        schemas.LANDING,
        schemas.STAGING,
        schemas.BRONZE,
        schemas.SILVER,
        schemas.CURSORS,
        schemas.RUN_EVENTS,
        schemas.QUALITY_LOG,
        schemas.DAY_PAGES,
        *EXPORTED_REPORTS.values(),
    )
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(20,8)": pa.decimal128(20, 8),
    "decimal(30,2)": pa.decimal128(30, 2),
}
BASE_TIME = datetime(2025, 4, 1)
MISSING = object()
MALFORMED = object()


class RawJson(str):
    """JSON text inserted into a payload verbatim."""


def payload(coin="alpha", price=100, cap=6000, rank=1, **overrides) -> str:
    fields = {
        "id": coin,
        "symbol": str(coin)[:1],
        "name": str(coin).title(),
        "current_price": price,
        "market_cap": cap,
        "market_cap_rank": rank,
        **overrides,
    }
    serialized_fields = [
        f"{json.dumps(key)}: {value if isinstance(value, RawJson) else json.dumps(value)}"
        for key, value in fields.items()
        if value is not MISSING
    ]
    return "{" + ", ".join(serialized_fields) + "}"


def parsed(text):
    """Parse JSON with numbers as exact decimals, or return ``MALFORMED`` if it is invalid."""
    try:
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        return MALFORMED


def hour(number: float) -> datetime:
    return BASE_TIME + timedelta(hours=number)


def day(number: int) -> date:
    return date(2025, 1, 1) + timedelta(number)


def landed(ingestion_id, text, at=BASE_TIME, fetched_at=None, source="main") -> dict:
    return {
        "ingestion_id": ingestion_id,
        "source_name": source,
        "extraction_timestamp": fetched_at or at,
        "payload": text,
        "created_at": at,
    }


def make_page(page_id, *elements, at=BASE_TIME, **overrides) -> dict:
    return {
        "page_id": page_id,
        "source_name": "main",
        "fetched_at": at,
        "per_page": 2,
        "http_status": 200,
        "body": "[" + ",\n ".join(elements) + "]",
        **overrides,
    }


def make_snapshot(coin, day_offset, price=1, cap=1000, rank=1, **overrides) -> dict:
    return {
        "coin_id": coin,
        "snapshot_date": day(day_offset),
        "symbol": coin[:1],
        "coin_name": coin.title(),
        "current_price": round(Decimal(str(price)), 8),
        "market_cap": Decimal(str(cap)),
        "market_cap_rank": rank,
        "processed_at": datetime.fromordinal(day(day_offset).toordinal()),
        "ingestion_id": day_offset + 1,
        **overrides,
    }


def to_arrow_table(table: schemas.Table, rows) -> pa.Table:
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, table: schemas.Table, rows) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table, rows), schemas.to_ddl(table.fields)
    )


def add_rows(data_dir: Path, **tables) -> str:
    """Append one Parquet file to each named input table and create any other missing tables empty."""
    for name, table in INPUT_TABLES.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            pq.write_table(to_arrow_table(table, tables.get(name, [])), part_file)
    return str(data_dir)


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def sql(data_dir, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.sql(statement)


def group_rows_by(rows, column: str) -> dict[object, list]:
    groups = {}
    for row in rows:
        groups.setdefault(row[column], []).append(row)
    return groups


def build_returns_matrix(data_dir) -> pd.DataFrame:
    """Build a coin-by-date returns matrix for coins with at least 30 returns, filling gaps with 0."""
    returns = sql(data_dir, definition("log_returns")).df()
    matrix = returns.pivot(
        index="coin_id", columns="snapshot_date", values="daily_return"
    )
    return matrix.dropna(thresh=30).dropna(axis=1, how="all").fillna(0)


def sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with NULLs first."""
    collected = map(tuple, (rows.select(*columns) if columns else rows).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order: floats within a tolerance, all other values exactly."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(result_df: DataFrame, data_dir, query_name: str) -> None:
    expected = sql(data_dir, definition(query_name))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def selected_cases(request) -> list[tuple]:
    """Return the distinct parameter tuples of the selected tests that use the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(
        dict.fromkeys(tuple(item.callspec.params.values()) for item in test_items)
    )


def run_cases_concurrently(function, cases: list[tuple]) -> dict[tuple, Future]:
    """Run all cases to completion in a thread pool, since one small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(function, *case) for case in cases}


def final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
