"""Warehouse table definitions: columns, constraints, keys and partitioning."""

from __future__ import annotations

from dataclasses import dataclass, replace

from marketlake.functions.decimals import (
    MARKET_CAP_TYPE,
    PERCENT_TYPE,
    PRICE_TYPE,
    SCORE_TYPE,
)

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is the SQL expression used when the column is missing."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str = "NULL"


# Logs are partitioned by each load's maximum ingestion id, so an incremental scan from a cursor
# prunes all older loads.
BY_LOAD = Field("load_end", "bigint")
BY_DATE = Field("snapshot_date", "date", required=True)
# Fully overwritten tables use a single partition so that Spark stages the new files and swaps
# them in on commit, instead of clearing the directory before the job starts.
SINGLE_PARTITION_VALUE = "current"
SINGLE_PARTITION = Field("version", "string", default=f"'{SINGLE_PARTITION_VALUE}'")
# Per-coin and per-run tables are hash-partitioned, so a small load rewrites only a few shards.
NUM_SHARDS = 16
BY_COIN_SHARD = Field(
    "coin_shard", "int", default=f"pmod(xxhash64(coin_id), {NUM_SHARDS})"
)
BY_RUN_SHARD = Field(
    "run_shard", "int", default=f"pmod(xxhash64(run_id), {NUM_SHARDS})"
)


@dataclass(frozen=True)
class Table:
    """A table definition. ``tracking`` columns are internal metadata, absent from input files."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    partition: Field = SINGLE_PARTITION
    tracking: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The names of the public columns."""
        return [field.name for field in self.fields]

    @property
    def all_columns(self) -> list[str]:
        """The names of the public and tracking columns."""
        return [field.name for field in self.fields + self.tracking]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        """All persisted fields, including the partition column."""
        return tuple(dict.fromkeys((*self.fields, *self.tracking, self.partition)))


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Format ``fields`` as a DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def _required(*fields: Field) -> tuple[Field, ...]:
    return tuple(replace(field, required=True) for field in fields)


INGESTION_ID = Field("ingestion_id", "bigint", required=True)
PAGE_ID = Field("page_id", "bigint")
SOURCE_NAME = Field("source_name", "string", max_length=100)
CREATED_AT = Field("created_at", TIMESTAMP_TYPE, required=True)
GENERATED_AT = Field("generated_at", TIMESTAMP_TYPE, required=True)

# The six quote columns. Maximum lengths are measured in code points.
COIN_ID = Field("coin_id", "string", required=True, max_length=100)
SYMBOL = Field("symbol", "string", max_length=50)
COIN_NAME = Field("coin_name", "string", max_length=200)
CURRENT_PRICE = Field("current_price", PRICE_TYPE)
MARKET_CAP = Field("market_cap", MARKET_CAP_TYPE)
RANK = Field("market_cap_rank", "int")
QUOTE_FIELDS = (COIN_ID, SYMBOL, COIN_NAME, CURRENT_PRICE, MARKET_CAP, RANK)

NAME_COLUMNS = ("symbol", "coin_name")
MEASURE_COLUMNS = ("current_price", "market_cap", "market_cap_rank")

API_PAGES = Table(
    "inbox",
    "api_pages",
    (
        *_required(PAGE_ID),
        SOURCE_NAME,
        Field("fetched_at", TIMESTAMP_TYPE, required=True),
        Field("page_no", "int"),
        Field("per_page", "int"),
        Field("http_status", "int"),
        Field("body", "string"),
    ),
    key=("page_id",),
)

# The pages fetched by one day's scheduled runs.
DAY_PAGES = replace(API_PAGES, name="day_pages")

PAGE_LOG = Table(
    "landing",
    "page_log",
    (
        SOURCE_NAME,
        *_required(PAGE_ID),
        Field("outcome", "string", required=True),
        Field("first_id", "bigint"),
        Field("last_id", "bigint"),
        CREATED_AT,
    ),
    key=("source_name", "page_id"),
    partition=BY_LOAD,
)

LANDING = Table(
    "landing",
    "landing_quotes",
    (
        INGESTION_ID,
        SOURCE_NAME,
        Field("extraction_timestamp", TIMESTAMP_TYPE, required=True),
        Field("payload", "string"),
        CREATED_AT,
    ),
    key=("ingestion_id",),
    partition=BY_LOAD,
    tracking=(PAGE_ID, Field("position", "int")),
)

STAGING = Table(
    "staging",
    "staging_quotes",
    (INGESTION_ID, Field("payload", "string", required=True), CREATED_AT),
    key=("ingestion_id",),
    partition=BY_LOAD,
    # Validation already parses the payload, so the typed columns are stored for downstream stages.
    tracking=(PAGE_ID, *QUOTE_FIELDS, Field("typed", "boolean", default="false")),
)

QUARANTINE = Table(
    "rejected",
    "quarantine",
    (
        INGESTION_ID,
        Field("source_payload", "string"),
        Field("rejection_reason", "string", required=True),
        Field("error_count", "int", required=True),
        Field("rejected_at", TIMESTAMP_TYPE, required=True),
    ),
    key=("ingestion_id",),
    partition=BY_LOAD,
)

# Rows that passed validation but violate a constraint of their target table.
SET_ASIDE = Table(
    "rejected",
    "set_aside",
    (
        Field("target", "string", required=True),
        INGESTION_ID,
        Field("coin_id", "string"),
        Field("violations", "array<string>", required=True),
    ),
    key=("target", "ingestion_id", "coin_id"),
    partition=BY_LOAD,
)

BRONZE = Table(
    "bronze",
    "bronze_coins",
    (
        *QUOTE_FIELDS,
        Field("last_updated", TIMESTAMP_TYPE),
        Field("ingestion_id", "bigint"),
        Field("created_at", TIMESTAMP_TYPE),
        Field("updated_at", TIMESTAMP_TYPE),
    ),
    key=("coin_id",),
    partition=BY_COIN_SHARD,
    # "adopted" marks coins seeded from the opening tables, whose first-seen values are final.
    tracking=(PAGE_ID, Field("adopted", "boolean", default="true")),
)

SILVER = Table(
    "silver",
    "silver_snapshots",
    _required(
        COIN_ID,
        BY_DATE,
        *QUOTE_FIELDS[1:],
        Field("processed_at", TIMESTAMP_TYPE),
        INGESTION_ID,
    ),
    key=("coin_id", "snapshot_date"),
    partition=BY_DATE,
    # ingestion_id is the day's first quote; these track its arrival time and the day's last quote.
    tracking=(
        Field("opened_at", TIMESTAMP_TYPE),
        Field("last_ingestion_id", "bigint", default="ingestion_id"),
        PAGE_ID,
    ),
)

SUMMARY = Table(
    "gold",
    "market_summary",
    (
        BY_DATE,
        Field("total_coins", "bigint", required=True),
        Field("total_market_cap", MARKET_CAP_TYPE),
        Field("avg_price", PRICE_TYPE, required=True),
        Field("highest_price", PRICE_TYPE, required=True),
        Field("lowest_price", PRICE_TYPE, required=True),
        Field("top_coin_id", "string", max_length=100),
        Field("top_coin_market_cap", MARKET_CAP_TYPE),
    ),
    key=("snapshot_date",),
    tracking=(GENERATED_AT,),
)

PERFORMERS = Table(
    "gold",
    "top_performers",
    (
        BY_DATE,
        *_required(COIN_ID, SYMBOL, COIN_NAME, CURRENT_PRICE),
        Field("previous_price", PRICE_TYPE),
        Field("price_change", PRICE_TYPE),
        Field("price_change_pct", PERCENT_TYPE),
        *_required(RANK),
        Field("performance_label", "string", required=True, max_length=20),
    ),
    key=("snapshot_date", "coin_id"),
    partition=BY_DATE,
    tracking=(GENERATED_AT,),
)

DOMINANCE = Table(
    "gold",
    "market_dominance",
    (
        BY_DATE,
        *_required(COIN_ID, SYMBOL, COIN_NAME, MARKET_CAP),
        Field("total_market_cap", MARKET_CAP_TYPE),
        Field("dominance_pct", PERCENT_TYPE),
        *_required(RANK),
        Field("market_cap_tier", "string", required=True, max_length=20),
    ),
    key=("snapshot_date", "coin_id"),
    partition=BY_DATE,
    tracking=(GENERATED_AT,),
)

# Each coin's last snapshot before a recent cutoff date; price changes need no older history.
SETTLED_PRICES = Table(
    "gold", "settled_prices", (COIN_ID, BY_DATE, CURRENT_PRICE), key=("coin_id",)
)

# Metrics from the quality stage, keyed by the batch timestamp at which the rows were validated.
QUALITY_METRICS = Table(
    "audit",
    "quality_metrics",
    _required(
        Field("batch_ts", TIMESTAMP_TYPE),
        Field("total_records", "bigint"),
        Field("valid_records", "bigint"),
        Field("invalid_records", "bigint"),
        Field("quality_score", SCORE_TYPE),
        Field("passed", "boolean"),
        Field("max_ingestion_id", "bigint"),
    ),
    key=("batch_ts",),
)

# The same metrics for the whole landing log, keyed by the batch timestamp at ingestion.
BATCH_QUALITY = replace(QUALITY_METRICS, name="batch_quality")

CURSORS = Table(
    "audit",
    "stage_cursors",
    (
        Field("stage_name", "string", required=True, max_length=100),
        Field("last_ingestion_id", "bigint"),
        Field("updated_at", TIMESTAMP_TYPE),
    ),
    key=("stage_name",),
)

RUN_ID = Field("run_id", "bigint", required=True)
RUN_FIELDS = (
    RUN_ID,
    Field("dag_id", "string", max_length=200),
    Field("start_time", TIMESTAMP_TYPE),
    Field("end_time", TIMESTAMP_TYPE),
    Field("duration_seconds", "int"),
    Field("status", "string", required=True, max_length=50),
    Field("error_message", "string"),
)
RUN_COUNTS = ("records_extracted", "records_valid", "records_invalid")

# This warehouse's run history.
WAREHOUSE_RUNS = Table(
    "audit",
    "warehouse_runs",
    (
        *RUN_FIELDS,
        *(Field(name, "bigint") for name in RUN_COUNTS),
        Field("run_clock", TIMESTAMP_TYPE),
        Field("failed_task", "string"),
        Field("refused_pages", "bigint"),
        Field("quality_score", SCORE_TYPE),
    ),
    key=("run_id",),
    partition=RUN_ID,
)

# Runs from any number of feeds, aggregated from their run events.
RUN_AUDIT = Table(
    "audit",
    "run_audit",
    (*RUN_FIELDS, *(Field(name, "int") for name in RUN_COUNTS)),
    key=("run_id",),
)

RUN_EVENTS = Table(
    "audit",
    "run_events",
    (
        Field("event_id", "bigint", required=True),
        RUN_ID,
        Field("dag_id", "string", max_length=200),
        Field("event_ts", TIMESTAMP_TYPE, required=True),
        Field("status", "string", required=True),
        Field("task_id", "string"),
        Field("error_text", "string"),
    ),
    key=("event_id",),
    partition=BY_RUN_SHARD,
)

QUALITY_LOG = Table(
    "audit",
    "quality_log",
    (
        Field("metric_id", "bigint", required=True),
        Field("run_id", "bigint"),
        Field("execution_timestamp", TIMESTAMP_TYPE, required=True),
        Field("total_records", "int"),
        Field("valid_records", "int"),
        Field("invalid_records", "int"),
    ),
    key=("metric_id",),
)

MEDALLION_TABLES = (
    PAGE_LOG,
    LANDING,
    STAGING,
    QUARANTINE,
    SET_ASIDE,
    BRONZE,
    SILVER,
    SUMMARY,
    PERFORMERS,
    DOMINANCE,
    QUALITY_METRICS,
    CURSORS,
    WAREHOUSE_RUNS,
)
