"""Compare a day of scheduled runs on the sample tables with an in-memory reference implementation."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

from marketlake.definitions import definition
from marketlake.plans.queries import DAILY_RUN_TIMES, medallion_successive_runs
from marketlake.schemas import MEASURE_COLUMNS, NAME_COLUMNS
from tests.support import group_rows_by, read_rows, sql

SNAPSHOT_COLUMNS = ("coin_id", *NAME_COLUMNS, *MEASURE_COLUMNS, "ingestion_id")
DECIMAL_CONTEXT = Context(80, ROUND_HALF_UP)


def run_reference_query(data_dir, query_name):
    statement = definition(query_name).replace("api_pages", "day_pages")
    return sql(data_dir, statement).to_arrow_table().to_pylist()


def percent(part, whole):
    value = (
        DECIMAL_CONTEXT.quantize(
            DECIMAL_CONTEXT.divide(part.scaleb(2), whole), Decimal("1e-4")
        )
        if whole
        else None
    )
    return value if value is not None and abs(value) < 10**6 else None


def upsert(table, key, row, *preserved_columns):
    table[key] = row | {
        column: table[key][column] for column in preserved_columns if key in table
    }


class ReferenceWarehouse:
    def __init__(self, data_dir):
        def index_table(name, *key_columns):
            return {
                tuple(row[column] for column in key_columns): row
                for row in read_rows(data_dir, name)
            }

        snapshot_key = "snapshot_date", "coin_id"
        self.verdicts = {
            row["payload"]: row
            for row in run_reference_query(data_dir, "payload_verdicts")
        }
        self.landing = read_rows(data_dir, "landing_quotes")
        self.staging = index_table("staging_quotes", "ingestion_id")
        self.bronze = index_table("bronze_coins", "coin_id")
        self.silver = index_table("silver_snapshots", *snapshot_key)
        self.performers = index_table("stored_performers", *snapshot_key)
        self.dominance = index_table("stored_dominance", *snapshot_key)
        self.summary = index_table("stored_summary", "snapshot_date")
        self.cursors = defaultdict(int)
        for row in read_rows(data_dir, "stage_cursors"):
            self.cursors[row["stage_name"]] = row["last_ingestion_id"] or 0

    def consume(self, stage, rows):
        rows_with_id = [row for row in rows if row["ingestion_id"] is not None]
        new_rows = [
            row for row in rows_with_id if row["ingestion_id"] > self.cursors[stage]
        ]
        self.cursors[stage] = max(
            [self.cursors[stage], *(row["ingestion_id"] for row in new_rows)]
        )
        return sorted(new_rows, key=lambda row: row["ingestion_id"])

    def run(self, clock):
        batch = self.consume("quality_check", self.landing)
        valid_rows = [row for row in batch if self.verdicts[row["payload"]]["valid"]]
        for row in valid_rows:
            self.staging.setdefault((row["ingestion_id"],), row)
        if batch and round(Decimal(100 * len(valid_rows)) / len(batch), 2) < 95:
            return
        for row in self.consume("bronze_upsert", self.staging.values()):
            quote = (
                self.verdicts[row["payload"]]
                | row
                | dict(last_updated=clock, updated_at=clock)
            )
            if quote["valid"] and quote["fits"]:
                upsert(self.bronze, (quote["coin_id"],), quote, "last_updated")
        for coin in self.consume("silver_upsert", self.bronze.values()):
            if all(coin[column] is not None for column in SNAPSHOT_COLUMNS):
                snapshot = coin | {"snapshot_date": clock.date(), "processed_at": clock}
                upsert(
                    self.silver,
                    (clock.date(), coin["coin_id"]),
                    snapshot,
                    *NAME_COLUMNS,
                    "ingestion_id"
                )
        new_snapshots = self.consume("gold_upsert", self.silver.values())
        for date, rows in group_rows_by(new_snapshots, "snapshot_date").items():
            self.report(date, [row | {"generated_at": clock} for row in rows], clock)

    def report(self, date, rows, clock):
        total_cap = sum(row["market_cap"] for row in rows)
        history = [self.silver[key] for key in sorted(self.silver) if key[0] <= date]
        prev_prices = {
            r["coin_id"]: r["current_price"]
            for r in history
            if r["snapshot_date"] < date
        }
        for row in rows:
            key, prev_price = (date, row["coin_id"]), prev_prices.get(row["coin_id"])
            price_change = {
                "price_change_pct": percent(
                    row["current_price"] - (prev_price or 0), prev_price
                )
            }
            upsert(
                self.performers,
                key,
                row | price_change,
                *NAME_COLUMNS,
                "market_cap_rank"
            )
            market_share = {"dominance_pct": percent(row["market_cap"], total_cap)}
            upsert(self.dominance, key, row | market_share, *NAME_COLUMNS)
        top_ranked = [
            r
            for r in history
            if r["snapshot_date"] == date and r["market_cap_rank"] == 1
        ]
        _, top_coin_id = min(
            ((-r["market_cap"], r["coin_id"]) for r in top_ranked), default=(0, None)
        )
        self.summary[date,] = dict(
            total_coins=len(rows),
            total_market_cap=total_cap,
            top_coin_id=top_coin_id,
            generated_at=clock,
        )

    def shown(self, date, coin_id, column):
        layer, _, source_column = column.partition("_")
        key = {"bronze": (coin_id,), "summary": (date,)}.get(layer, (date, coin_id))
        row = getattr(self, layer).get(key)
        return row and row[column if column in row else source_column]


def test_all_layers_match_reference_after_four_runs(spark, sample):
    reference, pending = ReferenceWarehouse(sample), run_reference_query(
        sample, "page_elements"
    )
    pending.sort(key=lambda row: (row["page_id"], row["position"]))
    for run_time in DAILY_RUN_TIMES:
        batch = [
            row
            for row in pending
            if row["fetched_at"] <= run_time or run_time == DAILY_RUN_TIMES[-1]
        ]
        pending = [row for row in pending if row["fetched_at"] > run_time]
        next_id = max(row["ingestion_id"] for row in reference.landing) + 1
        reference.landing += [
            row | {"ingestion_id": i} for i, row in enumerate(batch, next_id)
        ]
        reference.run(run_time)

    result_df = medallion_successive_runs(spark, sample)
    columns = result_df.columns[2:]
    expected = [
        (*key, *(reference.shown(*key, column) for column in columns))
        for key in reference.silver
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
