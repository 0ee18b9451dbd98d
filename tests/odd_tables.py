"""Small edge-case input tables. All data, including the corrupted text, is synthetic.

Only the table definitions' constraints hold: ids start below zero and are not in time order, one
skewed key holds a third of the rows, values tie, overflow and go negative, and events are duplicated.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from marketlake.operators.runs import METRIC_COUNTS
from tests.support import (
    MISSING,
    RawJson,
    hour,
    landed,
    make_page,
    payload,
    make_snapshot,
)

COINS = ["hot", "Hot", " hot", "0", " ", "\u00e9", "e\u0301", "\uff5e", "\U0001f315"]
COINS += [f"coin-{i}" for i in range(27)]
BATCHES = [
    hour(24 * days + hours) for days in (0, 6, 8, 12, 16, 21) for hours in (0, 6, 9, 18)
]

INVALID_OVERRIDES = [
    {"id": None},
    {"id": 0},
    {"id": False},
    {"symbol": []},
    {"name": {}},
    {"symbol": "", "name": MISSING},
    {"current_price": RawJson("0.0")},
    {"current_price": "12.5"},
    {"current_price": " 12"},
    {"current_price": "3e-07", "market_cap": "100"},
    {"market_cap": "1e40"},
    {"market_cap": "-5"},
    {"market_cap_rank": True},
    {"market_cap_rank": None},
    {"market_cap_rank": MISSING},
]
EDGE_CASE_OVERRIDES = [
    {"id": "x" * 101},
    {"symbol": 777},
    {"symbol": RawJson("1.50")},
    {"symbol": True},
    {"name": ["nested"]},
    {"name": "\U0001f315" * 200},
    {"current_price": RawJson("4e-9")},
    {"current_price": RawJson("999999999999.999999995")},
    {"market_cap": RawJson("2e23")},
    {"market_cap": RawJson("3.1e+29")},
    {"market_cap_rank": 1.5},
    {"market_cap_rank": 0.4},
    {"market_cap_rank": 2**31},
    {"tags": ["a"], "roi": {"times": 1}, "": None, "ID": "shadow"},
    {"last_updated": "2025-02-30T00:00:00.000Z"},
    {"last_updated": "2025-04-01T00:00:00Z"},
    {"last_updated": 17},
    {"last_updated": MISSING},
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '"maintenance"',
    '{"id": "cut off',
    '{"id": "a"} x',
]


def _generate_quote(
    rng: random.Random, batch_time: datetime, invalid_rate: float
) -> str:
    coin = "hot" if rng.random() < 1 / 3 else rng.choice(COINS)
    last_updated = batch_time - timedelta(
        seconds=rng.choice([-5, 0, 1.5, 60, 21600, 21600.001])
    )
    overrides = {"last_updated": last_updated.isoformat(timespec="milliseconds") + "Z"}
    if rng.random() < 0.1:
        overrides |= rng.choice(EDGE_CASE_OVERRIDES)
    if rng.random() < invalid_rate:
        overrides |= rng.choice(INVALID_OVERRIDES)
    price = rng.choice([0.8, 1, 1.2, 1.19999999, 1.5, 100])
    return payload(
        coin, price, rng.choice([5, 70, 900]), rng.choice([1, 2, 11, 60]), **overrides
    )


def _generate_landing(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(1920):
        batch_time = rng.choice(BATCHES) if i % 700 == 350 else BATCHES[i // 80]
        fetched_at = batch_time - timedelta(hours=rng.choice([0, 0, 0, 1, 9, 24, 40]))
        text = _generate_quote(
            rng, batch_time, 0.3 if batch_time in (BATCHES[2], BATCHES[-1]) else 0.01
        )
        if i % 230 == 11:
            text = MALFORMED_PAYLOADS[i // 230 % len(MALFORMED_PAYLOADS)]
        rows.append(
            landed(
                i * 3 - 6,
                text,
                batch_time,
                fetched_at,
                rng.choice(["main", "Main", None]),
            )
        )
    # The row with the highest ingestion id belongs to the oldest batch.
    rows.append(landed(9000, payload("coin-1", 55), BATCHES[0]))
    return rows


def _generate_pages(rng: random.Random) -> list[dict]:
    pages = []
    for i in range(18):
        fetched_at = hour(24 * rng.randrange(24, 28))
        quotes = [_generate_quote(rng, fetched_at, 0.02) for _ in range(1 + i % 6)]
        pages.append(make_page(i * 7, *quotes, at=fetched_at))
    return pages + [
        {**pages[3], "page_id": 200},
        {**pages[3], "page_id": 201, "per_page": None},
        {**pages[3], "page_id": -1, "http_status": 400},
        make_page(202, "null", "7", payload(), at=hour(600)),
        make_page(203),
        make_page(204, http_status=None),
        make_page(205, body=None),
        make_page(206, body='{"error": "busy"}'),
        make_page(207, body=f"[{payload()}"),
        make_page(208, body=f"[{payload()}]]"),
    ]


def _generate_silver(rng: random.Random) -> list[dict]:
    rows = []
    market_returns = [rng.gauss(0, 0.03) for _ in range(90)]
    for coin_index, coin in enumerate(COINS):
        price = 10.0 ** rng.randrange(-6, 5)
        name_suffix = coin_index
        for day_offset in range(
            rng.choice([45, 45, 45, 60]), rng.choice([90, 90, 90, 70])
        ):
            price *= (
                1
                if coin_index % 9 == 0
                else math.exp(market_returns[day_offset] + rng.gauss(0, 0.03))
            )
            name_suffix += rng.choice([-1, 1]) * (rng.random() < 0.02)
            if day_offset == 64 or rng.random() < 0.05:
                continue
            quoted_price = price * rng.choice([1] * 60 + [0, -1, 5, 0.2, 100_000])
            caps = [-3, 0, 10, 10, 450, 10**coin_index // 10**12]
            cap = 9 * 10**27 if day_offset == 50 else rng.choice(caps)
            row = make_snapshot(
                coin,
                day_offset,
                quoted_price,
                cap,
                rng.choice([2, 10, 11, 50, 51] * 5 + [1]),
            )
            name_templates = ["Name {}"] * 30 + [" NAME {}"]
            row["coin_name"] = (
                " "
                if coin_index == 4
                else rng.choice(name_templates).format(name_suffix)
            )
            row["ingestion_id"] = (
                100
                if (day_offset, coin_index) == (55, 10)
                else day_offset + coin_index % 2
            )
            rows.append(row)
    return rows + [make_snapshot("lonely", 40, cap=0)]


def _generate_bronze(rng: random.Random, silver: list[dict]) -> list[dict]:
    rows = []
    for latest in {
        row["coin_id"]: row for row in silver[200:] + [make_snapshot("unfiled", 1)]
    }.values():
        row = latest | dict.fromkeys(
            ["last_updated", "created_at", "updated_at"], hour(300)
        )
        row["ingestion_id"] = rng.choice([1, 1, 95, 96, 10**6])
        if rng.random() < 0.4:
            row[rng.choice([column for column in row if column != "coin_id"])] = None
        if rng.random() < 0.1:
            row["current_price"] = Decimal(7)
        rows.append(row)
    return rows


def _generate_runs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    events, metrics = [], []
    for run in range(150):
        dag_id = rng.choice(["a", "a", "b", "c", None])
        start = hour(6 * rng.randrange(60))
        for status in rng.choices(
            ["running", "success", "failed"], k=rng.randrange(1, 5)
        ):
            seconds = rng.choice([0, 1] if status == "running" else [2.5, 3.5, 60, 60])
            event = {
                "event_id": len(events) * 17 % 1009,
                "run_id": run * 40_000,
                "dag_id": rng.choice([dag_id, dag_id, None]),
                "event_ts": start + timedelta(seconds=seconds),
                "status": status,
                "task_id": rng.choice(["load", "check", None]),
                "error_text": rng.choice(["timed out", "", "two\nlines %s", None]),
            }
            events += [event] * rng.choice([1, 1, 2])
        for _ in range(rng.randrange(3)):
            counts = {name: rng.choice([0, 7, 250, None]) for name in METRIC_COUNTS}
            metrics.append(
                {
                    "metric_id": len(metrics) * 13 % 503,
                    "run_id": rng.choice([run * 40_000] * 5 + [None, -1]),
                    "execution_timestamp": start
                    + timedelta(seconds=rng.choice([3.5, 60, 99])),
                    **counts,
                }
            )
    idle_event = dict(
        event_id=-1, run_id=-5, dag_id="idle", event_ts=hour(0), status="running"
    )
    return events + [idle_event] * 200, metrics


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    landing = _generate_landing(rng)
    silver = _generate_silver(rng)
    events, metrics = _generate_runs(rng)
    cursors = {
        "quality_check": 20,
        "bronze_upsert": None,
        "silver_upsert": 90,
        "gold_upsert": 85,
    }
    tables = {
        "api_pages": _generate_pages(rng),
        "landing_quotes": landing,
        "staging_quotes": [
            landed(i, _generate_quote(rng, hour(0), 0.1)) for i in range(-9, 90)
        ],
        "bronze_coins": _generate_bronze(rng, silver),
        "silver_snapshots": silver,
        "stage_cursors": [
            {"stage_name": stage, "last_ingestion_id": last_id}
            for stage, last_id in {**cursors, "GOLD_UPSERT": 3}.items()
        ],
        "run_events": events,
        "quality_log": metrics,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
