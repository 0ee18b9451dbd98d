"""Sample inputs and hand-computed expected output per report, covering ties, NULLs and boundaries.

Expected output has one line per row. ``d3`` is 3 days after 2025-01-01, so April begins at ``d90``.
``h6`` is 6 hours after 2025-04-01 00:00, ``-`` is NULL, and numbers have six significant digits.
"""

from tests.support import MISSING, hour, landed, make_page, payload, make_snapshot


def build_landing_rows(*rows):
    """Build landing rows with IDs from 1, each from a payload and optional ingestion and fetch hours."""
    return {
        "landing_quotes": [
            landed(i, row[0], *map(hour, row[1:])) for i, row in enumerate(rows, 1)
        ]
    }


def history(*rows):
    return {
        "silver_snapshots": [
            row if isinstance(row, dict) else make_snapshot(*row) for row in rows
        ]
    }


def prices(coin_id, *daily_prices):
    """Return (coin ID, day offset, price) tuples from day 0, skipping days whose price is None."""
    return [
        (coin_id, day, price)
        for day, price in enumerate(daily_prices)
        if price is not None
    ]


def notice(event_id, run_id, status, event_hour, feed="f", task=None):
    event_fields = {
        "status": status,
        "event_ts": hour(event_hour),
        "dag_id": feed,
        "task_id": task,
    }
    return {"event_id": event_id, "run_id": run_id, **event_fields}


def build_metric_row(metric_id, run_id, execution_hour, total, valid):
    counts = {
        "total_records": total,
        "valid_records": valid,
        "invalid_records": total - valid,
    }
    return {
        "metric_id": metric_id,
        "run_id": run_id,
        "execution_timestamp": hour(execution_hour),
        **counts,
    }


def build_payload_updated_at(time, **overrides):
    return payload(last_updated=f"2025-04-01T{time}Z", **overrides)


RUN_AUDIT_INPUTS = {
    "run_events": [
        *[notice(1, 1, "running", 0)] * 2,
        notice(2, 1, "failed", 1),
        notice(3, 1, "success", 1, feed=None),
        notice(4, 2, "failed", 7),
        notice(5, 3, "running", 18),
        notice(6, 3, "failed", 19, task="load"),
        notice(7, 4, "running", 24),
    ],
    "quality_log": [
        build_metric_row(1, 1, 1, 9, 9),
        build_metric_row(2, 1, 1, 10, 10),
        build_metric_row(3, 3, 20, 6, 1),
    ],
}
# One coin appears in two batches on the same day. The second has a late quote, then an invalid one.
INTRADAY_LANDING_ROWS = build_landing_rows(
    (payload("a", 1, 10, name="First"), 24),
    (payload("a", 2, 20, name="Second"), 24),
    (payload("a", 3, 30, name="Late"), 30, 23),
    (payload("a", 0), 30),
    (payload("b", 8, 5, 2), 30),
)
PRICE_HISTORY_WITH_GAPS = history(
    *prices("a", 1, None, None, 4), *prices("b", 5, 0), ("c", 3)
)
ALTERNATING_PRICE_HISTORY = history(
    *prices("lead", *[1, 2] * 10, 1),
    *[
        (*row, 0)
        for row in prices("mirror", *[2, 1] * 10, 2) + prices("flat", *[1] * 21)
    ],
    *[(*row, 0) for row in prices("short", *[1, 2] * 10)],
)

EXAMPLES = {
    "run_audit": (
        RUN_AUDIT_INPUTS,
        """1 f h0 h1 3600 success - 10 10 0
        2 f - h7 - failed [task: unknown] Unknown error 10 10 -
        3 f h18 h19 3600 failed [task: load] Unknown error 10 10 -
        4 f h24 - - running - - - -""",
    ),
    "run_ledger": (
        RUN_AUDIT_INPUTS,
        """1 f h0 h1 3600 success - 2 10 10 0 False
        2 f - h7 - failed [task: unknown] Unknown error - - - - True
        3 f h18 h19 3600 failed [task: load] Unknown error 3 6 1 5 True
        4 f h24 - - running - - - - - False""",
    ),
    "stream_run_ledger": (
        RUN_AUDIT_INPUTS,
        """1 f h0 h1 3600 success - 3
        2 f - h7 - failed [task: unknown] Unknown error 1
        3 f h18 h19 3600 failed [task: load] Unknown error 2
        4 f h24 - - running - 1""",
    ),
    "latest_quality_metrics": (RUN_AUDIT_INPUTS, "f 3 6 1 5 3 80"),
    "newest_quality_counts": (RUN_AUDIT_INPUTS, "6 1 5"),
    "run_reliability": (RUN_AUDIT_INPUTS, "f 4 1 2 1 0.333333 3600 load 2"),
    "run_outages": (
        {
            "run_events": [
                notice(i, i, "success" if i == 1 else "failed", i // 2)
                for i in range(4)
            ]
        },
        """0 f h0 1 h0 0
        2 f h1 2 - -""",
    ),
    "silver_backfill": (
        INTRADAY_LANDING_ROWS,
        """a d91 a Second 3 30 1 h30 2 3
        b d91 b B 8 5 2 h30 5 5""",
    ),
    "bronze_rebuild": (
        INTRADAY_LANDING_ROWS,
        """a a Late 3 30 1 3 h24 h30
        b b B 8 5 2 5 h30 h30""",
    ),
    "stream_current_state": (
        INTRADAY_LANDING_ROWS
        | {
            "bronze_coins": [
                make_snapshot("a", 2, 7),
                make_snapshot("b", 0, ingestion_id=None),
            ]
        },
        """a a A 7 1000 1 3 - -
        b b B 8 5 2 5 - h30""",
    ),
    "daily_candles": (
        INTRADAY_LANDING_ROWS,
        """a d90 3 3 3 3 30 1
        a d91 1 2 1 2 20 2
        b d91 8 8 8 8 5 1""",
    ),
    "late_quote_restatement": (
        INTRADAY_LANDING_ROWS,
        """a d90 added - - 3 3
        a d91 replaced 3 3 2 2""",
    ),
    "gold_cursor_drift": (INTRADAY_LANDING_ROWS, "d91 1 5 2 35 1 2"),
    "stage_backlog": (
        INTRADAY_LANDING_ROWS
        | {
            "bronze_coins": [make_snapshot("a", 0, ingestion_id=None)],
            "stage_cursors": [
                {"stage_name": name, "last_ingestion_id": last_id}
                for name, last_id in [
                    ("quality_check", 3),
                    ("gold_upsert", 9),
                    ("Gold", 1),
                ]
            ],
        },
        """quality_check 3 2 5 True
        bronze_upsert 0 0 0 False
        silver_upsert 0 0 0 False
        gold_upsert 9 0 9 False""",
    ),
    "page_audit": (
        {
            "api_pages": [
                make_page(1, "{}", http_status=400),
                make_page(2, "{}", http_status=399),
                make_page(3, "{}", per_page=None),
                make_page(4, "{}", "null"),
                make_page(5),
                make_page(6, body="{}"),
                make_page(7, body=""),
                make_page(8, body="", http_status=None),
            ]
        },
        """1 http_error - - - -
        2 ok 1 1 True -
        3 ok 1 1 - 2
        4 ok 2 1 False -
        5 empty - - - -
        6 not_array - - - -
        7 malformed - - - -
        8 no_response - - - -""",
    ),
    "payload_schema_drift": (
        build_landing_rows(
            ('{"k":1e3}', 0),
            ('{"k":2,"K":{"x":1}}', 6),
            ('{"k":"3"}', 6),
            ("{}",),
            ("[1]",),
        ),
        """k number 2 0.5 h0 h6 2
        k string 1 0.25 h6 h6 1
        K object 1 0.25 h6 h6 1""",
    ),
    "rejection_breakdown": (
        build_landing_rows(
            (payload(price=0),),
            (payload(price=None, name=""),),
            (payload(),),
            (payload(),),
        ),
        """d90 main current_price 2 1 4 0.5
        d90 main name 1 0 4 0.25""",
    ),
    "quarantine_repair": (
        build_landing_rows(
            (payload("a", "3e-07", 5, "2"),),
            (payload(price=" 12"),),
            (payload(price="-1"),),
            (payload(price="1", name=MISSING),),
            (payload(),),
        ),
        "1 a a A 3e-07 5 2 ['current_price', 'market_cap_rank']",
    ),
    "quality_gate_release": (
        build_landing_rows(
            *[(raw_json, 0) for raw_json in (payload("a", 1), payload("b", 2), "{}")],
            (payload("a", 3), 6),
            *[(raw_json, 12) for raw_json in (payload("a", 4), "{}")],
        ),
        """h6 a 4 3 h6 2 1
        h6 b 2 2 h0 1 1""",
    ),
    "repeated_quotes": (
        build_landing_rows(
            *[(payload("a", price, last_updated="t"), 0) for price in (1, 1.000000001)],
            *[(payload("b", price, last_updated="t"), price) for price in (1, 2)],
            *[(payload("c", last_updated=7),)] * 2,
        ),
        """a t 2 1 1 2 False
        b t 2 2 3 4 True""",
    ),
    "stream_dedup_quotes": (
        build_landing_rows(
            (payload("a", 1), 0),
            (payload("a", 1.000000001, last_updated=7, name="Other"), 90, 0),
            (payload("a", 1, last_updated="t"), 0),
        ),
        """a h0 - 1 6000 1
        a h0 t 1 6000 1""",
    ),
    "quote_freshness": (
        build_landing_rows(
            *[
                (build_payload_updated_at(t), 7)
                for t in ("01:00:00.000", "00:59:59.500", "07:00:01.000", "07:00")
            ]
        ),
        "d90 main 4 1 1 1 21600 21600.5 21600.5",
    ),
    "batch_completeness": (
        {
            "landing_quotes": [
                landed(i, "{}", hour(ingestion_hour), source=source)
                for i, (source, ingestion_hour) in enumerate(
                    [("gone", 6)]
                    + [
                        ("main", ingestion_hour)
                        for ingestion_hour in [0, 6] * 3 + [12] * 90 + [18]
                    ]
                )
            ]
        },
        """gone h6 1 1 ok
        gone h12 0 1 missing
        gone h18 0 1 missing
        main h0 3 3 ok
        main h6 3 3 ok
        main h12 90 3 ok
        main h18 1 3 thin""",
    ),
    "source_disagreement": (
        {
            "landing_quotes": [
                landed(i, payload(coin_id, price), source="xy"[i % 2])
                for i, (coin_id, price) in enumerate(
                    zip("aabb", [100, 102, 100, 101.99])
                )
            ]
        },
        "a h0 2 x 100 y 102 2",
    ),
    "stream_quality_windows": (
        build_landing_rows(*[(payload(), 90, 23)] * 19, ("{}", 24)),
        """h0 main 19 0 100 False
        h6 main 20 1 95 False
        h12 main 20 1 95 False
        h18 main 20 1 95 False
        h24 main 1 1 0 True""",
    ),
    "stream_feed_sessions": (
        build_landing_rows(
            *[
                (payload("a", price), 90, fetch_hour)
                for price, fetch_hour in [(5, 0), (2, 18), (1, 27.5), (7, 9)]
            ]
        ),
        """a h0 h18 3 2 7
        a h27.5 h27.5 1 1 1""",
    ),
    "market_as_of": (
        build_landing_rows(
            (payload("a", 1), 153), (payload("a", 2), 322, 320), (payload("a", 3), 490)
        ),
        """h153 a a A 1 6000 1 1 h153
        h321 a a A 1 6000 1 1 h153
        h489 a a A 2 6000 1 2 h322""",
    ),
    "prices_in_top_coin": (
        build_landing_rows(
            *[(payload("top", price), 1) for price in (2, 4)],
            *[
                (payload("b", 1, rank=2), ingestion_hour)
                for ingestion_hour in (0, 25, 25.01)
            ],
        ),
        """1 top 2 2 4 0.5
        2 top 4 2 4 1
        3 b 1 - - -
        4 b 1 2 4 0.25
        5 b 1 - - -""",
    ),
    "top_coin_check": (
        history(
            *[("a", day, 1, 5, rank) for day, rank in enumerate([2, 1, 2, 1])],
            *[("b", day, 1, 5, rank) for day, rank in enumerate([2, 1, 1, 2])],
        ),
        """d0 0 - a missing
        d1 2 a a shared
        d2 1 b a not_largest
        d3 1 a a ok""",
    ),
    "rank_consistency": (
        history(
            ("a", 0, 1, 9, 1), ("b", 0, 1, 9, 2), ("c", 0, 1, 5, 3), ("d", 0, 1, 0, 3)
        ),
        """d0 b 2 1 1 1
        d0 c 3 3 0 2
        d0 d 3 4 -1 2""",
    ),
    "layer_reconciliation": (
        history(("same", 0, 9), ("same", 1), ("blank", 0), ("old", 0))
        | {
            "bronze_coins": [
                make_snapshot("same", 0, ingestion_id=0, symbol="other"),
                make_snapshot("blank", 0, ingestion_id=None, market_cap=None),
                make_snapshot("lost", 0, ingestion_id=0),
                make_snapshot("new", 0, ingestion_id=1),
            ]
        },
        """same equal 1 1 d1
        blank different 1 1 d0
        old missing_in_bronze - 1 d0
        lost missing_in_silver 1 - -
        new pending 1 - -""",
    ),
    "price_spikes": (
        history(
            *prices("a", 2, 2, 2, 10),
            *prices("b", 1, 5, 5, 5),
            *prices("c", 1, 1, 1, None, 99),
        ),
        """a d3 10 2 3 up
        b d0 1 5 3 down""",
    ),
    "snapshot_gaps": (PRICE_HISTORY_WITH_GAPS, "a d1 d2 2 1 1 4"),
    "snapshot_forward_fill": (
        history(*prices("a", 0, None, 4)),
        """a d0 0 1000 1 d0 0
        a d1 0 1000 1 d0 1
        a d2 4 1000 1 d2 0""",
    ),
    "listing_churn": (
        PRICE_HISTORY_WITH_GAPS,
        """d0 2 2 0 0 0 0
        d1 1 0 1 0 1 0
        d3 2 1 0 1 1 1""",
    ),
    "coin_identity_history": (
        history(
            *[
                make_snapshot("a", day, symbol=symbol)
                for day, symbol in [(0, "x"), (5, "x"), (6, "X"), (7, "x")]
            ]
        ),
        """a 1 x A d0 d6 False 2
        a 2 X A d6 d7 False 1
        a 3 x A d7 - True 1""",
    ),
    "symbol_collisions": (
        {
            "bronze_coins": [
                make_snapshot("a", 0, symbol="x", market_cap=None),
                *[
                    make_snapshot(coin_id, 0, symbol=symbol)
                    for coin_id, symbol in zip("bcdefg", [" X", *"xÉé ", ""])
                ],
            ]
        },
        """a x 3 b -
        b x 3 b 0.5
        c x 3 b 0.5""",
    ),
    "coin_alias_groups": (
        history(
            *[
                make_snapshot(coin_id, day, coin_name=name)
                for day, (coin_id, name) in enumerate(
                    zip("abbcde", ["P", " p", "q", "Q", " ", " "])
                )
            ]
        ),
        """a a 3 2
        b a 3 2
        c a 3 2
        d d 1 0
        e e 1 0""",
    ),
    "top_movers": (
        history(
            *prices("b", 1, 2),
            *prices("c", 2, 4),
            *prices("z", 0, 1),
            ("a", 0),
            ("a", 1, 2, 1, 2),
        ),
        """d1 gainer 1 b 2 1 100 1
        d1 gainer 2 c 4 2 100 1
        d1 gainer 3 a 2 1 100 2""",
    ),
    "market_breadth": (
        history(*prices("a", 2, 1, 2), *prices("b", 0, 4, 5)),
        """d0 0 0 2 0 - 0 0
        d1 1 1 0 0 -50 1 1
        d2 2 0 0 2 62.5 1 0""",
    ),
    "tier_rollup": (
        history(("a", 0, 1, 0, 51), ("a", 5, 2, 30, 10), ("b", 5, 1, 10, 50)),
        """d0 small 1 0 - 0 0
        d0 all 1 0 - 0 0
        d5 large 1 30 75 1 0
        d5 mid 1 10 25 0 0
        d5 all 2 40 100 1 0""",
    ),
    "tier_transitions": (
        history(
            *[
                ("a", day, 1, 1, rank)
                for day, rank in [(0, 1), (1, 10), (30, 11), (31, 51)]
            ]
        ),
        """d0 large large 1 1 0.5
        d0 large mid 1 1 0.5
        d31 mid small 1 1 1""",
    ),
    "market_concentration": (
        history(
            ("a", 0, 1, 60),
            ("b", 0, 1, 30),
            ("c", 0, 1, 10),
            ("d", 0, 1, 0),
            ("a", 1, 1, 0),
        ),
        "d0 3 0.46 1 2 0.333333",
    ),
    "dominance_shift": (
        history(("a", 0, 1, 1, 11), ("b", 0, 1, 2), ("a", 7, 1, 1, 10), ("b", 8)),
        "d7 a 100 66.6667 1 large mid",
    ),
    "cap_weighted_index": (
        history(
            *prices("a", 1, None, 5),
            *prices("b", 5, None, 1),
            *prices("c", 1, None, 5.01),
        ),
        """d0 0 1 1000
        d2 2 2.6 2600""",
    ),
    "moving_average_crossovers": (
        history(("a", 0, 4), ("a", 7, 2), ("a", 14, 3), ("a", 30, 7)),
        """a d0 4 4 0 -
        a d7 2 3 -1 -
        a d14 3 3 0 -
        a d30 7 4 1 up""",
    ),
    "max_drawdown": (
        history(*prices("a", 4, 4, 0, 1, 4), *prices("b", 1, 1, 2)),
        """a 0.75 d0 4 d3 1 d4
        b 0 - - - - -""",
    ),
    "price_streaks": (
        history(*prices("a", 1, 2, None, 3, 4, 4, 5, 6), *prices("b", 4, 3, 2, 1)),
        """a d1 d4 gainer 3 1 4 False
        b d1 d3 loser 3 4 1 True""",
    ),
    "period_returns": (
        history(("a", 4, 0), ("a", 5, 2), ("a", 31, 3)),
        """a week d-2 1 0 0 0 - -
        a week d5 1 2 2 2 0 -
        a week d26 1 3 3 3 2 50
        a month d0 2 2 2 0 - -
        a month d31 1 3 3 3 2 50""",
    ),
    "rolling_volatility": (
        history(*prices("a", 1, 2, 6, None, 6)),
        """a d0 - 0 -
        a d1 0.693147 1 -
        a d2 - 1 -
        a d4 - 1 -""",
    ),
    "coin_beta": (
        ALTERNATING_PRICE_HISTORY,
        """lead 20 1 0 1
        mirror 20 -1 0 -1
        flat 20 0 0 -""",
    ),
    "top_coin_correlations": (
        ALTERNATING_PRICE_HISTORY,
        """lead mirror 20 -1
        mirror lead 20 -1
        lead flat 20 -
        flat lead 20 -
        mirror flat 20 -
        flat mirror 20 -""",
    ),
}
