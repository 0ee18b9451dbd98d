"""Test JSON ingestion and normalization against Python's parser. The malformed bodies are synthetic."""

import os
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from marketlake.functions.clock import stamp
from marketlake.monitoring.payloads import normalize_payloads
from marketlake.monitoring.queries import payload_normalize
from marketlake.plans.landing import land_pages
from marketlake.plans.queries import landing_load
from marketlake.schemas import API_PAGES, LANDING, PAGE_LOG
from marketlake.sources.responses import read_response_files
from marketlake.sources.store import TableStore
from tests.support import (
    BASE_TIME,
    add_rows,
    frame,
    landed,
    make_page,
    parsed,
    payload,
    read_rows,
    settings,
    sorted_tuples,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    object: "malformed",
}
EDGE_CASE_JSON = [
    '{"b": 2e23, "a": [1e400, -1E-400, 1.2345678901234567890123e5], "1e5": "1e5"}',
    '{"long": 1234567890123456789012345678901234567890.5, "short": 123456789012.12345678}',
    r'{"quote": "a \" 1e5, \\", "n": 1e5 , "deep": {"z": null, "a": [[], {}]}}',
    '{"id": "first", "id": "last", "nested": {"k": 1, "k": 2}}',
    "1e5",
    "-0.0",
    "null",
    "false",
    r'"\ud83c\udf15\u0000"',
]


def normalized(spark, texts):
    landing_df = frame(
        spark, LANDING, [landed(i, text) for i, text in enumerate(texts)]
    )
    return [
        text
        for _, text in sorted_tuples(
            normalize_payloads(landing_df), "ingestion_id", "normalized"
        )
    ]


def test_landing_ingests_all_elements_of_valid_pages_in_order(
    spark, folder, many_partitions
):
    last_id = max(row["ingestion_id"] for row in read_rows(folder, "landing_quotes"))
    expected = []
    for page in sorted(read_rows(folder, "api_pages"), key=lambda row: row["page_id"]):
        body = parsed(page["body"])
        if (page["http_status"] or 400) < 400 and isinstance(body, list):
            for position, element in enumerate(body):
                coin_id = element.get("id") if isinstance(element, dict) else None
                lineage = (
                    page["page_id"],
                    position,
                    page["source_name"],
                    page["fetched_at"],
                )
                content = (
                    element,
                    coin_id if isinstance(coin_id, str) else None,
                    datetime(2025, 4, 30),
                )
                expected.append((last_id + len(expected) + 1, *lineage, *content))
    rows = sorted_tuples(landing_load(spark, folder))
    assert [(*row[:5], parsed(row[5]), *row[6:]) for row in rows] == expected


def test_landing_preserves_precision_and_keeps_last_duplicate_key(spark, tmp_path):
    rows = sorted_tuples(
        landing_load(
            spark, add_rows(tmp_path, api_pages=[make_page(1, *EDGE_CASE_JSON)])
        )
    )
    assert [parsed(row[5]) for row in rows] == [parsed(text) for text in EDGE_CASE_JSON]
    assert rows[3][5:7] == ('{"id":"last","nested":{"k":2}}', "last")


def test_retry_is_idempotent_and_new_pages_continue_id_sequence(spark, root):
    store = TableStore(spark, root)
    pages = [
        make_page(5, payload("a"), payload("b")),
        make_page(6),
        make_page(7, payload(), http_status=429),
    ]
    report = land_pages(store, frame(spark, API_PAGES, pages), stamp(BASE_TIME))
    assert report.refused == {"empty": 1, "http_error": 1}
    land_pages(store, frame(spark, API_PAGES, pages), stamp(BASE_TIME))
    land_pages(
        store,
        frame(spark, API_PAGES, [*pages, make_page(1, payload("c"))]),
        stamp(BASE_TIME),
    )

    assert sorted_tuples(store.read(LANDING), "ingestion_id", "page_id") == [
        (1, 5),
        (2, 5),
        (3, 1),
    ]
    outcomes = sorted_tuples(store.read(PAGE_LOG), "page_id", "outcome")
    assert outcomes == [(1, "ok"), (5, "ok"), (6, "empty"), (7, "http_error")]


def test_normalization_preserves_values(spark, folder):
    results = {
        row.ingestion_id: row for row in payload_normalize(spark, folder).collect()
    }
    for row in read_rows(folder, "landing_quotes"):
        value = parsed(row["payload"])
        result = results.pop(row["ingestion_id"])
        assert (result.json_type, parsed(result.normalized)) == (
            JSON_TYPES[type(value)],
            value,
        )
        is_object = isinstance(value, dict)
        counts = (
            (len(value), list(value.values()).count(None))
            if is_object
            else (None, None)
        )
        assert (result.key_count, result.null_keys) == counts
    assert not results


def test_normalization_is_lossless_and_idempotent(spark):
    first_pass = normalized(spark, EDGE_CASE_JSON)
    assert [parsed(text) for text in first_pass] == [
        parsed(text) for text in EDGE_CASE_JSON
    ]
    assert normalized(spark, first_pass) == first_pass


def test_equivalent_json_normalizes_to_same_text(spark):
    texts = [
        '{"a":"é/","b":{"x":1,"y":2}}',
        r' { "b": {"y": 2, "x": 1}, "a": "\u00e9\/" }',
    ]
    assert normalized(spark, texts) == [texts[0]] * 2


def test_preserving_precision_does_not_make_malformed_json_valid(spark):
    texts = ["{1e5: 2}", "[01e5]", "[1e5 2]", "1e5]", "[1e]", "1e5,1"]
    assert normalized(spark, texts) == [None] * len(texts)


def test_response_files_are_read_as_pages(spark, tmp_path):
    response_file = tmp_path / "markets-0042.json"
    response_file.write_text('[{"id": "é"}]', encoding="utf-8")
    mtime = BASE_TIME.replace(tzinfo=UTC).timestamp()
    os.utime(response_file, (mtime, mtime))
    (tmp_path / "notes.txt").write_text("not a page")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        pages = sorted_tuples(read_response_files(spark, str(tmp_path), "main"))
    assert pages == [(42, "main", BASE_TIME, None, None, 200, '[{"id": "é"}]')]

    (tmp_path / "latest.json").write_text("[]")
    with pytest.raises(Exception, match="no page id in the name"):
        read_response_files(spark, str(tmp_path), "main").collect()
