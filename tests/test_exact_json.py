"""Tests for JSON that Spark's parser rejects or would alter. All inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.functions.exact_json import normal_text, parse
from marketlake.monitoring.payloads import (
    audit_pages,
    normalize_payloads,
    detect_schema_drift,
)
from marketlake.operators.quotes import parse_and_validate_quotes
from marketlake.plans.queries import landing_load
from marketlake.schemas import API_PAGES, LANDING
from tests.support import (
    MALFORMED,
    RawJson,
    add_rows,
    frame,
    landed,
    make_page,
    parsed,
    payload,
    sorted_tuples,
)

OVERSIZED = {
    "string": '"note":"' + "x" * 20_000_001 + '"',
    "number": '"note":' + "7" * 1001,
    "nesting": '"note":' + "[" * 20_000 + "]" * 20_000,
    "key": '"n' + "o" * 50_000 + '":1',
}
TOKENS = [
    *'[]{},: "\\',
    '"a"',
    '"\\u00e9\\n"',
    '"k":',
    "-0",
    "1.50",
    "2e3",
    "01",
    "null",
    "NaN",
]


def landing(spark, texts):
    return frame(spark, LANDING, [landed(i, text) for i, text in enumerate(texts)])


def normalized(spark, texts):
    rows = sorted_tuples(
        normalize_payloads(landing(spark, texts)), "ingestion_id", "normalized"
    )
    return [text for _, text in rows]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TOKENS), max_size=9).map("".join))
def test_parser_matches_stdlib_json(text):
    value = parse(text)
    assert (MALFORMED if value is None else parsed(normal_text(value))) == parsed(text)


@pytest.mark.parametrize("member", OVERSIZED.values(), ids=OVERSIZED)
def test_payload_size_does_not_affect_validation(spark, tmp_path, member):
    pages = [
        make_page(
            1, payload("small"), f"{payload('large', price=1.25)[:-1]}, {member}}}"
        )
    ]
    audit_df = audit_pages(frame(spark, API_PAGES, pages))
    assert sorted_tuples(audit_df, "outcome", "records", "object_records") == [
        ("ok", 2, 2)
    ]

    landing_df = landing_load(spark, add_rows(tmp_path, api_pages=pages))
    _, (_, stored_payload) = sorted_tuples(landing_df, "ingestion_id", "payload")
    is_intact = member in stored_payload and normalized(spark, [stored_payload]) == [
        stored_payload
    ]
    assert is_intact
    validated = sorted_tuples(
        parse_and_validate_quotes(landing_df), "coin_id", "valid", "current_price"
    )
    assert validated == [("large", True, 1.25), ("small", True, 100)]


def test_normalization_preserves_marker_and_surrogate_strings(spark):
    marker = "\ufdd0number\ufdd1"
    strings = [f"{marker}abc", f"{marker}5", "\ud800x", "x\udc00", "\\ud83c\udf15"]
    texts = [json.dumps({"name": text, text: 1e50}) for text in strings]
    texts.append(json.dumps([strings[1]], ensure_ascii=False))
    assert list(map(parsed, normalized(spark, texts))) == list(map(parsed, texts))


def test_ids_with_different_unpaired_surrogates_remain_distinct(spark):
    quotes_df = parse_and_validate_quotes(
        landing(spark, [payload("\ud800x"), payload("\ud801x")])
    )
    assert sorted_tuples(quotes_df, "coin_id", "valid") == [
        ("\\ud800x", True),
        ("\\ud801x", True),
    ]


def test_native_and_fallback_parsers_agree_on_normalization_and_types(spark):
    numbers = RawJson("[0.0, -0, -0.0, 1.50, 100, 100.0, 0.000000010, 1E5, 2e-07]")
    fields = {"\uff5e": '\x00\x1f\x7f\b\t/\\"é\u2028', "\U0001f315": None}
    base_payload = payload(**fields, n=numbers, e=RawJson("1e5"))
    # A duplicate key routes the second payload to the fallback parser.
    texts = [base_payload, '{"id": 0, ' + base_payload[1:]]
    assert len(set(normalized(spark, texts))) == 1
    assert set(
        sorted_tuples(detect_schema_drift(landing(spark, texts)), "payloads")
    ) == {(2,)}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
