"""Test validation rules and type casting of valid payloads. The invalid payloads are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from marketlake.operators.quotes import project_quotes
from marketlake.operators.validation import (
    positive_number_rule,
    evaluate_quality_gate,
    quote_rules,
    required,
    split,
    validate,
)
from marketlake.plans.queries import typed_quotes
from marketlake.schemas import LANDING, SET_ASIDE
from marketlake.sources.store import TableStore
from tests.support import (
    MISSING,
    RawJson,
    add_rows,
    frame,
    landed,
    payload,
    sorted_tuples,
)

MISSING_ID_ERRORS = ["coin_id is null or empty"]
ALL_RULE_ERRORS = [
    "coin_id is null or empty",
    "symbol is null or empty",
    "name is null or empty",
    "invalid current_price: None",
    "invalid market_cap: None",
    "invalid market_cap_rank: None",
]
EXPECTED_ERRORS = {
    payload(): [],
    payload(id=" "): [],
    payload(id="0"): [],
    payload(id="false"): [],
    payload(id="[]"): [],
    payload(id=-1): [],
    payload(price=RawJson("4e-9")): [],
    payload(price=RawJson("1e-400")): [],
    payload(extra={"id": None, "current_price": -1}): [],
    f"\n {payload()} \t": [],
    payload().replace('"id"', r'"\u0069d"'): [],
    payload(id=None): MISSING_ID_ERRORS,
    payload(id=""): MISSING_ID_ERRORS,
    payload(id=0): MISSING_ID_ERRORS,
    payload(id=RawJson("-0.0e5")): MISSING_ID_ERRORS,
    payload(id=False): MISSING_ID_ERRORS,
    payload(id=RawJson("[ ]")): MISSING_ID_ERRORS,
    payload(id={}): MISSING_ID_ERRORS,
    payload(id=MISSING, ID="alpha"): MISSING_ID_ERRORS,
    payload(symbol="", name=MISSING): [
        "symbol is null or empty",
        "name is null or empty",
    ],
    payload(price=0): ["invalid current_price: 0"],
    payload(price=0.0): ["invalid current_price: 0.0"],
    payload(price=-100): ["invalid current_price: -100"],
    payload(price=-1e-05): ["invalid current_price: -1e-05"],
    payload(price="12"): ["invalid current_price: 12"],
    payload(price=""): ["invalid current_price: "],
    payload(price=[1, "a"], cap=RawJson("1e3")): ['invalid current_price: [1,"a"]'],
    payload(cap=None): ["invalid market_cap: None"],
    payload(rank=0): ["invalid market_cap_rank: 0"],
    payload(rank=True): ["invalid market_cap_rank: true"],
    payload(None, None, None, None, symbol=None, name=None): ALL_RULE_ERRORS,
    None: ALL_RULE_ERRORS,
    "": ALL_RULE_ERRORS,
    "{bad": ALL_RULE_ERRORS,
    f"[{payload()}]": ALL_RULE_ERRORS,
    payload() + " trailing": ALL_RULE_ERRORS,
    payload() + "]": ALL_RULE_ERRORS,
    payload() + ", 1": ALL_RULE_ERRORS,
    payload() * 2: ALL_RULE_ERRORS,
    payload().replace('"', "'"): ALL_RULE_ERRORS,
    payload(volume=RawJson("NaN")): ALL_RULE_ERRORS,
    payload(volume=RawJson("01")): ALL_RULE_ERRORS,
    payload(volume=RawJson("1,")): ALL_RULE_ERRORS,
}

TWENTY_DIGITS = "123456789012.12345678"
TYPE_CAST_CASES = [
    (payload(price=RawJson("4e-9")), "current_price", Decimal(0)),
    (payload(price=RawJson("5e-9")), "current_price", Decimal("0.00000001")),
    (payload(price=RawJson("1e-99999999")), "current_price", Decimal(0)),
    (
        payload(price=RawJson("1.2345678949999999999999e-1")),
        "current_price",
        Decimal("0.12345679"),
    ),
    (
        payload(price=RawJson("1.2345678499999999999999e-1")),
        "current_price",
        Decimal("0.12345678"),
    ),
    (
        payload(price=RawJson("0.123456784" + "9" * 40)),
        "current_price",
        Decimal("0.12345678"),
    ),
    (payload(price=RawJson(TWENTY_DIGITS)), "current_price", Decimal(TWENTY_DIGITS)),
    (payload(cap=RawJson("2e23")), "market_cap", Decimal(2 * 10**23)),
    (payload(cap=RawJson("10.125")), "market_cap", Decimal("10.13")),
    (payload(rank=2.5), "market_cap_rank", 3),
    (payload(rank=RawJson("2147483647.4")), "market_cap_rank", 2**31 - 1),
    (payload(symbol=RawJson("7.50")), "symbol", "7.50"),
    (payload(symbol=True), "symbol", "true"),
    (
        payload(name='say "1e5", \\ 2', price=RawJson("1e2")),
        "coin_name",
        'say "1e5", \\ 2',
    ),
    (payload(name="\U0001f315" * 200), "coin_name", "\U0001f315" * 200),
]


def landing(spark, payloads):
    return frame(spark, LANDING, [landed(n, text) for n, text in enumerate(payloads)])


@pytest.fixture(scope="module")
def verdicts(spark):
    return {
        row.payload: row for row in validate(landing(spark, EXPECTED_ERRORS)).collect()
    }


@pytest.fixture(scope="module")
def typed(spark):
    quotes = project_quotes(landing(spark, [text for text, _, _ in TYPE_CAST_CASES]))
    return {row.payload: row for row in quotes.collect()}


@pytest.mark.parametrize("text", EXPECTED_ERRORS)
def test_errors_are_listed_in_field_order(verdicts, text):
    assert verdicts[text].errors == EXPECTED_ERRORS[text]
    assert verdicts[text].valid == (not EXPECTED_ERRORS[text])


@pytest.mark.parametrize("case", range(len(TYPE_CAST_CASES)))
def test_values_are_cast_from_raw_json_text(typed, case):
    text, column, expected = TYPE_CAST_CASES[case]
    assert typed[text][column] == expected


def test_large_payload_is_fully_parsed(spark):
    text = (
        payload(id=MISSING, price=RawJson("1e2"), notice='a "1" \\' * 200_000)[:-1]
        + ', "id": "z"}'
    )
    quotes = project_quotes(landing(spark, [text]))
    assert sorted_tuples(quotes, "coin_id", "current_price") == [("z", 100)]


def test_valid_rows_with_schema_violations_are_reported(spark, tmp_path, root):
    payloads = [
        payload(),
        payload(symbol="s" * 51, price=RawJson("999999999999.999999995")),
        payload(name=["nested"]),
        payload(rank=RawJson("2147483647.5"), cap=RawJson("1e400")),
    ]
    folder = add_rows(
        tmp_path, landing_quotes=[landed(n, text) for n, text in enumerate(payloads)]
    )
    assert sorted_tuples(typed_quotes(spark, folder, root), "ingestion_id") == [(0,)]
    assert sorted_tuples(
        TableStore(spark, root).read(SET_ASIDE), "ingestion_id", "violations"
    ) == [
        (1, ["symbol: bad_text", "current_price: overflow"]),
        (2, ["coin_name: bad_text"]),
        (3, ["market_cap: overflow", "market_cap_rank: overflow"]),
    ]


def test_split_routes_each_row_to_exactly_one_output(spark):
    valid_df, rejected_df = split(validate(landing(spark, EXPECTED_ERRORS)))
    all_ids = sorted_tuples(
        valid_df.select("ingestion_id").union(rejected_df.select("ingestion_id"))
    )
    assert all_ids == [(n,) for n in range(len(EXPECTED_ERRORS))]
    reason = rejected_df.filter(col("source_payload").isNull()).first().rejection_reason
    assert reason == " | ".join(ALL_RULE_ERRORS)


def test_validate_accepts_custom_rules(spark):
    rules = [
        *quote_rules(),
        positive_number_rule("total_volume"),
        required("last_updated", "source time"),
    ]
    result = validate(landing(spark, [payload(total_volume=-1)]), rules).first()
    assert result.errors == ["invalid total_volume: -1", "source time is null or empty"]
    assert result.failed_fields == ["total_volume", "last_updated"]


def test_quality_gate_uses_score_rounded_half_to_even(spark):
    expected = [
        (18, 19, Decimal("94.74"), False),
        (19, 20, Decimal("95.00"), True),
        (29, 32, Decimal("90.62"), False),
        (3987, 4000, Decimal("99.68"), True),
        (18999, 20000, Decimal("95.00"), True),
        (18999 * 10**9 - 1, 20000 * 10**9, Decimal("94.99"), False),
    ]
    count_cols = ["valid_records", "total_records"]
    scored_df = evaluate_quality_gate(
        spark.createDataFrame([row[:2] for row in expected], count_cols)
    )
    assert sorted_tuples(scored_df, *count_cols, "quality_score", "passed") == expected
