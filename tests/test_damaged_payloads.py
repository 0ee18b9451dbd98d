"""Fuzz tests comparing Spark with Python's exact JSON parsing on randomly corrupted synthetic payloads."""

import random
from contextlib import suppress
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest

from marketlake.monitoring.payloads import normalize_payloads
from marketlake.operators.quotes import parse_and_validate_quotes
from marketlake.schemas import LANDING
from tests.support import RawJson, frame, landed, parsed, payload

# Rounding quantum and exclusive upper bound for each numeric field.
NUMERIC_FIELD_LIMITS = {
    "current_price": (Decimal("1e-8"), 10**12),
    "market_cap": (Decimal("0.01"), 10**28),
    "market_cap_rank": (Decimal(1), 2**31),
}
CORRUPTION_TOKENS = [
    *"{}[]\",:\\ \t\n\f/#'-+.eE05é",
    "null",
    "true",
    '""',
    "[]",
    ', "id": 0',
    "/**/",
]


def number(rng: random.Random) -> RawJson:
    text = str(rng.randrange(10 ** rng.choice([0, 1, 3, 9, 12, 20, 28])))
    if rng.random() < 0.7:
        text += "." + "".join(rng.choices("004599", k=rng.choice([1, 3, 9, 20, 40])))
    if rng.random() < 0.3:
        text += rng.choice(["e", "E+", "e-", "e-0"]) + str(rng.randrange(25))
    return RawJson(text)


def generate_corrupt_payload(rng: random.Random) -> str:
    text = payload(
        "a", number(rng), number(rng), number(rng), more=RawJson(f"[{number(rng)}]")
    )
    for _ in range(rng.randrange(3)):
        offset = rng.choice([len(text), *rng.choices(range(len(text)), k=9)])
        text = (
            text[:offset]
            + rng.choice(["", *CORRUPTION_TOKENS])
            + text[offset + rng.randrange(2) :]
        )
    return text


def round_within_limit(value: Decimal, quantum: Decimal, limit: int) -> Decimal | None:
    rounded = min(value, Decimal(limit)).quantize(
        quantum, context=Context(60, ROUND_HALF_UP)
    )
    return rounded if rounded < limit else None


@pytest.fixture(scope="module")
def payloads(spark):
    rng, texts = random.Random(1), []
    while len(texts) < 10_000:
        text = generate_corrupt_payload(rng)
        # Skip payloads that Python's Decimal cannot represent, such as 20-digit exponents.
        with suppress(InvalidOperation):
            parsed(text)
            texts.append(text)
    return texts, frame(
        spark, LANDING, [landed(i, text) for i, text in enumerate(texts)]
    )


def test_validation_results_and_numbers_match_exact_parsing(payloads):
    for row in parse_and_validate_quotes(payloads[1]).collect():
        value = parsed(row.payload)
        fields = value if isinstance(value, dict) else {}
        expected_failures = [
            key for key in ("id", "symbol", "name") if not fields.get(key)
        ]
        for key, (quantum, limit) in NUMERIC_FIELD_LIMITS.items():
            if isinstance(fields.get(key), Decimal) and fields[key] > 0:
                assert row[key] == round_within_limit(
                    fields[key], quantum, limit
                ), row.payload
            else:
                expected_failures.append(key)
        assert row.failed_fields == expected_failures, row.payload


def test_normalized_payloads_match_exact_parsing(payloads):
    texts, landing_df = payloads
    for row in normalize_payloads(landing_df).collect():
        assert parsed(row.normalized) == parsed(texts[row.ingestion_id]), texts[
            row.ingestion_id
        ]
