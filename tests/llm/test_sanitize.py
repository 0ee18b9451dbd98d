import hashlib
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import queries
from marketlake.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from marketlake.llm.sanitize import Policy, find_personal_data, remove_personal_data
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_stored_texts,
    write_corpus,
)

# All names, addresses and numbers in these tests are synthetic.
MIXED_PII_TEXT = "é🙂 a.b@mail.example.org, 10.0.0.255 1.2.3.256 +1 (974) 555-3436; 4111-1111 1111 1111."


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(d) * 2) if n % 2 else d for n, d in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, _: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


PARTS = [*"1.@a -(", "25", "0256", ".1", "b.c", "+1", "4111111111111111", "55555"]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(PARTS), min_size=4, max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    expected = reference_spans(text)
    assert [span[:3] for span in find_identifiers(text)] == expected
    assert re.search(PREFILTER_PATTERN, text) or not expected


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 10**6 + "@",
        "7" * 10**6 + ".1.1.1",
        "a@" * 10**5,
        "+1" + " " * 10**6,
    ):
        assert find_identifiers(text) == []
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("odd", [False, True])
def test_pii_counts_and_digests_match_reference(spark, request, tmp_path, odd):
    rows = [
        *EDGE_CASE_ROWS[:7],
        *EDGE_CASE_ROWS[8:],
        (30, MIXED_PII_TEXT),
        (None, MIXED_PII_TEXT),
        (31, "1.2.3.4@5.6.7.8"),
    ]
    data_dir = (
        write_corpus(tmp_path, rows) if odd else request.getfixturevalue("sample")
    )
    expected = []
    for doc_id, text in read_stored_texts(data_dir):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = [
        (
            *row[:6],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("term")
            ),
        )
        for row in queries.personal_data(spark, data_dir).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


LETTER = "Zyxwell, Marigold the baker: write to zm@example.org. {}Zyxwell"
CORPUS = [
    *((n, LETTER.format("so " * 30)) for n in range(3)),
    *((n, "Write to the baker so at the market") for n in range(10, 60)),
    (70, "Write to Quibbleton, q@example.org"),
]


@pytest.mark.parametrize("support, seen_once", [(1, "[TERM]"), (3, "Quibbleton")])
def test_quasi_identifiers_are_generalized_if_safe_and_redacted_otherwise(
    spark, support, seen_once
):
    sanitized_df = find_personal_data(
        documents(spark, CORPUS), Policy(min_support=support)
    )
    rows_by_id = {row.doc_id: row for row in sanitized_df.collect()}
    assert (
        rows_by_id[0].text
        == f"[TERM], mar* the baker: write to [EMAIL]. {'so ' * 30}[TERM]"
    )
    assert sort_rows(rows_by_id[0].spans[:3]) == [
        ("email", 38, 52),
        ("term", 0, 7),
        ("term", 9, 17),
    ]
    assert rows_by_id[70].text == f"Write to {seen_once}, [EMAIL]"
    assert tuple(rows_by_id[10]) == (*CORPUS[3], [])


@pytest.mark.parametrize("limit, revealed", [(0.84, True), (0.85, False)])
def test_disclosure_is_mutual_information_over_information_content(
    spark, limit, revealed
):
    # Expected disclosure: log(3 * 81 / (3 * 5)) / log(81 / 3) = 0.845.
    texts = ["ox 10.1.1.1"] * 2 + ["OX 10.001.1.1"] + ["ox"] * 2 + ["other"] * 76
    actual = find_personal_data(
        documents(spark, enumerate(texts)), Policy(max_disclosure=limit)
    )
    actual = [row.text for row in sorted(actual.collect())]
    assert (
        actual[0] == ("[TERM] [IP]" if revealed else "ox [IP]")
        and actual[3:] == texts[3:]
    )


def test_redacts_names_regardless_of_distance_from_email(spark):
    body = "so " * 200
    pii_texts = [f"Zyxwell {body}a@example.org"] * 4
    pii_texts += [f"{body}Quibbleton b@example.org"] * 3 + [
        f"Quibbleton {body}b@example.org"
    ] * 7
    pii_texts += [f"Wobbly {body}wobbly@example.org"] + [
        f"{body}wobbly@example.org"
    ] * 5
    texts = pii_texts + ["so"] * 100
    actual = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    expected = [
        re.sub(r"\S+@\S+", "[EMAIL]", re.sub("[A-Z][a-z]+", "[TERM]", t)) for t in texts
    ]
    assert [row.text for row in actual] == expected


def reference_sanitize(texts, policy):
    """Sanitize each text by scoring every word's disclosure against every email address in it."""
    email_pattern = RULES["email"][0]

    def generalize(word):
        return f"{word[:3]}*" if len(word) > 3 else word

    docs_by_email, docs_by_term = {}, {}
    for doc_index, text in enumerate(texts):
        for match in re.finditer(email_pattern, text):
            docs_by_email.setdefault(match[0], set()).add(doc_index)
        for word in re.findall(r"\w+", text):
            for term in (word, generalize(word)):
                docs_by_term.setdefault(term, set()).add(doc_index)

    def is_quasi_identifier(term, email_docs):
        support = len(email_docs & docs_by_term[term])
        information_content = math.log(len(texts) / len(email_docs))
        disclosure = (
            1 + math.log(support / len(docs_by_term[term])) / information_content
        )
        return support >= policy.min_support and disclosure > policy.max_disclosure

    def sanitize_text(doc_index, text):
        email_doc_sets = [
            email_docs
            for email_docs in docs_by_email.values()
            if doc_index in email_docs
        ]

        def substitute(match):
            if "@" in match[0]:
                return "[EMAIL]"
            candidates = match[0], generalize(match[0])
            return next(
                (
                    t
                    for t in candidates
                    if not any(
                        is_quasi_identifier(t, email_docs)
                        for email_docs in email_doc_sets
                    )
                ),
                "[TERM]",
            )

        return re.sub(rf"{email_pattern}|\w+", substitute, text)

    return [sanitize_text(*indexed_text) for indexed_text in enumerate(texts)]


@pytest.mark.parametrize(
    "policy", [Policy(), Policy(max_disclosure=0.55, min_support=2)]
)
def test_frequent_term_pruning_misses_no_quasi_identifiers(
    spark, many_partitions, policy
):
    rng, rows = random.Random(3), []
    for n in range(200):
        person_ids = [
            int(rng.paretovariate(0.4)) for _ in range(rng.choice([0, 0, 1, 2, 6]))
        ]
        rows.append(
            (
                n,
                " ".join(
                    [generate_text(n, 60), *(f"p{k}@example.org" for k in person_ids)]
                ),
            )
        )
    rows += rows[:20]
    doc_ids, texts = zip(*rows)
    actual = find_personal_data(documents(spark, rows), policy).drop("spans").collect()
    assert sort_rows(actual) == sort_rows(
        zip(doc_ids, reference_sanitize(texts, policy))
    )


def test_applies_configured_names_and_taxonomy(spark):
    texts = ["ADA QUILL takes wobblexin"] * 3 + ["Nevada Quill takes medicine"] * 30
    policy = Policy(names=["Ada Quill"], taxonomy={"wobblexin": "medicine"})
    actual = sorted(
        find_personal_data(documents(spark, enumerate(texts)), policy).collect()
    )
    assert [row.text for row in actual] == ["[NAME] takes medicine"] * 3 + texts[3:]


def test_redaction_preserves_rows_and_columns(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, MIXED_PII_TEXT), (31, "x 1.2.3.4@5.6.7.8 y")]
    )
    redacted_texts = {MIXED_PII_TEXT: "é🙂 [EMAIL], [IP] 1.2.3.256 [PHONE]; [CARD]."}
    redacted_texts["x 1.2.3.4@5.6.7.8 y"] = "x [EMAIL] y"
    expected = [
        (row[0], redacted_texts.get(row.text, row.text), *row[2:])
        for row in docs_df.collect()
    ]
    assert sort_rows(
        remove_personal_data(docs_df, Policy(min_support=3)).collect()
    ) == sort_rows(expected)
