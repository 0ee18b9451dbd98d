import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import queries
from marketlake.llm.license_templates import TEMPLATES, Template
from marketlake.llm.licenses import LicenseIndex, align, winnow
from marketlake.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_stored_texts,
    write_corpus,
)


def render_template(template):
    return template.text.replace("[", "").replace("]", "")


def scan_texts(spark, texts, index=None):
    matches_col = (index or LicenseIndex()).scan("text")
    rows = documents(spark, enumerate(texts)).select("doc_id", matches_col).collect()
    return [matches for _, matches in sorted(rows)]


def test_each_template_matches_itself_with_full_coverage(spark):
    texts = [
        f"{generate_text(n, 45)}\n{render_template(t)} {generate_text(-n, 9)}"
        for n, t in enumerate(TEMPLATES)
    ]
    for template, text, matches in zip(TEMPLATES, texts, scan_texts(spark, texts)):
        assert [match[:3] for match in matches] == [
            (template.license, template.kind, 1.0)
        ]
        assert text[matches[0].start : matches[0].end] == render_template(
            template
        ).rstrip("./:")


def test_edited_license_in_comment_has_partial_coverage(spark):
    (mit,) = [render_template(t).split() for t in TEMPLATES if t[:2] == ("MIT", "text")]
    edited = [
        *mit[:20],
        "as",
        "we",
        "like",
        "it",
        *mit[20:40],
        "THING",
        *mit[41:50],
        *mit[53:],
    ]
    text = "é🙂 " + "\n * ".join(edited).upper()
    ((match,),) = scan_texts(spark, [text])
    num_words = len(Words(pa.array([" ".join(mit)])).ids)
    assert tuple(match) == (
        "MIT",
        "text",
        (num_words - 4) / num_words,
        3,
        len(text) - 1,
    )


def whole_text(license):
    (text,) = [
        " ".join(render_template(t).split())
        for t in TEMPLATES
        if t[:2] == (license, "text")
    ]
    return text


def test_match_span_extends_to_end_of_license(spark):
    endings = {
        "Apache-2.0": "END OF TERMS AND CONDITIONS",
        "BSD-3-Clause": "POSSIBILITY OF SUCH DAMAGE",
        "GPL-2.0": "END OF TERMS AND CONDITIONS",
        "ISC": "PERFORMANCE OF THIS SOFTWARE",
        "MIT": "DEALINGS IN THE SOFTWARE",
        "Zlib": "from any source distribution",
    }
    texts = list(map(whole_text, endings))
    for license, text, (match,) in zip(endings, texts, scan_texts(spark, texts)):
        assert match[:4] == (license, "text", 1.0, 0)
        assert text[: match.end].endswith(endings[license])


def test_license_without_conditions_has_partial_coverage(spark):
    full_text = whole_text("Zlib")
    preamble = full_text.partition(": 1.")[0]
    preamble_words, total_words = np.diff(
        Words(pa.array([preamble, full_text])).offsets
    )
    # The truncated and rewritten licenses are synthetic test data.
    for (match,) in scan_texts(
        spark, [preamble, f"{preamble}: {generate_text('terms', 70)}"]
    ):
        assert tuple(match) == (
            "Zlib",
            "text",
            preamble_words / total_words,
            0,
            len(preamble),
        )
        assert match.coverage < 0.5


def test_handles_similar_license_names_and_repeated_notices(spark):
    texts = [
        "Released under the Wobble License.",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.",
        "All rights reserved. " * 3,
        "all rights",
        "reserved for others",
        f"{generate_text('long', 30_000)} released under the mit license",
    ]
    assert [
        [match.license for match in matches] for matches in scan_texts(spark, texts)
    ] == [
        [],
        ["CC-BY-NC-4.0", "CC-BY-4.0"],
        ["LicenseRef-All-Rights-Reserved"] * 3,
        [],
        [],
        ["MIT"],
    ]


def test_custom_templates(spark):
    index = LicenseIndex(
        [Template("Tea", "notice", "Use this freely if you [buy me tea] one day")]
    )
    actual = scan_texts(spark, ["use it freely if you buy me tea one day"], index)
    assert [tuple(match) for match in actual[0]] == [("Tea", "notice", 0.9, 0, 39)]
    with pytest.raises(ValueError, match="too short"):
        LicenseIndex([Template("Tea", "notice", "tea")])


def test_edge_case_rows_have_no_license_matches(spark, tmp_path):
    actual = queries.license_matches(
        spark, write_corpus(tmp_path, EDGE_CASE_ROWS)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *[None] * 5) for doc_id, _ in EDGE_CASE_ROWS
    )


def test_matches_substring_search_on_sample(spark, sample):
    license_by_phrase = {
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    }
    expected = [
        (doc_id, license, text.index(phrase), text.index(phrase) + len(phrase))
        for doc_id, text in read_stored_texts(sample)
        for phrase, license in license_by_phrase.items()
        if phrase in text
    ]
    actual = queries.license_matches(spark, sample).filter("coverage = 1")
    assert expected and sort_rows(
        actual.drop("kind", "coverage").collect()
    ) == sort_rows(expected)


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=15), st.lists(st.text("abc d"), min_size=4, max_size=4))
def test_common_15_letter_substring_yields_shared_fingerprint(substring, padding):
    words = Words(
        pa.array(
            [padding[0] + substring + padding[1], padding[2] + substring + padding[3]]
        )
    )
    hashes, positions = winnow(words)
    assert set(hashes[words.rows[positions] == 0]) & set(
        hashes[words.rows[positions] == 1]
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_alignment_matches_smith_waterman_score(template, text):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            diagonal = scores[i][j] + (2 if a == b else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    score, matched = align(template, text, 0, 12)
    assert score == max(map(max, scores))
    assert all(template[i] == text[j] for i, j in matched.items())
