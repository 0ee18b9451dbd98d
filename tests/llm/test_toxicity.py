import math
import zlib

import numpy as np
import pytest

from marketlake.llm import queries
from marketlake.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    stored,
    write_corpus,
)

# Synthetic insults used only in these tests.
INSULTS = ["Yöu grumblewort.", "What a SNARFBLATT!"]


def corpus():
    rows, labels = [], []
    for n in range(100, 400):
        injected_sentence = INSULTS[n % 2] if n % 5 == 0 else "Yöu what a day."
        rows.append(
            (
                n,
                f"{generate_text(n, 30)} {injected_sentence} {generate_text(-n, 10 + n % 70)}",
            )
        )
        labels.append((n, 1, int(n % 5 == 0)))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = corpus()
    labels = [*labels, labels[0], (None, 1, 1), (1, 1, 1), (4, 1, None)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return fit_toxicity_model(documents(spark, rows + EDGE_CASE_ROWS), labels_df)


def score_texts(spark, model, texts, **options):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.assess("text", **options)
    )
    return [result for _, result in sorted(scored_df.collect())]


def test_learns_sentence_toxicity_from_document_labels(spark, model):
    text = f"{generate_text('new', 60)}\n{INSULTS[1]} Fine. {INSULTS[0]} {generate_text('end', 5)}"
    toxic, clean = score_texts(spark, model, [text, generate_text("clean", 500)])
    assert [text[s.start : s.end] for s in toxic.sentences] == [
        INSULTS[1][:-1],
        INSULTS[0][:-1],
    ]
    assert toxic.score > 0.9 and clean.score < 0.3 and clean.sentences == []


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel(["two", "fiv-"], np.array([1.0, 2.0]), leak=0.05)
    (result,) = score_texts(
        spark, model, ["One 1.5 two. Three?\nFour\nfive"], min_sentence_score=0
    )
    assert [(s.start, s.end) for s in result.sentences] == [
        (0, 11),
        (13, 18),
        (20, 24),
        (25, 29),
    ]
    non_toxic_prob = (1 - model.leak) * math.prod(
        1 - sentence.score for sentence in result.sentences
    )
    assert 0.1 < result.score == pytest.approx(1 - non_toxic_prob)


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = f"{generate_text('long', 30_000)} {INSULTS[0]}"
    results = score_texts(
        spark, model, [*(text for _, text in EDGE_CASE_ROWS), long_text]
    )
    assert [result.score for result in results[:3]] == pytest.approx([model.leak] * 3)
    assert all(0 <= result.score < 0.7 for result in results[:-1])
    assert [sentence.end for sentence in results[-1].sentences] == [len(long_text) - 1]


def test_predicts_non_toxic_without_labels(spark, tmp_path):
    actual = queries.toxicity_scores(
        spark, write_corpus(tmp_path, EDGE_CASE_ROWS)
    ).collect()
    assert sort_rows((row.doc_id, row.predicted) for row in actual) == sort_rows(
        (i, 0) for i, _ in EDGE_CASE_ROWS
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows, labels = corpus()
    flipped_labels = [
        (i, q, t ^ (zlib.crc32(str(i).encode()) % 3 == 1)) for i, q, t in labels
    ]
    data_dirs = [
        write_corpus(tmp_path_factory.mktemp("toxic"), rows, x)
        for x in (labels, flipped_labels)
    ]
    original_scores, flipped_scores = (
        sort_rows(queries.toxicity_scores(spark, data_dir).collect())
        for data_dir in data_dirs
    )
    assert original_scores == flipped_scores


def test_model_learns_with_small_max_entries(spark):
    rows, labels = corpus()
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    capped_model = fit_toxicity_model(
        documents(spark, rows), labels_df, max_entries=250
    )
    results = score_texts(spark, capped_model, [*INSULTS, "Yöu"])
    assert [result.score > 0.7 for result in results] == [True, True, False]


@pytest.mark.parametrize("scale, least", [("sample", 0.8), ("large_sample", 0.95)])
def test_held_out_f1_score(spark, request, scale, least):
    data_dir = request.getfixturevalue(scale)
    labels = {row["doc_id"]: row["toxic"] for row in stored(data_dir, "labels")}
    predictions = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in predictions
        if row.doc_id in labels
    ]
    f1 = 2 * pairs.count((1, 1)) / sum(map(sum, pairs))
    assert f1 >= least
