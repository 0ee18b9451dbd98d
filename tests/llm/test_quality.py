import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import queries
from marketlake.llm.isolation import IsolationForest, expected_path_length
from marketlake.llm.quality import fit_quality_filter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    sort_rows,
    documents,
    get_executed_plan,
    generate_text,
    stored,
    read_stored_texts,
    write_corpus,
)


def reference_statistics(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def numbered_words(num_words, num_repeated=0):
    return " ".join(
        ["same"] * num_repeated + [f"w{n}" for n in range(num_words - num_repeated)]
    )


def test_applies_only_base_rules_without_labels(spark, tmp_path):
    boundary_texts = [
        numbered_words(49),
        numbered_words(50),
        numbered_words(60, 30),
        numbered_words(60, 31),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(boundary_texts, 100),
        (110, "a b c"),
        (111, "a b c"),
        (112, "x\r\nx\nx\n"),
    ]
    actual = queries.quality_verdicts(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (i, *reference_statistics(text)) for i, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert {row.doc_id for row in actual if row.kept} & {100, 101, 102, 103} == {
        101,
        102,
    }


def test_sample_statistics_match_reference_and_predictions_match_labels(spark, sample):
    actual = queries.quality_verdicts(spark, sample).collect()
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text in read_stored_texts(sample)
    ]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    labels = {row["doc_id"]: row["quality"] == 1 for row in stored(sample, "labels")}
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row[6]
    ]
    assert np.mean(is_correct) > 0.99


def test_held_out_accuracy(spark, large_sample):
    docs_df = spark.read.parquet(f"{large_sample}/documents.parquet").repartition(4)
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet")
    quality_filter = fit_quality_filter(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    results = held_out_df.select(
        "quality", quality_filter.assess("text").alias("v")
    ).collect()
    predictions_by_label = {
        q: [v.kept for label, v in results if label == q and not v.base_failed]
        for q in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[1]) > 0.995
        and np.mean(predictions_by_label[0]) < 0.02
    )


def test_filter_preserves_columns_and_ignores_invalid_labels(spark):
    low_quality_rows = [
        (n, generate_text(n, 120).replace(" ", "### ")) for n in range(10)
    ]
    clean_rows = [(n, generate_text(n, 120)) for n in range(10, 150)]
    docs_df = documents(
        spark,
        [
            *low_quality_rows,
            *clean_rows,
            clean_rows[0],
            (None, generate_text(0, 99)),
            (999, None),
        ],
    )
    labels = [(n, int(n >= 10)) for n in range(0, 150, 2)] * 2 + [
        (None, 0),
        (11, None),
        (12, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    filtered_df = fit_quality_filter(docs_df, labels_df).apply(docs_df)
    assert "Exchange" not in get_executed_plan(filtered_df)
    expected = [row for row in docs_df.collect() if row.text and "#" not in row.text]
    assert sort_rows(filtered_df.collect()) == sort_rows(expected)


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(1).normal(size=(200, 3)), [[9, -9, 9]]])
    forest = IsolationForest.grow(points, 100, 128, seed=1)
    scores = forest.scores(points)
    assert scores.argmax() == 200 and scores[200] > 0.7 > 0.5 > np.median(scores)
    assert forest.scores(points[5:6])[0] == scores[5]


@pytest.mark.parametrize("count", [0, 1, 20])
def test_constant_or_empty_training_data_gives_neutral_anomaly_scores(count):
    forest = IsolationForest.grow(np.ones((count, 2)), 5, 16, seed=1)
    assert forest.scores(np.array([[1.0, 1.0], [5.0, 0.0]])) == pytest.approx(0.5)


def test_expected_path_lengths():
    assert [expected_path_length(n) for n in (1, 2, 3)] == pytest.approx([0, 1, 5 / 3])
