"""Quality filtering: two fixed rules, then an isolation forest over each text's rule statistics.

Words are split on ASCII whitespace and lines on ``\\n``. A NULL or empty text has no words or
lines, and fails the fixed rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from marketlake.llm.batches import chunked_udf, map_batches, readable
from marketlake.llm.isolation import IsolationForest
from marketlake.llm.labels import get_labelled_texts
from marketlake.llm.ragged import (
    get_bytes_and_offsets,
    distinct_pairs,
    numbered,
    lengths_to_offsets,
)
from marketlake.llm.rows import take_ordered
from marketlake.llm.words import build_byte_mask, split_at_whitespace
from marketlake.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SCORE_STEPS = 10_000

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_symbol_words": "words with one of the symbols",
    "n_letterless_words": "words without a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_plain_words": "words that are letters with at most one other character at each end",
}
_STATISTICS_SCHEMA = ", ".join(f"{name}: long" for name in STATISTICS)
_SYMBOL = build_byte_mask("#*$%&|<>")


def _repeated_trigram_mask(word_rows: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    starts = np.flatnonzero(word_rows[:-2] == word_rows[2:])
    ngram_ids = word_rows[starts]
    for offset in range(3):
        ngram_ids, _ = numbered(ngram_ids << 32 | term_ids[starts + offset])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    mask = np.zeros(len(term_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_words = split_at_whitespace(texts)
    word_rows = np.repeat(np.arange(len(texts)), n_words)
    term_ids, terms = numbered(words)
    data, offsets = get_bytes_and_offsets(terms)
    symbol_counts = np.diff(lengths_to_offsets(_SYMBOL[data])[offsets])

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(lines.values), "")
    line_rows = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    line_ids, _ = numbered(lines.values.filter(is_nonblank))

    def count_by_row(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    def sum_by_row(term_values) -> np.ndarray:
        return count_by_row(word_rows, np.asarray(term_values, float)[term_ids])

    return {
        "n_words": n_words,
        "word_chars": sum_by_row(pc.utf8_length(terms)),
        "n_symbols": sum_by_row(symbol_counts),
        "n_dup_lines": count_by_row(line_rows)
        - count_by_row(distinct_pairs(line_rows, line_ids)[0]),
        "n_repeat_words": count_by_row(
            word_rows[_repeated_trigram_mask(word_rows, term_ids)]
        ),
        "n_lines": count_by_row(line_rows),
        "n_distinct_words": count_by_row(distinct_pairs(word_rows, term_ids)[0]),
        "n_symbol_words": sum_by_row(symbol_counts > 0),
        "n_letterless_words": n_words
        - sum_by_row(pc.match_substring_regex(terms, r"\pL")),
        "n_upper_words": sum_by_row(pc.utf8_is_upper(terms)),
        "n_plain_words": sum_by_row(
            pc.match_substring_regex(terms, r"^.?[\pL\pM]+.?$")
        ),
    }


def _fails_base_rules(counts: Mapping):
    """Flag rows that fail the fixed rules. Accepts a mapping of NumPy arrays or a DataFrame."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _compute_quantized_scores(forest: IsolationForest, counts: Mapping) -> np.ndarray:
    return np.rint(forest.scores(_compute_rates(counts)) * SCORE_STEPS).astype(np.int64)


def _compute_rates(counts: Mapping) -> np.ndarray:
    """Normalize statistics by word or line count, so length alone cannot make a text anomalous."""
    denominators = {
        name: "n_words" for name in STATISTICS if name not in ("n_words", "n_lines")
    }
    denominators["n_dup_lines"] = "n_lines"
    rates = [
        np.divide(counts[name], np.maximum(counts[denom], 1))
        for name, denom in denominators.items()
    ]
    return np.column_stack(rates)


def _as_struct(columns: Mapping[str, np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(x) for x in columns.values()], list(columns)
    )


def rule_statistics(text: Column | str) -> Column:
    """Return a struct of the counts listed in ``STATISTICS``, computed over the whole text."""
    return chunked_udf(
        lambda t: _as_struct(_compute_statistics(t)),
        f"struct<{_STATISTICS_SCHEMA}>",
        readable(text),
    )


@dataclass(frozen=True)
class QualityFilter:
    """A fitted isolation forest and the maximum anomaly score at which a text is kept."""

    forest: IsolationForest
    threshold: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct of rule statistics, ``base_failed``, ``kept`` and ``anomaly_score``."""

        def assess_chunk(texts: pa.Array) -> pa.Array:
            counts = _compute_statistics(texts)
            base_failed = _fails_base_rules(counts)
            scores = _compute_quantized_scores(self.forest, counts) / SCORE_STEPS
            keep_mask = ~base_failed & (scores <= self.threshold)
            results = {
                "base_failed": base_failed,
                "kept": keep_mask,
                "anomaly_score": scores,
            }
            return _as_struct(counts | results)

        fields = f"{_STATISTICS_SCHEMA}, base_failed: boolean, kept: boolean, anomaly_score: double"
        return chunked_udf(assess_chunk, f"struct<{fields}>", readable(text))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the filter, unchanged and without a shuffle."""
        return docs.filter(self.assess("text")["kept"])


def _calibrate_threshold(forest: IsolationForest, examples: DataFrame) -> float:
    """Return the midpoint of the widest threshold range that minimizes errors on ``examples``."""

    def score_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "step": _compute_quantized_scores(forest, batch),
                    "label": batch["label"],
                }
            )

    scored = map_batches(examples, score_batches, "step long, label int")
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for label, step, count in scored.groupBy("label", "step").count().collect():
        histogram[label, step] = count
    false_positives, true_positives = histogram.cumsum(axis=1)
    errors = false_positives - true_positives
    is_optimal = errors == errors.min()
    if is_optimal[-1] or is_optimal[0]:
        return 1.0
    ranges = np.flatnonzero(np.diff(is_optimal, prepend=False)).reshape(-1, 2)
    start, stop = ranges[np.diff(ranges).argmax()]
    return int(start + stop - 1) // 2 / SCORE_STEPS


def fit_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    samples_per_tree: int = 128,
    margin: float = 0.5,
    max_examples: int = 20_000,
    seed: int = 7,
) -> QualityFilter:
    """Fit a filter on the documents that pass the fixed rules and have a ``quality`` in ``labels``.

    The forest is trained only on positive examples (label 1), at most ``max_examples`` of them, so
    low-quality text stays anomalous however common it is. Rate deviations well below ``margin``
    barely raise a score. The threshold is calibrated on all labelled documents. If no threshold
    beats keeping everything, as when either class has no examples, only the fixed rules apply.
    """
    texts = get_labelled_texts(docs, labels, "quality")
    sample_key = xxhash64("text", lit(seed)).alias("draw")
    stats = texts.select("label", sample_key, rule_statistics("text").alias("counts"))
    stats = materialize(stats.select("label", "draw", "counts.*"))
    examples = stats.filter(~_fails_base_rules(stats))

    # Deduplicate before sampling, or the forest would learn a heavily duplicated text as normal.
    positives = examples.filter("label = 1").select(*STATISTICS, "draw").distinct()
    sampled_rows = take_ordered(positives, max_examples, "draw")
    sample = {name: [row[name] for row in sampled_rows] for name in STATISTICS}
    forest = IsolationForest.grow(
        _compute_rates(sample), n_trees, samples_per_tree, seed, margin
    )
    return QualityFilter(forest, _calibrate_threshold(forest, examples))
