"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

A sentence's probability is a logistic function of its words and their stems. A document's is the
noisy-OR over its sentences, ``1 - (1 - leak) * prod(1 - p)``. Maximising the likelihood of document
labels therefore trains the sentence scorer, which can then locate the toxic sentences (Maron and
Lozano-Perez, "A Framework for Multiple-Instance Learning", 1998). The leak probability accounts for
labels that no sentence explains, so harmless sentences score 0 and length alone cannot make a text
toxic. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, pmod, size, when, xxhash64

from marketlake.llm.batches import (
    chunked_udf,
    count_terms,
    map_batches,
    readable,
    iter_text_chunks,
)
from marketlake.llm.labels import get_labelled_texts
from marketlake.llm.ragged import (
    distinct_pairs,
    build_list_array,
    numbered,
    lengths_to_offsets,
)
from marketlake.llm.rows import take_ordered
from marketlake.llm.words import Words
from marketlake.session import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7)
MAX_TERM_CHARS = 64
_DRAWS = 2**16
_PRIOR_SENTENCES, _LONG_TEXT_SENTENCES = 4, 200
_DROPOUT = 0.5
_RELAXATION = 0.05


def _expand_stems(terms: pa.Array) -> list[pa.Array]:
    """Return the terms and their dash-suffixed stems, with ``""`` where a term is too short."""
    lengths = pc.utf8_length(terms)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(terms, 0, length), "", "-"
            ),
            "",
        )
        for length in STEM_LENGTHS
    ]
    return [terms, *stems]


def _prior_log_odds(sentence_counts: np.ndarray) -> np.ndarray:
    """Return a sentence's prior log odds, which are higher in texts with fewer sentences.

    The sentence count is capped so that a long text cannot dilute a toxic sentence indefinitely.
    """
    return np.log(_PRIOR_SENTENCES / np.clip(sentence_counts, 1, _LONG_TEXT_SENTENCES))


def _hazards(prior: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for a logistic ``p`` rescaled to be 0 when there is no evidence."""
    return np.logaddexp(0, prior + evidence) - np.logaddexp(0, prior)


class _SentenceFeatures:
    """Sparse features for a chunk: sentence ``holders[i]`` contains model term ``features[i]``."""

    def __init__(self, texts: pa.Array, terms: pa.Array):
        self.words = words = Words(texts)
        self.bounds = words.sentence_offsets()
        self.rows = words.rows[self.bounds[:-1]]
        self.offsets = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        forms = _expand_stems(words.terms)
        feature_ids = np.column_stack(
            [pc.index_in(form, terms).fill_null(-1) for form in forms]
        )
        matched_words = np.flatnonzero((feature_ids >= 0).any(axis=1)[words.ids])
        sentence_ids = np.searchsorted(self.bounds, matched_words, "right") - 1
        sentence_ids, term_ids = distinct_pairs(sentence_ids, words.ids[matched_words])
        pair_idx, form_idx = np.nonzero(feature_ids[term_ids] >= 0)
        self.holders = sentence_ids[pair_idx]
        self.features = feature_ids[term_ids[pair_idx], form_idx]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model. Sentence evidence sums the ``weights`` of each distinct word's ``terms``."""

    terms: list[str]
    weights: np.ndarray
    leak: float

    def assess(self, text: Column | str, min_sentence_score: float = 0.5) -> Column:
        """Return a struct with the text's ``score`` (0 to 1) and its toxic ``sentences``.

        Each sentence has its own ``start``, ``end`` and ``score``. For NULL or text without words,
        the score is the leak probability.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            sentences = _SentenceFeatures(texts, pa.array(self.terms, pa.string()))
            evidence = np.bincount(
                sentences.holders, self.weights[sentences.features], len(sentences.rows)
            )
            hazards = _hazards(
                _prior_log_odds(np.diff(sentences.offsets))[sentences.rows], evidence
            )
            probs = -np.expm1(-hazards)
            flagged = np.flatnonzero(probs >= min_sentence_score)
            extent = sentences.words.extent(
                sentences.bounds[flagged], sentences.bounds[flagged + 1] - 1
            )
            spans = pa.StructArray.from_arrays(
                [*extent, probs[flagged]], ["start", "end", "score"]
            )
            columns = [
                1
                - (1 - self.leak)
                * np.exp(-np.bincount(sentences.rows, hazards, len(texts))),
                build_list_array(spans, np.searchsorted(flagged, sentences.offsets)),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "sentences"])

        sentence_type = "struct<start: long, end: long, score: double>"
        result_type = f"struct<score: double, sentences: array<{sentence_type}>>"
        return chunked_udf(score_texts, result_type, readable(text))


def _count_document_frequencies(chunk: pa.RecordBatch):
    """Count the overall and toxic document frequency of each word and stem in a chunk."""
    words = Words(chunk["text"])
    labels = chunk["label"].to_numpy()
    rows, term_ids = distinct_pairs(words.rows, words.ids)
    # The empty term is a sentinel that holds the totals across all texts.
    terms = [pa.array([""])]
    doc_counts = [[len(labels)]]
    toxic_counts = [[labels.sum()]]
    for form in _expand_stems(words.terms):
        form_ids, distinct_forms = numbered(form)
        pair_rows, pair_forms = distinct_pairs(rows, form_ids[term_ids])
        non_empty = np.asarray(pc.not_equal(distinct_forms, ""))
        terms.append(distinct_forms.filter(non_empty))
        doc_counts.append(np.bincount(pair_forms)[non_empty])
        toxic_counts.append(
            np.bincount(
                pair_forms[labels[pair_rows] == 1], minlength=len(distinct_forms)
            )[non_empty]
        )
    return (
        pa.concat_arrays(terms),
        np.concatenate(doc_counts),
        np.concatenate(toxic_counts),
    )


def _select_toxic_terms(
    examples: DataFrame, max_terms: int, min_evidence: float
) -> list[str]:
    """Select the terms most associated with toxicity by a likelihood-ratio test on all examples."""
    counts = count_terms(examples, _count_document_frequencies, ["texts", "toxic"])
    counts = materialize(
        counts.filter(f"toxic > 0 AND length(term) <= {MAX_TERM_CHARS}")
    )
    _, total, total_toxic = counts.filter("term = ''").first() or ("", 0, 0)

    def log_likelihood(hits: Column, trials: Column) -> Column:
        parts = [
            when(n > 0, n * log(n / trials)).otherwise(0.0)
            for n in (hits, trials - hits)
        ]
        return parts[0] + parts[1]

    n_docs = col("texts").cast("double")
    n_toxic = col("toxic").cast("double")
    alt_log_likelihood = log_likelihood(n_toxic, n_docs) + log_likelihood(
        total_toxic - n_toxic, total - n_docs
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(lit(total_toxic), lit(total))
    )
    candidates = counts.filter(
        (n_toxic * total > n_docs * total_toxic) & (g_statistic >= min_evidence)
    )
    return [
        row.term
        for row in take_ordered(candidates, max_terms, g_statistic.desc(), "term")
    ]


def _sample_training_bags(
    examples: DataFrame, terms: list[str], max_entries: int
) -> pa.Table:
    """Randomly sample examples as bags of sentence features, up to ``max_entries`` entries."""

    def extract_features(batches):
        for chunk in iter_text_chunks(batches):
            sentences = _SentenceFeatures(chunk["text"], pa.array(terms, pa.string()))
            entry_offsets = np.searchsorted(sentences.holders, sentences.offsets)
            local_sentence_ids = sentences.holders - np.repeat(
                sentences.offsets[:-1], np.diff(entry_offsets)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "label": chunk["label"],
                    "sentences": np.diff(sentences.offsets),
                    "holders": build_list_array(
                        local_sentence_ids.astype(np.int32), entry_offsets
                    ),
                    "features": build_list_array(
                        sentences.features.astype(np.int32), entry_offsets
                    ),
                }
            )

    schema = (
        "key long, label int, sentences long, holders array<int>, features array<int>"
    )
    keyed = examples.select(xxhash64("doc_id", "text").alias("key"), "label", "text")
    # Exclude oversized documents so that no single one dominates the sample.
    is_eligible = (col("sentences") > 0) & (size("features") <= max_entries / 10)
    bags = materialize(map_batches(keyed, extract_features, schema).filter(is_eligible))
    bucket = pmod("key", lit(_DRAWS))
    bucket_sizes = np.zeros(_DRAWS, np.int64)
    for bucket_id, count in (
        bags.groupBy(bucket).agg(F.sum(size("features") + 1)).collect()
    ):
        bucket_sizes[bucket_id] = count
    bucket_cutoff = int(np.searchsorted(bucket_sizes.cumsum(), max_entries, "right"))
    return bags.filter(bucket < bucket_cutoff).toArrow().sort_by("key")


def _maximise_likelihood(
    bags: pa.Table, n_terms: int, penalty: float, steps: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak with Adam. Weights are non-negative, so no word lowers a score.

    Each step drops out half of the sentences, so each toxic sentence must predict the label on its
    own. The first pass selects a sparse set of terms with a ``penalty * log(1 + weight)``
    regulariser. The second refits them with a much smaller penalty to reduce shrinkage.
    """
    labels = bags["label"].to_numpy()
    bag_offsets = lengths_to_offsets(bags["sentences"].to_numpy())
    local_sentence_ids, features = (
        bags[name].combine_chunks() for name in ("holders", "features")
    )
    global_sentence_ids = (
        bag_offsets[pc.list_parent_indices(local_sentence_ids)]
        + local_sentence_ids.flatten().to_numpy()
    )
    sentences, sentence_idx = np.unique(global_sentence_ids, return_inverse=True)
    bag_idx, features = (
        np.searchsorted(bag_offsets, sentences, "right") - 1,
        features.flatten().to_numpy(),
    )
    prior = _prior_log_odds(np.diff(bag_offsets))[bag_idx]

    def compute_gradient(
        weights: np.ndarray, leak_hazard: float, keep_mask: np.ndarray
    ) -> np.ndarray:
        evidence = np.bincount(sentence_idx, weights[features])
        bag_hazards = leak_hazard + np.bincount(
            bag_idx, _hazards(prior, evidence) * keep_mask, len(labels)
        )
        bag_grad = np.where(labels, -1 / np.expm1(np.minimum(bag_hazards, 50)), 1)
        sentence_grad = bag_grad[bag_idx] * keep_mask / (1 + np.exp(-prior - evidence))
        term_grad = np.bincount(features, sentence_grad[sentence_idx], n_terms)
        return np.append(term_grad, bag_grad.sum() * leak_hazard)

    rng = np.random.default_rng(0)
    params = np.append(np.zeros(n_terms), np.log(0.01))
    upper_bounds = np.inf
    for reg_strength in (penalty, penalty * _RELAXATION):
        moment1, moment2 = np.zeros((2, n_terms + 1))
        for step in range(1, steps + 1):
            grad = compute_gradient(
                params[:-1], np.exp(params[-1]), rng.random(len(bag_idx)) >= _DROPOUT
            )
            grad[:-1] += reg_strength / (1 + params[:-1])
            moment1 = 0.9 * moment1 + 0.1 * grad
            moment2 = 0.95 * moment2 + 0.05 * grad**2
            direction = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
            )
            params -= 0.2 * (1 - step / (steps + 1)) * direction
            params[:-1] = np.clip(params[:-1], 0, upper_bounds)
        upper_bounds = np.where(params[:-1] > 0.1, np.inf, 0)
    return params[:-1], float(-np.expm1(-np.exp(params[-1])))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_terms: int = 4096,
    min_evidence: float = 10.83,
    max_entries: int = 500_000,
    penalty: float = 2.0,
    steps: int = 200,
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Feature selection uses all of them to find up to ``max_terms`` terms with a G statistic of at
    least ``min_evidence`` (by default, the 0.1% significance level). Weights are fitted on a random
    sample of whole documents with at most ``max_entries`` entries, counting one per document and
    one per term in each sentence. Documents needing over a tenth of that budget are excluded.
    Without toxic examples, all scores are near 0.
    """
    examples = get_labelled_texts(docs, labels, "toxic")
    terms = _select_toxic_terms(examples, max_terms, min_evidence)
    bags = _sample_training_bags(examples, terms, max_entries)
    weights, leak = _maximise_likelihood(bags, len(terms), penalty, steps)
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel([terms[i] for i in nonzero_idx], weights[nonzero_idx], leak)
