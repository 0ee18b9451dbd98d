"""Redact personal data and the terms that could re-identify it.

Masking an address achieves little if a rare name beside it links to the same address elsewhere.
The information a term ``t`` gives about an entity ``e`` is their pointwise mutual information,
which is bounded by the entity's information content. Their ratio is the term's **disclosure**::

    log(p(e, t) / (p(e) * p(t))) / -log(p(e))

The probabilities are the fractions of all documents that mention the entity, contain the term, or
do both at any distance. A term whose disclosure is too high is generalized to a broader term if
that is safe by the same measure, and redacted otherwise (Sanchez and Batet, "C-sanitized: A privacy
model for document redaction and sanitization", 2016).

If ``m`` of ``n`` documents mention an entity, only a term in fewer than ``m * (n / m) ** (1 - d)``
documents can have a disclosure above ``d``. More frequent terms are never paired with it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    log,
    map_from_entries,
    struct,
    to_json,
    try_divide,
    zeroifnull,
)
from xxhash import xxh128_digest

from marketlake.llm.batches import (
    chunked_udf,
    count_terms,
    map_batches,
    readable,
    iter_text_chunks,
)
from marketlake.llm.identifiers import PREFILTER_PATTERN, Span, find_identifiers
from marketlake.llm.ragged import distinct_pairs, numbered
from marketlake.llm.rows import document_key, to_keyed_rows, unpack_with_text
from marketlake.llm.words import Words
from marketlake.operators.lookup import join_group_aggregates, skew_join
from marketlake.session import materialize, materialize_with_metrics

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class Policy:
    """The entities to protect and the thresholds for redacting related terms.

    Entities are all structured identifiers plus ``names``, matched case-insensitively. A term
    discloses an entity if they co-occur in at least ``min_support`` documents and its disclosure
    exceeds ``max_disclosure``. ``taxonomy`` maps lowercase terms to broader ones; any other term is
    generalized to its first ``stem_chars`` characters followed by ``*``.
    """

    max_disclosure: float = 0.9
    min_support: int = 1
    stem_chars: int = 3
    names: Sequence[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _names(self) -> re.Pattern:
        longest_first = map(re.escape, sorted(self.names, key=len, reverse=True))
        return re.compile(rf"(?<!\w)(?:{'|'.join(longest_first)})(?!\w)", re.IGNORECASE)

    def mentions(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return the protected spans by row index, omitting texts that have none."""
        spans_by_row = {}
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).tolist():
            spans_by_row[row] = find_identifiers(texts[row].as_py())
        for row, text in enumerate(texts.to_pylist() if self.names else ()):
            name_spans = [
                Span("name", *m.span(), m[0].lower())
                for m in self._names.finditer(text)
            ]
            spans_by_row[row] = spans_by_row.get(row, []) + name_spans
        return {row: spans for row, spans in spans_by_row.items() if spans}

    def broaden(self, terms: pa.Array) -> pa.Array:
        """Return each term's broader term, or the term itself if it is too short to have one."""
        stems = pc.utf8_slice_codeunits(terms, 0, self.stem_chars)
        wildcard_stems = pc.binary_join_element_wise(stems, "", "*")
        stems = pc.if_else(pc.equal(stems, terms), terms, wildcard_stems)
        indices = pc.index_in(terms, pa.array(self.taxonomy.keys(), pa.string()))
        return pc.coalesce(
            pa.array(self.taxonomy.values(), pa.string()).take(indices), stems
        )


def _find_words_outside_mentions(
    words: Words, row: int, mentions: list[Span]
) -> tuple[np.ndarray, ...]:
    """Return the term ids, starts and ends of the words in one text that overlap no mention."""
    word_indices = np.arange(words.offsets[row], words.offsets[row + 1])
    starts, ends = words.extent(word_indices, word_indices)
    mask = np.ones(len(word_indices), bool)
    for span in mentions:
        mask[
            np.searchsorted(ends, span.start, "right") : np.searchsorted(
                starts, span.end
            )
        ] = False
    return words.ids[word_indices[mask]], starts[mask], ends[mask]


def _find_texts_with_entities(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return ``doc_key``, ``text`` and the distinct ``entities`` of each row with a mention."""

    def extract_entities(batches):
        for chunk in iter_text_chunks(batches):
            spans_by_row = policy.mentions(chunk["text"])
            entities = [
                sorted(
                    {
                        xxh128_digest(f"{span.kind}:{span.value}".encode())
                        for span in spans
                    }
                )
                for spans in spans_by_row.values()
            ]
            rows = chunk.take(pa.array(list(spans_by_row), pa.int64()))
            yield rows.append_column(
                "entities", pa.array(entities, pa.list_(pa.binary()))
            )

    texts = docs.select(document_key().alias("doc_key"), readable("text").alias("text"))
    schema = "doc_key long, text string, entities array<binary>"
    return materialize(map_batches(texts, extract_entities, schema))


def _extract_term_pairs(
    texts: pa.Array, policy: Policy
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return distinct (row, term id) pairs and the terms, including each word's broader term."""
    words = Words(texts)
    rows, ids = distinct_pairs(words.rows, words.ids)
    term_ids, terms = numbered(
        pa.concat_arrays([words.terms, policy.broaden(words.terms)])
    )
    return (
        *distinct_pairs(
            np.tile(rows, 2), term_ids[np.append(ids, ids + len(words.terms))]
        ),
        terms,
    )


def _count_document_frequencies(chunk: pa.RecordBatch, policy: Policy):
    """Return the terms of a chunk and their document frequencies within it."""
    _, term_ids, terms = _extract_term_pairs(chunk["text"], policy)
    return terms, np.bincount(term_ids)


def _explode_document_terms(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return ``doc_key``, ``term`` and its ``broader`` term for each distinct term in each row."""

    def extract_terms(batches):
        for chunk in iter_text_chunks(batches):
            rows, term_ids, terms = _extract_term_pairs(chunk["text"], policy)
            columns = {
                "term": terms.take(term_ids),
                "broader": policy.broaden(terms).take(term_ids),
            }
            yield pa.record_batch({"doc_key": chunk["doc_key"].take(rows), **columns})

    schema = "doc_key long, term string, broader string"
    return map_batches(texts.select("doc_key", "text"), extract_terms, schema)


def _find_supported_entities(mentions: DataFrame, policy: Policy) -> DataFrame:
    """Return each ``entity`` that meets ``min_support``, with its document count in ``mentioning``.

    Entities that occur in the same documents are disclosed by the same terms, so only one
    representative is kept. This avoids a cross product of names and addresses in an address list.
    """
    doc_set_checksum = F.sum(col("doc_key").cast("decimal(38, 0)")).alias("documents")
    entities = mentions.groupBy("entity").agg(
        count("*").alias("mentioning"), doc_set_checksum
    )
    supported = entities.filter(col("mentioning") >= policy.min_support)
    supported = supported.groupBy("mentioning", "documents")
    return supported.agg(F.min("entity").alias("entity")).drop("documents")


def _disclosure_score(cooccurrences: Column, n_docs: int) -> Column:
    """Compute an entity-term pair's disclosure from its co-occurrences in ``n_docs`` documents."""
    info_content = log(n_docs / col("mentioning"))
    return try_divide(info_content + log(cooccurrences / col("holding")), info_content)


def _pairs(docs: DataFrame, n_docs: int, policy: Policy) -> DataFrame:
    """Pair each entity in a row with the terms in that row that are rare enough to disclose it.

    Each pair has the document frequencies of its entity (``mentioning``) and term (``holding``).
    """
    entity_docs = _find_texts_with_entities(docs, policy)
    mentions = entity_docs.select("doc_key", explode("entities").alias("entity"))
    freq_bound = col("mentioning") * F.pow(
        n_docs / col("mentioning"), 1 - policy.max_disclosure
    )
    entities, (max_freq,) = materialize_with_metrics(
        _find_supported_entities(mentions, policy), zeroifnull(F.max(freq_bound))
    )
    # Duplicate rows are counted on the term side of the join, so deduplicate their mentions.
    mentions = skew_join(mentions.distinct(), entities, ["entity"], "inner")

    texts = docs.select(readable("text").alias("text"))
    terms = count_terms(
        texts, partial(_count_document_frequencies, policy=policy), ["holding"]
    )
    # Widen the bound by one document so that borderline terms reach the exact check below.
    terms = terms.filter(col("holding").between(policy.min_support, max_freq + 1))
    # Rare terms make up most of the vocabulary, which quickly becomes too large to broadcast.
    rare_terms = skew_join(
        _explode_document_terms(entity_docs, policy), terms, ["term"], "inner"
    )

    is_candidate = (
        _disclosure_score(least("mentioning", "holding"), n_docs)
        > policy.max_disclosure
    )
    return materialize(
        join_group_aggregates(rare_terms, mentions, ["doc_key"]).filter(is_candidate)
    )


def _build_replacements(docs: DataFrame, policy: Policy) -> DataFrame:
    """Build a JSON object per ``doc_key`` that maps each disclosing term to its broader term."""
    n_docs = docs.count()
    pairs = _pairs(docs, n_docs, policy)
    pair_counts = pairs.groupBy("entity", "term", "mentioning", "holding").count()
    supported = pair_counts.filter(col("count") >= policy.min_support)
    disclosing_pairs = supported.filter(
        _disclosure_score(col("count"), n_docs) > policy.max_disclosure
    )

    join_keys = ["entity", "term"]
    disclosing_terms = join_group_aggregates(
        pairs.select("doc_key", "broader", *join_keys),
        disclosing_pairs.select(join_keys),
        join_keys,
    )
    mapping = map_from_entries(collect_set(struct("term", "broader")))
    return disclosing_terms.groupBy("doc_key").agg(
        to_json(mapping).alias("replacements")
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span in ``text``. Overlapping spans are merged and use the first one's mask."""
    parts, cursor = [], 0
    for kind, start, end, value in spans:
        if start >= cursor:
            parts += [
                text[cursor:start],
                value if kind == "term" and value else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _sanitize_chunk(
    texts: pa.Array, replacements: pa.Array, policy: Policy
) -> pa.Array:
    """Return each row's sanitized text and spans. The text is NULL if there are no spans."""
    spans_by_row = policy.mentions(texts)
    affected_rows = pc.indices_nonzero(replacements.is_valid())
    words = Words(texts.take(affected_rows))
    for i, row in enumerate(affected_rows.to_pylist()):
        disclosing_terms = json.loads(replacements[row].as_py())
        # A broader term is safe only if it discloses none of the document's entities.
        substitutes = {
            term: "" if broader in disclosing_terms else broader
            for term, broader in disclosing_terms.items()
        }
        ids, starts, ends = _find_words_outside_mentions(
            words, i, spans_by_row.setdefault(row, [])
        )
        spans_by_row[row] += [
            Span("term", int(start), int(end), substitutes[term])
            for term, start, end in zip(words.terms.take(ids).to_pylist(), starts, ends)
            if term in substitutes
        ]

    results = [(None, [])] * len(texts)
    for row, spans in spans_by_row.items():
        spans.sort(key=lambda span: span.start)
        results[row] = _redact_spans(texts[row].as_py(), spans), [
            span[:3] for span in spans
        ]
    return pa.array(results, _RESULT_TYPE)


def _sanitize_documents(docs: DataFrame, policy: Policy) -> DataFrame:
    joined = join_group_aggregates(
        to_keyed_rows(docs), _build_replacements(docs, policy), ["doc_key"], "left"
    )
    result = chunked_udf(
        partial(_sanitize_chunk, policy=policy),
        "struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>",
        readable("row.text"),
        col("replacements"),
    )
    text = coalesce("result.text", "row.text").alias("text")
    return joined.select("row", result.alias("result")).select(
        "row", text, "result.spans"
    )


def find_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each row's ``doc_id``, sanitized ``text`` and ``spans`` in the original text.

    A span has a ``kind``, a ``start`` and an ``end``. The kinds are ``email``, ``ip``, ``card``,
    ``phone``, ``name`` and ``term``, and spans are sorted by start and then in that order. A term
    that discloses an entity is replaced throughout every document that mentions the entity.
    Documents without mentions, and NULL or empty texts, have no spans and are unchanged. Duplicate
    texts and rows count as separate documents, since each exposes the same association again.
    """
    return _sanitize_documents(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "text", "spans"
    )


def remove_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Sanitize ``text`` as in ``find_personal_data``, keeping all rows and columns of ``docs``."""
    return unpack_with_text(_sanitize_documents(docs, policy), col("text"))
