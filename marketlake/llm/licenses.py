"""Detect license texts and notices anywhere in a document.

Texts are compared as lowercase words, ignoring case, punctuation, line breaks and comment markers.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) guarantees a shared fingerprint for any common
substring of 15 letters. An inverted index of template fingerprints maps a document's fingerprints
to votes for a (template, offset) pair, and a banded local alignment around that offset scores the
match. The index is small and is serialized with the task, so no shuffle is needed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from marketlake.llm.batches import chunked_udf, readable
from marketlake.llm.license_templates import TEMPLATES, Template
from marketlake.llm.ragged import get_bytes_and_offsets, spans
from marketlake.llm.words import Words

_GRAM_BYTES = _WINDOW = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCH, _MISS = 2, -1
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "kind": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum hash of each window of eight 8-byte grams and its starting word index."""
    letters, offsets = get_bytes_and_offsets(words.terms.take(words.ids))
    num_grams = len(letters) - _GRAM_BYTES + 1
    if num_grams < _WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.ndarray(num_grams, "<u8", letters, strides=1)
    # The low bits encode the position of a hash within its window.
    min_hashes = (grams * _HASH_MULTIPLIER) // _WINDOW * _WINDOW + np.arange(
        num_grams, dtype=np.uint64
    ) % _WINDOW
    for shift in (1, 2, 4):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])

    # Exclude windows that cross the boundary between two texts.
    boundaries = offsets[words.offsets[1:-1]]
    cross_boundary = (
        boundaries[:, None] - np.arange(1, _GRAM_BYTES + _WINDOW - 1)
    ).ravel()
    selected = np.append(True, min_hashes[1:] != min_hashes[:-1])
    selected[boundaries[boundaries < len(min_hashes)]] = True
    selected[
        cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(min_hashes))]
    ] = False

    windows = np.flatnonzero(selected)
    hashes, residues = np.divmod(min_hashes[windows], _WINDOW)
    starts = windows + (residues.astype(np.int64) - windows) % _WINDOW
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def align(
    template: Sequence, text: Sequence, shift: int, band: int
) -> tuple[int, dict[int, int]]:
    """Find the best Smith-Waterman local alignment within ``band`` of the diagonal ``shift``.

    Returns the score and a mapping from matched ``template`` positions to ``text`` positions.
    """
    empty_cell = (0, None)
    best, prev_row = empty_cell, {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(i + shift - band, 0), min(i + shift + band + 1, len(text))):
            score, path = prev_row.get(j - 1, empty_cell)
            cell = (
                (score + _MATCH, (i, j, path))
                if text[j] == word
                else (score + _MISS, path)
            )
            for score, path in (
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            ):
                if score + _MISS > cell[0]:
                    cell = (score + _MISS, path)
            if cell[0] > 0:
                row[j] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = row

    alignment, (score, path) = {}, best
    while path:
        i, j, path = path
        alignment[i] = j
    return score, alignment


class _Match(NamedTuple):
    """A match of the template at index ``template``, from word ``first`` to ``last`` of a chunk."""

    score: int
    coverage: float
    template: int
    first: int
    last: int


def _tokenize(text: str) -> list[str]:
    words = Words(pa.array([text]))
    return words.terms.take(words.ids).to_pylist()


def _parse_template(template: Template) -> tuple[list[str], list[range]]:
    """Return a template's words and the positions of its required (bracketed) phrases."""
    words, phrases = [], []
    for i, part in enumerate(re.split(r"[\[\]]", template.text)):
        start = len(words)
        words += _tokenize(part)
        if i % 2:
            phrases.append(range(start, len(words)))
    return words, phrases


def _group_positions(positions: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Group sorted ``positions`` into runs spanning at most ``width`` and yield (first, last)."""
    start = 0
    while start < len(positions):
        stop = np.searchsorted(positions, positions[start] + width, "right")
        yield int(positions[start]), int(positions[stop - 1])
        start = stop


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    """Return non-overlapping matches in document order, keeping the best where they overlap."""
    selected: list[_Match] = []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.template, m.first)
    ):
        insert_idx = bisect_left(selected, match.first, key=lambda m: m.last)
        if insert_idx == len(selected) or selected[insert_idx].first > match.last:
            selected.insert(insert_idx, match)
    return selected


class LicenseIndex:
    """Inverted fingerprint index of ``templates``, each with at least 15 letters or digits.

    A template is aligned wherever a ``min_votes`` fraction of its fingerprints agree on an offset,
    and reported if a ``min_coverage`` fraction of its words and all its bracketed phrases match.
    The alignment band is a third of the template length, capped at ``max_band`` words. If the
    template defines an opening, meeting the thresholds on the opening is sufficient, but the
    alignment and the reported coverage still use the full template text.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_coverage: float = 0.7,
        min_votes: float = 0.2,
        max_band: int = 24,
    ):
        self._templates = templates
        self._min_coverage = min_coverage
        self._parsed = [_parse_template(template) for template in templates]
        words = Words(pa.array([template.text for template in templates], pa.string()))
        hashes, positions = winnow(words)
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._owners = words.rows[positions[order]]
        self._places = positions[order] - words.offsets[self._owners]

        fingerprint_counts = np.bincount(self._owners, minlength=len(templates))
        if not fingerprint_counts.all():
            raise ValueError(
                f"too short to be found: {templates[fingerprint_counts.argmin()].text!r}"
            )
        self._openings = np.array(
            [len(_tokenize(t.opening or t.text)) for t in templates], int
        )
        opening_template_ids = self._owners[self._places < self._openings[self._owners]]
        self._votes_needed = np.ceil(
            np.bincount(opening_template_ids, minlength=len(templates)) * min_votes
        )
        self._bands = np.minimum(np.diff(words.offsets) // 3, max_band)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, template index, expected start word, band) for each candidate match."""
        hashes, positions = winnow(words)
        posting_starts = np.searchsorted(self._hashes, hashes)
        is_indexed = np.append(self._hashes, np.uint64(0))[posting_starts] == hashes
        posting_starts = posting_starts[is_indexed]
        positions = positions[is_indexed]
        posting_counts = (
            np.searchsorted(self._hashes, hashes[is_indexed], "right") - posting_starts
        )
        postings = spans(posting_starts, posting_counts)
        positions = np.repeat(positions, posting_counts)

        template_ids = self._owners[postings]
        for template_id in np.unique(template_ids).tolist():
            mask = template_ids == template_id
            band = self._bands[template_id]
            # Encode the row in the high bits so that a vote only counts within its own text.
            offsets = np.sort(
                (words.rows[positions[mask]] << 32)
                + positions[mask]
                - self._places[postings[mask]]
            )
            unique_offsets = np.unique(offsets)
            votes = np.searchsorted(offsets, unique_offsets + band, "right")
            votes -= np.searchsorted(offsets, unique_offsets - band)
            # Nearby offsets of a long template are one occurrence, so use a single wider band.
            width = 2 * band if self._openings[template_id] > 6 * band else 0
            for low, high in _group_positions(
                unique_offsets[votes >= self._votes_needed[template_id]], width
            ):
                midpoint = (low + high) // 2
                row = round(midpoint / 2**32)
                yield row, template_id, midpoint - (row << 32), int(
                    band
                ) + high - midpoint

    def _suffices(self, template_id: int, match_mask: list[bool]) -> bool:
        """Return whether the full template or its opening meets the minimum coverage."""
        masks = match_mask, match_mask[: self._openings[template_id]]
        return any(sum(mask) / len(mask) >= self._min_coverage for mask in masks)

    def _match(
        self, words: Words, row: int, template_id: int, expected_start: int, band: int
    ) -> _Match | None:
        template_words, phrases = self._parsed[template_id]
        start = max(expected_start - band, int(words.offsets[row]))
        stop = min(expected_start + len(template_words) + band, words.offsets[row + 1])
        text_words = words.terms.take(words.ids[start:stop]).to_pylist()
        is_present = list(map(set(text_words).__contains__, template_words))
        has_required_words = all(is_present[i] for phrase in phrases for i in phrase)
        if not has_required_words or not self._suffices(template_id, is_present):
            return None

        score, alignment = align(
            template_words, text_words, expected_start - start, band
        )
        coverage = len(alignment) / len(template_words)
        has_required_phrases = all(
            i in alignment and alignment[i] - alignment[phrase[0]] == i - phrase[0]
            for phrase in phrases
            for i in phrase
        )
        is_aligned = [i in alignment for i in range(len(template_words))]
        if not (
            alignment
            and has_required_phrases
            and self._suffices(template_id, is_aligned)
        ):
            return None
        word_span = start + min(alignment.values()), start + max(alignment.values())
        return _Match(score, coverage, template_id, *word_span)

    def _scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        matches = [
            self._match(words, *candidate) for candidate in self._candidates(words)
        ]
        matches_by_row = [[] for _ in range(len(texts))]
        for match in _resolve_overlaps([match for match in matches if match]):
            license, kind, *_ = self._templates[match.template]
            extent = words.extent(match.first, match.last)
            matches_by_row[words.rows[match.first]].append(
                (license, kind, match.coverage, *extent)
            )
        return pa.array(matches_by_row, pa.list_(_MATCH_TYPE))

    def scan(self, text: Column | str) -> Column:
        """Return an array of license matches in document order, empty for NULL or empty text.

        Each match has the template's ``license`` and ``kind``, its word ``coverage``, the ``start``
        of the first matched word and the ``end`` of the last. Overlaps are resolved by highest
        score, then highest coverage, then template order.
        """
        match_type = "struct<license: string, kind: string, coverage: double, start: long, end: long>"
        return chunked_udf(self._scan, f"array<{match_type}>", readable(text))
