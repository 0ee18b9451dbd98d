"""Vectorised word tokenisation for a chunk of texts."""

from __future__ import annotations

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.ragged import (
    get_bytes_and_offsets,
    numbered,
    lengths_to_offsets,
    build_string_array,
)


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


_ASCII_WORD = np.array([byte < 128 and chr(byte).isalnum() for byte in range(256)])
_WHITESPACE = build_byte_mask(" \t\n\v\f\r")
_SENTENCE_END = build_byte_mask(".!?")


def split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty tokens and the token count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(token_lists.values).to_numpy() > 0
    return token_lists.values.filter(non_empty), np.diff(
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a letter, digit or combining mark."""
    word_mask = _ASCII_WORD[data]
    non_ascii_idx = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_ids, distinct_codes = numbered(code_points)
    is_word_char = [
        unicodedata.category(chr(code))[0] in "LMN"
        for code in distinct_codes.to_pylist()
    ]
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    word_mask[non_ascii_idx] = np.repeat(
        np.array(is_word_char, bool)[code_ids], byte_widths
    )
    return word_mask


class Words:
    """The alphanumeric tokens of a chunk of texts, in reading order.

    Word ``i``, lowercased, is ``terms[ids[i]]`` and belongs to text ``rows[i]``. The words of text
    ``r`` span ``offsets[r]`` to ``offsets[r + 1]``.
    """

    def __init__(self, texts: pa.Array):
        # Append a newline to each text so that words and sentences cannot cross text boundaries.
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self._data, self._bounds = get_bytes_and_offsets(terminated)
        word_mask = _word_byte_mask(self._data)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        tokens = build_string_array(
            self._data[word_mask],
            lengths_to_offsets(self._ends - self._starts),
            pa.string(),
        )
        token_ids, distinct_tokens = numbered(tokens)
        term_ids, self.terms = numbered(pc.utf8_lower(distinct_tokens))
        self.ids = term_ids[token_ids]
        self.offsets = np.searchsorted(self._starts, self._bounds)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self._data & 0xC0 == 0x80)

    def extent(self, first, last) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text character offsets where words ``first`` start and words ``last`` end."""
        byte_offsets = (
            self._bounds[self.rows[first]],
            self._starts[first],
            self._ends[last],
        )
        text_start, start, end = (
            pos - np.searchsorted(self._continuations, pos) for pos in byte_offsets
        )
        return start - text_start, end - text_start

    def sentence_offsets(self) -> np.ndarray:
        """Return the index of each sentence's first word, followed by the total word count.

        A sentence ends at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace.
        """
        punctuation_idx = np.flatnonzero(_SENTENCE_END[self._data])
        sentence_ends = punctuation_idx[
            _WHITESPACE[self._data[punctuation_idx + 1]]
        ], np.flatnonzero(self._data == ord("\n"))
        return np.unique(
            np.searchsorted(self._starts, np.concatenate([[0], *sentence_ends]))
        )
