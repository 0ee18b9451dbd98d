"""Pre-tokenize texts into the words within which a byte-level BPE tokenizer applies merges."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketlake.llm.ragged import (
    get_bytes_and_offsets,
    build_list_array,
    numbered,
    lengths_to_offsets,
    scatter_parts,
    build_string_array,
)
from marketlake.llm.words import build_byte_mask, split_at_whitespace

# This byte never occurs in UTF-8, so it distinguishes a special token from an identical word.
SPECIAL = b"\xfe"

# Vocabularies encode printable bytes as themselves, and other bytes as code points from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHAR = [
    chr(b if b in _PRINTABLE else 256 + _NON_PRINTABLE.index(b)) for b in range(256)
]
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

# Settings for tokenizers that lowercase the text and drop whitespace.
_LOWERCASE_WORD_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Characters that are context-independent under those settings: printable ASCII except the
# apostrophe, and common Latin and Cyrillic letters.
_PLAIN_TEXT_PATTERN = "^[!-&(-~À-ÖØ-öø-įı-žА-я]*$"
_DIGIT = build_byte_mask("0123456789")
_LETTER = build_byte_mask("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)


def letter_bytes(letters: str) -> bytes:
    """Decode a byte-level vocabulary string to its raw bytes."""
    return letters.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class Pretokens(NamedTuple):
    """Dictionary-encoded texts: texts map to distinct segments, and those to distinct ``words``."""

    text_offsets: np.ndarray
    segment_ids: np.ndarray
    segment_offsets: np.ndarray
    word_ids: np.ndarray
    words: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each word."""
        segment_counts = np.bincount(self.segment_ids)
        weights = np.repeat(segment_counts, np.diff(self.segment_offsets))
        return np.bincount(self.word_ids, weights).astype(np.int64)


class Pretokenizer:
    """Applies the special tokens, normalizer and pre-tokenizer of a tokenizer file.

    If the tokenizer drops whitespace, each distinct whitespace-delimited segment is split only
    once, and plain segments take a vectorized fast path. Everything else falls back to the
    ``tokenizers`` library, whose Unicode tables define what counts as a letter.
    """

    def __init__(self, settings: dict):
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(settings | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._by_segment = all(
            settings[key] == value for key, value in _LOWERCASE_WORD_CONFIG.items()
        )
        self._specials = [token["content"] for token in settings["added_tokens"]]
        special_patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

    def split(self, texts: pa.Array) -> Pretokens:
        if self._by_segment:
            segments, counts = split_at_whitespace(texts)
            segment_ids, segments = numbered(segments)
            is_plain = pc.match_substring_regex(segments, _PLAIN_TEXT_PATTERN)
            for special_token in self._specials:
                is_plain = pc.and_not(
                    is_plain, pc.match_substring(segments, special_token)
                )
            is_plain = is_plain.to_numpy(zero_copy_only=False)
        else:
            segment_ids, segments = numbered(texts)
            counts, is_plain = np.ones(len(texts), int), np.zeros(len(segments), bool)

        fallback_words = [
            self._split_one(segment)
            for segment in segments.filter(~is_plain).to_pylist()
        ]
        words = scatter_parts(
            (np.flatnonzero(is_plain), self._split_plain(segments.filter(is_plain))),
            (
                np.flatnonzero(~is_plain),
                pa.array(fallback_words, pa.list_(pa.binary())),
            ),
        )
        segment_offsets = words.offsets.to_numpy()
        return Pretokens(
            lengths_to_offsets(counts),
            segment_ids,
            segment_offsets,
            *numbered(words.values),
        )

    @staticmethod
    def _split_plain(segments: pa.Array) -> pa.ListArray:
        """Lowercase and split into letter runs, single digits and runs of other characters."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(segments))
        is_digit, is_letter = _DIGIT[data], _LETTER[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_digit[1:] | is_digit[:-1] | (is_letter[1:] != is_letter[:-1])
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return build_list_array(
            build_string_array(data, word_offsets, pa.binary()),
            np.searchsorted(word_offsets, offsets),
        )

    def _split_one(self, text: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(SPECIAL + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pretokens = self._pre_tokenizer.pre_tokenize_str(normalized)
                words += [letter_bytes(word) for word, _ in pretokens]
        return words
