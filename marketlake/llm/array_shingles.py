"""Vectorized NumPy implementation of the ``shingles`` metrics, applied to chunks of lines.

Spark interprets a lambda once per shingle, which is several times slower than array operations.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from marketlake.llm.batches import CHUNK_ROWS, chunked_udf, readable, runs
from marketlake.llm.ragged import (
    get_bytes_and_offsets,
    build_list_array,
    lengths_to_offsets,
)
from marketlake.llm.shingles import SKETCH_WORDS, Shingles, permutations

# Process lines in slices of about this many bytes so that the arrays fit in the CPU cache.
_PART_BYTES = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bits left for the hash in a 64-bit key after the pair index and the side bit.
_PAIR_HASH_BITS = 63 - (CHUNK_ROWS - 1).bit_length()


@lru_cache(maxsize=2**15)
def _crc_terms(code: int, chars: int) -> list[int]:
    """Return a code point's CRC-32 contribution at each position of a UTF-32 encoded shingle."""
    shingles = [
        (code << 32 * trailing).to_bytes(4 * chars)
        for trailing in reversed(range(chars))
    ]
    return [zlib.crc32(shingle) ^ zlib.crc32(bytes(4 * chars)) for shingle in shingles]


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers, matching Spark's ``xxhash64``."""
    p1 = 0x9E3779B185EBCA87
    p2 = 0xC2B2AE3D27D4EB4F
    p3 = 0x165667B19E3779F9
    p4 = 0x85EBCA77C2B2AE63
    p5 = 0x27D4EB2F165667C5
    seed = 42
    size = 8
    hashes = values.view(np.uint64) * p2
    hashes = (hashes << 31 | hashes >> 33) * p1 ^ (seed + p5 + size)
    hashes = (hashes << 27 | hashes >> 37) * p1 + p4
    hashes = (hashes ^ hashes >> 33) * p2
    hashes = (hashes ^ hashes >> 29) * p3
    return (hashes ^ hashes >> 32).view(np.int64)


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _column(func, result_type: str, *line_cols: str) -> Column:
    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = runs(
            sum(pc.binary_length(array).to_numpy() for array in arrays), _PART_BYTES
        )
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    return chunked_udf(apply_in_slices, result_type, *map(readable, line_cols))


class ArrayShingles(Shingles):
    """Vectorized ``Shingles`` with the same LSH bucket membership, sketches and similarities."""

    def _windows(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all code points, a mask of shingle starts, and each shingle's line index."""
        # Lines never contain newlines, so newline padding turns a short line into a single shingle
        # that cannot occur in a longer line.
        lines = pc.utf8_rpad(lines, self.chars, "\n")
        codes = np.frombuffer(
            str(get_bytes_and_offsets(lines)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(lines).to_numpy()
        is_start = np.ones(len(codes), bool)
        is_start[lengths_to_offsets(lengths)[1:, None] - np.arange(1, self.chars)] = (
            False
        )
        line_ids = np.repeat(
            np.arange(len(lines), dtype=np.uint64), lengths - self.chars + 1
        )
        return codes.astype(np.int64), is_start[: len(codes) - self.chars + 1], line_ids

    def _rings(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``line << 32 | CRC-32`` shingle keys and per-line offsets."""
        codes, is_start, line_ids = self._windows(lines)
        # CRC is linear: start from the CRC of all zeros and XOR in one term per character position.
        zeros = bytes(4 * self.chars)
        terms = np.zeros((self.chars, codes.max() + 1), np.uint32)
        unique_codes = np.flatnonzero(np.bincount(codes)).tolist()
        terms[:, unique_codes] = np.transpose(
            [_crc_terms(code, self.chars) for code in unique_codes]
        )
        digests = np.full(len(is_start), zlib.crc32(zeros), np.uint32)
        for position, table in enumerate(terms):
            digests ^= table.take(codes[position : position + len(is_start)])
        keys = _distinct(line_ids << 32 | digests[is_start]).view(np.int64)
        return keys, np.searchsorted(keys, np.arange(len(lines) + 1) << 32)

    def _min_hashes(self, lines: pa.Array, num_perm: int) -> np.ndarray:
        """Compute each line's MinHash signature using ``num_perm`` permutations."""
        keys, offsets = self._rings(lines)
        hashes = _xxhash64(keys & 2**32 - 1)
        permuted = (
            hashes ^ hashes << shift ^ mask for shift, mask in permutations(num_perm)
        )
        min_hashes = [np.minimum.reduceat(values, offsets[:-1]) for values in permuted]
        return np.column_stack(min_hashes).view(np.uint64)

    def signatures(self, lines: DataFrame, bands: int, rows: int) -> DataFrame:
        return self.with_buckets(lines, bands, rows).drop("line")

    def with_buckets(self, lines: DataFrame, bands: int, rows: int) -> DataFrame:
        def compute_buckets(chunk: pa.Array) -> pa.Array:
            min_hashes = self._min_hashes(chunk, bands * rows).reshape(
                len(chunk), bands, rows
            )
            hashes = np.arange(1, bands + 1, dtype=np.uint64) * _HASH_MULTIPLIER
            for row in range(rows):
                hashes = (
                    hashes ^ hashes >> 32 ^ min_hashes[:, :, row]
                ) * _HASH_MULTIPLIER
            return build_list_array(
                hashes.view(np.int64).ravel(), np.arange(len(chunk) + 1) * bands
            )

        return lines.withColumn(
            "buckets", _column(compute_buckets, "array<long>", "line")
        )

    def with_sketches(self, lines: DataFrame) -> DataFrame:
        def compute_sketches(chunk: pa.Array) -> pa.Array:
            keys, offsets = self._rings(chunk)
            words = np.zeros(len(chunk) * SKETCH_WORDS, np.int64)
            np.bitwise_xor.at(words, keys * SKETCH_WORDS >> 32, 1 << (keys & 63))
            sketch = build_list_array(words, np.arange(len(chunk) + 1) * SKETCH_WORDS)
            return pa.StructArray.from_arrays(
                [np.diff(offsets), sketch], ["size", "sketch"]
            )

        sketch_struct = _column(
            compute_sketches, "struct<size: long, sketch: array<long>>", "line"
        )
        return lines.select("*", sketch_struct.alias("both")).select(
            *lines.columns, "both.*"
        )

    def with_similarity(self, pairs: DataFrame) -> DataFrame:
        def build_keys(lines: pa.Array, side: int) -> np.ndarray:
            codes, is_start, line_ids = self._windows(lines)
            hashes = np.zeros(len(is_start), np.uint64)
            for position in range(self.chars):
                hashes += codes[position : position + len(is_start)].view(np.uint64)
                hashes *= _HASH_MULTIPLIER
            return (
                line_ids << _PAIR_HASH_BITS | hashes[is_start] >> 64 - _PAIR_HASH_BITS
            ) << 1 | side

        def compute_jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
            shingles = _distinct(np.append(build_keys(a, 0), build_keys(b, 1))) >> 1
            bounds = np.arange(len(a) + 1, dtype=np.uint64) << _PAIR_HASH_BITS
            common = shingles[1:][shingles[1:] == shingles[:-1]]
            total, shared = (
                np.diff(np.searchsorted(keys, bounds)) for keys in (shingles, common)
            )
            return pa.array(shared / (total - shared))

        return pairs.withColumn(
            "similarity", _column(compute_jaccard, "double", "a_line", "b_line")
        )
