"""Exact BPE merging: merge a word's lowest-rank pair first, taking the leftmost on ties."""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from marketlake.llm.ragged import get_bytes_and_offsets, build_list_array, scatter_parts

# Words of up to this many bytes use vectorized matrix merging; longer words use a heap.
MATRIX_WIDTH = 48


class BpeMerger:
    """Applies BPE merges: rank ``r`` maps ``pairs[r]`` (``left << 32 | right``) to ``merged[r]``.

    ``byte_ids`` holds the token ids of the 256 bytes, followed by their end-of-word token ids.
    """

    def __init__(self, byte_ids: np.ndarray, pairs: np.ndarray, merged: np.ndarray):
        self._byte_ids = byte_ids.astype(np.int64)
        self._pairs = pd.Index(pairs)
        self._merged = merged

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each of ``words``, which must be non-empty byte strings."""
        data, offsets = get_bytes_and_offsets(words)
        codes = data.astype(np.int64)
        codes[offsets[1:] - 1] += 256
        symbols = self._byte_ids[codes]
        lengths = np.diff(offsets)

        long_rows = np.flatnonzero(lengths > MATRIX_WIDTH)
        merged = [
            self._merge_long(symbols[offsets[i] : offsets[i + 1]].tolist())
            for i in long_rows
        ]
        results = [(long_rows, pa.array(merged, pa.list_(pa.int32())))]

        # A merge shortens a word by one symbol, moving it to the batch of the next smaller width.
        rows = np.zeros(0, np.int64)
        matrix = np.zeros(0, np.int64)
        for width in range(min(lengths.max(initial=0), MATRIX_WIDTH), 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            matrix = np.append(
                matrix, symbols[offsets[new_rows, None] + np.arange(width)]
            )
            matrix = matrix.reshape(-1, width)
            changed, merged_matrix = self._merge_once(matrix)
            final_ids = matrix[~changed].astype(np.int32).ravel()
            results.append(
                (
                    rows[~changed],
                    build_list_array(
                        final_ids, np.arange(0, len(final_ids) + 1, width)
                    ),
                )
            )
            rows, matrix = rows[changed], merged_matrix
        return scatter_parts(*results)

    def _merge_once(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of rows with a mergeable pair, and those rows' symbols after one merge."""
        num_rows, width = matrix.shape
        if width == 1:
            return np.zeros(num_rows, bool), matrix[:0]
        ranks = self._pairs.get_indexer((matrix[:, :-1] << 32 | matrix[:, 1:]).ravel())
        ranks = ranks.reshape(num_rows, width - 1)
        # View as unsigned so that -1 (unknown pair) sorts after every valid rank.
        positions = ranks.view(np.uintp).argmin(axis=1)
        best_ranks = ranks[np.arange(num_rows), positions]
        changed = best_ranks >= 0
        matrix = matrix[changed]
        positions = positions[changed]
        matrix[np.arange(len(positions)), positions] = self._merged[best_ranks[changed]]
        return changed, matrix[np.arange(width) != positions[:, None] + 1]

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, symbols: list) -> list[int]:
        """Merge one word in ``O(n log n)`` using a linked list and a heap of mergeable pairs."""
        end = len(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def rank_at(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_pos[left] == end:
                return None
            return self._ranks.get(symbols[left] << 32 | symbols[next_pos[left]])

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := rank_at(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (rank := rank_at(left)) is not None:
                    heapq.heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol is not None]
