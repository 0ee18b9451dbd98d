"""A minimal acyclic finite-state transducer (FST) from byte strings to sequences of ids.

Outputs are emitted as soon as the input determines them, and equivalent states are then merged,
so words share both suffixes and prefixes (Mihov and Maurel, "Direct Construction of Minimal
Acyclic Subsequential Transducers", 2000). The automaton is stored as four flat arrays, which are
searched in place when they are views of a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketlake.llm.ragged import (
    get_bytes_and_offsets,
    gather_and_concat,
    build_list_array,
    lengths_to_offsets,
)

# End-of-word sentinel that never occurs in UTF-8. Its arc carries the final output.
END = 0xFF


class Transducer(NamedTuple):
    """An FST with arcs sorted by ``state * 256 + byte``. State 0 is final; the last is initial."""

    arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the minimal transducer that maps each word to its ids and rejects other input."""
        states: dict[tuple, int] = {(): 0}

        def build_state(entries: list, depth: int, n_emitted: int) -> int:
            outgoing_arcs = []
            for byte, group in groupby(entries, lambda entry: entry[0][depth]):
                group = list(group)
                output_prefix = commonprefix([ids for _, ids in group])
                target = (
                    0
                    if byte == END
                    else build_state(group, depth + 1, len(output_prefix))
                )
                outgoing_arcs.append((byte, target, output_prefix[n_emitted:]))
            return states.setdefault(tuple(outgoing_arcs), len(states))

        build_state(
            sorted((word + bytes([END]), tuple(ids)) for word, ids in lexicon.items()),
            0,
            0,
        )
        arcs = [(state_id, *arc) for state, state_id in states.items() for arc in state]
        return cls(
            np.array(
                [state_id * 256 + byte for state_id, byte, _, _ in arcs], np.int64
            ),
            np.array([target for _, _, target, _ in arcs], np.int64),
            lengths_to_offsets([len(output) for *_, output in arcs]).astype(np.int32),
            np.array([token for *_, output in arcs for token in output], np.int32),
        )

    @property
    def start(self) -> int:
        return int(self.arcs[-1]) // 256 if len(self.arcs) else 0

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the accepted ``words`` and the output ids of each accepted word.

        Traversal is vectorised: all words advance by one byte per step.
        """
        data, offsets = get_bytes_and_offsets(words)
        data = np.insert(data, offsets[1:], END)
        lengths = np.diff(offsets) + 1
        offsets = lengths_to_offsets(lengths)

        path = np.full(len(data), -1)
        positions = offsets[:-1]
        state = np.full(len(positions), self.start)
        while len(positions) and len(self.arcs):
            arc_keys = state * 256 + data[positions]
            arc_idx = np.searchsorted(self.arcs[:-1], arc_keys)
            matched = self.arcs[arc_idx] == arc_keys
            positions = positions[matched]
            arc_idx = arc_idx[matched]
            path[positions] = arc_idx
            state = self.targets[arc_idx]
            positions = positions[state > 0] + 1
            state = state[state > 0]

        accepted = path[offsets[1:] - 1] >= 0
        outputs = build_list_array(self.outputs, self.output_offsets)
        matched = path[np.repeat(accepted, lengths)]
        return accepted, gather_and_concat(
            outputs, matched, lengths_to_offsets(lengths[accepted])
        )
