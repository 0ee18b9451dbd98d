"""Pack tokenized documents into training sequences using vector best-fit decreasing.

A sequence has three capacity limits: tokens, documents and attention cost, which under a
block-diagonal mask is the sum of its pieces' squared lengths. Pieces are assigned longest first.
Among the sequences within all three limits, a piece goes to the one with the smallest weighted
residual norm, or the largest weighted dot product with the piece (Panigrahy et al., "Heuristics
for Vector Bin Packing", 2011).

The algorithm is sequential, so pieces are sorted by length and distributed round-robin to groups
of bounded size (lanes). Each lane has the corpus's length distribution and is packed by one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
)

from marketlake.llm.bpe import ID_BYTES, token_count
from marketlake.llm.storage import distribute_package
from marketlake.operators.lookup import join_group_aggregates
from marketlake.operators.ordered import running
from marketlake.session import materialize


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. ``attention`` defaults to the cost of one full-length piece."""

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None

    def __post_init__(self):
        if min(self.vector) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def vector(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.vector[2]))


def _residual_norm(room: np.ndarray, demand: np.ndarray) -> np.ndarray:
    return (room - demand) ** 2


def _dot_product(room: np.ndarray, demand: np.ndarray) -> np.ndarray:
    return -room * demand


_COST_FUNCTIONS = {"residual_norm": _residual_norm, "dot_product": _dot_product}
# Tokens drive training cost, so they get the dominant weight.
DEFAULT_WEIGHTS = (1.0, 1e-4, 1e-4)


def best_fit(
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    rule: str = "residual_norm",
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in input order and return each item's zero-based sequence id and offset."""
    limits = np.array(capacity.vector, float)
    scale = np.array(weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]], float)
        candidates = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand).all(axis=0)
        )
        if len(candidates):
            sequence_id = candidates[
                (
                    scale @ _COST_FUNCTIONS[rule](remaining[:, candidates], demand)
                ).argmin()
            ]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = (
            sequence_id,
            capacity.tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand[:, 0]
    return sequence_ids, offsets


def cut_pieces(
    encoded: DataFrame, capacity: SequenceCapacity = SequenceCapacity(), eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each row's binary ``ids`` and split documents too long for a sequence.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, ``length``
    and ``ids``. NULL ``ids`` are treated as empty, so every row yields at least one piece,
    including duplicate rows and rows with a NULL id.
    """
    max_length = capacity.longest_piece
    ids_with_eos = concat(
        coalesce("ids", lit(b"")), lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    starts = sequence(lit(0).cast("long"), token_count("ids") - 1, lit(max_length))
    piece_tokens = substring(
        "ids", (col("start") * ID_BYTES + 1).cast("int"), max_length * ID_BYTES
    )
    return (
        encoded.select("doc_id", ids_with_eos.alias("ids"))
        .select("*", posexplode_outer(starts).alias("piece", "start"))
        .withColumn("ids", piece_tokens)
        .select("doc_id", "piece", "start", token_count("ids").alias("length"), "ids")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: str = "residual_norm",
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
    lane_size: int = 8192,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Every row is assigned exactly once. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and other columns are preserved. Only lengths pass through Python. Ties are broken
    by id and piece, so the result is independent of partitioning. Raises ``ValueError`` if a
    length is NULL or does not fit in a sequence.
    """
    if rule not in _COST_FUNCTIONS:
        raise ValueError(f"rule must be one of {', '.join(_COST_FUNCTIONS)}")
    row_id = monotonically_increasing_id().alias("ticket")
    keyed_rows = materialize(pieces.select(struct("*").alias("row"), row_id))
    items = materialize(
        keyed_rows.select("row.length", "row.doc_id", "row.piece", "ticket")
    )
    is_valid_length = col("length").between(0, capacity.longest_piece)
    num_pieces, num_valid = items.agg(count("*"), count_if(is_valid_length)).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces fit no sequence; cut them with cut_pieces"
        )

    order_by = [desc("length"), "doc_id", "piece", "ticket"]
    lane = (col("turn") % max(math.ceil(num_pieces / lane_size), 1)).alias("lane")
    ranked = running(items, [], order_by, F.sum, {"turn": lit(1)})

    def pack_lane(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("turn")
        sequence_ids, offsets = best_fit(
            rows["length"].to_numpy(), capacity, rule, weights
        )
        sequence_ids += rows["lane"].to_numpy() * lane_size
        return pa.table(
            {"ticket": rows["ticket"], "sequence_id": sequence_ids, "offset": offsets}
        )

    distribute_package(pieces.sparkSession)
    lanes = ranked.select(lane, "turn", "length", "ticket").groupBy("lane")
    assignments = lanes.applyInArrow(
        pack_lane, "ticket long, sequence_id long, offset long"
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset"))
    return (
        join_group_aggregates(keyed_rows, assignments, ["ticket"])
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
