import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marketlake.llm import queries
from marketlake.llm.bpe import resolve_tokenizer_path
from marketlake.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    cut_pieces,
    pack_pieces,
)
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, read_stored_texts, write_corpus


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        lengths = [piece.length for piece in pieces]
        assert [piece.offset for piece in pieces] == [0, *accumulate(lengths)][:-1]
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(used <= limit for used, limit in zip(usage, capacity.vector))
    return sequences


@pytest.mark.parametrize("odd", [False, True])
def test_packs_all_tokens_with_near_optimal_sequence_count(
    spark, request, tmp_path, odd
):
    data_dir = (
        write_corpus(tmp_path, EDGE_CASE_ROWS)
        if odd
        else request.getfixturevalue("sample")
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in read_stored_texts(data_dir):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(pack_token_ids(piece_tokens)),
                )
            )
    actual = queries.packed_pieces(spark, data_dir).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    min_sequences = math.ceil(sum(row.length for row in actual) / 2048)
    assert len(validate_sequences(actual, SequenceCapacity())) <= math.ceil(
        min_sequences * 1.005
    )


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_respects_all_capacity_limits_across_lanes(spark, many_partitions, rule):
    capacity = SequenceCapacity(tokens=64, documents=4, attention=1700)
    rng = random.Random(3)
    tokens_by_doc = {
        n: rng.sample(range(2**32), rng.choice([0, 2, 40, 41, 90])) for n in range(200)
    }
    encoded_df = spark.createDataFrame(
        [(n, pack_token_ids(tokens_by_doc[n])) for n in tokens_by_doc],
        ["doc_id", "ids"],
    )
    pieces_df = cut_pieces(encoded_df, capacity).withColumns(
        {"row": lit(1), "offset": lit("old")}
    )
    packed_df = pack_pieces(pieces_df, capacity, rule, lane_size=50)
    actual = packed_df.collect()
    sequences = validate_sequences(actual, capacity)

    reconstructed = defaultdict(bytes)
    for row in sorted(actual):
        reconstructed[row.doc_id] += row.ids
    assert reconstructed == {
        n: pack_token_ids([*ids, 0]) for n, ids in tokens_by_doc.items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }
    repacked_df = pack_pieces(pieces_df.repartition(3), capacity, rule, lane_size=50)
    assert sort_rows(repacked_df.collect()) == sort_rows(actual)


@pytest.mark.parametrize(
    "lengths, capacity, options, expected",
    [
        ([6, 7, 3, 4], SequenceCapacity(10), {}, [0, 1, 1, 0]),
        ([6, 7, 3], SequenceCapacity(10), {"rule": "dot_product"}, [0, 1, 0]),
        ([1, 1, 1], SequenceCapacity(10, documents=2), {}, [0, 0, 1]),
        ([5, 4, 3], SequenceCapacity(10, attention=34), {}, [0, 1, 0]),
        (
            [8, 3, 3, 1],
            SequenceCapacity(10, documents=3),
            {"weights": (1, 0, 0)},
            [0, 1, 1, 0],
        ),
        (
            [8, 3, 3, 1],
            SequenceCapacity(10, documents=3),
            {"weights": (0, 1, 0)},
            [0, 1, 1, 1],
        ),
    ],
)
def test_best_fit_assigns_expected_sequences(lengths, capacity, options, expected):
    assert best_fit(np.array(lengths), capacity, **options)[0].tolist() == expected


@pytest.mark.parametrize("length", [None, 2049])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="fit no sequence"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            )
        )
