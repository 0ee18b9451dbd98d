import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketlake.llm import queries
from marketlake.llm.gray_index import find_hamming_edges
from marketlake.llm.simhash import drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    sort_rows,
    connected_components,
    documents,
    generate_text,
    read_stored_texts,
    write_corpus,
)


def reference_simhash(text):
    words = ascii_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    min_doc_ids = {}
    for doc_id, component in sorted(
        (r[0], c) for r, c in zip(rows, components) if r[0] is not None
    ):
        min_doc_ids.setdefault(component, doc_id)
    return [
        (row[0], f"{fp:016x}", min_doc_ids.get(c))
        for row, fp, c in zip(rows, fingerprints, components)
    ]


NEAR_DUPLICATES = [
    (100 + n, f"{generate_text('shared', 900)} {generate_text(n, n)}")
    for n in range(12)
]


def test_edge_cases_and_near_duplicates_match_reference(spark, tmp_path):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    actual = queries.simhash_groups(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(actual) == sort_rows(reference_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 1


def test_sample_groups_match_reference(spark, sample):
    actual = queries.simhash_groups(spark, sample).collect()
    assert sort_rows(actual) == sort_rows(reference_groups(read_stored_texts(sample)))


@pytest.mark.parametrize(
    "distance, leaf_size, fanout", [(2, 2, 3), (3, 16, 8), (0, 4, 2)]
)
def test_index_components_match_brute_force(
    spark, many_partitions, distance, leaf_size, fanout
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    for _ in range(600):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = sorted(set(fingerprints))
    signed_df = spark.createDataFrame(
        [(fp - (fp >> 63 << 64),) for fp in fingerprints], "fingerprint long"
    )

    edge_rows = find_hamming_edges(signed_df, distance, leaf_size, fanout).collect()
    edges = {frozenset((a % 2**64, b % 2**64)) for a, b in edge_rows}
    actual = connected_components(
        len(fingerprints), lambda a, b: {fingerprints[a], fingerprints[b]} in edges
    )
    expected = connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )
    assert actual == expected


def test_retains_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *NEAR_DUPLICATES,
        *((1000 + n, generate_text("hot", 60)) for n in range(300)),
    ]
    docs_df = documents(spark, rows)
    deduped = drop_near_duplicates(docs_df)
    assert deduped.columns == docs_df.columns
    deduped = deduped.collect()
    assert set(deduped) <= set(docs_df.collect())
    assert sort_rows([row.doc_id] for row in deduped) == sort_rows(
        {(component_id,) for _, _, component_id in reference_groups(rows)}
    )
