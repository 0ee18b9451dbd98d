"""Near-duplicate detection with SimHash: group documents by fingerprint Hamming distance."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from marketlake.llm.batches import chunked_udf, readable
from marketlake.llm.gray_index import find_hamming_edges
from marketlake.llm.ragged import get_bytes_and_offsets, lengths_to_offsets, spans
from marketlake.llm.rows import document_key, to_keyed_rows, document_sort_key
from marketlake.llm.words import split_at_whitespace
from marketlake.operators.components import connected_components
from marketlake.operators.lookup import join_group_aggregates
from marketlake.session import materialize

SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, n_words = split_at_whitespace(pc.ascii_lower(texts).cast(pa.string()))
    data, offsets = get_bytes_and_offsets(pc.binary_join_element_wise(words, "", " "))
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = spans(lengths_to_offsets(n_words)[:-1], n_shingles)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(width, n_shingles)] - 1
    buffer = data.tobytes()
    digests = (
        xxh64_intdigest(buffer[start:end], SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hashes = np.fromiter(digests, "<u8", len(first_words))

    # Count set bits one byte position at a time, using a per-text histogram of byte values.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the strict bitwise majority of the word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than ``shingle_words`` is one shingle. NULL or text without words hashes to 0.
    """
    return chunked_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        readable(text),
    )


def _with_canonical_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, plus its canonical document's id and key."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize(
        docs.select("doc_id", document_key().alias("doc_key"), fingerprint)
    )
    edges = find_hamming_edges(hashed.select("fingerprint").distinct(), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = join_group_aggregates(hashed, components, ["fingerprint"], "left")
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))

    groups = clustered.groupBy("root").agg(
        F.min(document_sort_key()).alias("first"), count("*").alias("n")
    )
    canonical_docs = groups.filter("n > 1").selectExpr(
        "root", "first.doc_id AS leader_id", "first.doc_key AS leader_key"
    )
    return join_group_aggregates(clustered, canonical_docs, ["root"], "left")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is
    the smallest id in the connected component, or NULL if it has no ids. Rows with a NULL id are
    grouped as usual. Fingerprints are deduplicated before indexing, so copies add no comparisons.
    """
    component_id = coalesce("leader_id", "doc_id").alias("component_id")
    clustered = _with_canonical_documents(docs, shingle_words, max_distance)
    return clustered.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id (NULLs last) from each near-duplicate group.

    Rows with the same id and text are also deduplicated. Texts without words form one group.
    """
    clustered = _with_canonical_documents(docs, shingle_words, max_distance).filter(
        "leader_key IS NOT NULL"
    )
    is_canonical = (col("doc_key") == col("leader_key")).alias("leads")
    key_counts = clustered.groupBy("doc_key", is_canonical).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))

    keyed_rows = to_keyed_rows(docs)
    unique_rows = join_group_aggregates(
        keyed_rows, duplicate_keys.select("doc_key"), ["doc_key"], "left_anti"
    )
    canonical_copies = join_group_aggregates(
        keyed_rows,
        duplicate_keys.filter("leads").select("doc_key"),
        ["doc_key"],
        "left_semi",
    )
    return unique_rows.union(canonical_copies.dropDuplicates(["doc_key"])).select(
        "row.*"
    )
