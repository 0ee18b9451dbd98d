"""Character shingling of lines: MinHash bands, parity sketches and exact Jaccard similarity.

Each shingle is hashed once. Each row of each band applies its own permutation to a line's hashes
and takes the minimum as its min-hash. Lines with Jaccard similarity ``s`` therefore match on a row
with probability ``s``, and on a band with probability about ``s ** rows``, regardless of length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    call_function,
    coalesce,
    concat,
    crc32,
    encode,
    expr,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

SKETCH_WORDS = 16
# Shingles per aggregate update. Much larger blocks make the generated method too long to compile.
_BLOCK_SHINGLES = 32


def ring_anchors(n_segments: int) -> list[int]:
    """Return the start of each of ``n_segments`` equal segments of the 32-bit hash ring."""
    return [2**32 * i // n_segments for i in range(n_segments)]


def permutations(count: int) -> list[tuple[int, int]]:
    """Return (shift, mask) pairs, each defining a 64-bit permutation ``h ^ h << shift ^ mask``."""
    masks = (hashlib.sha256(n.to_bytes(4)).digest()[:8] for n in range(count))
    return [
        (n * 13 % 60 + 1, int.from_bytes(mask, signed=True))
        for n, mask in enumerate(masks)
    ]


def _encode_utf32(line_col: str) -> Column:
    """Encode ``line_col`` as fixed-width UTF-32, so characters can be indexed without a scan."""
    return coalesce(encode(line_col, "UTF-32"), lit(b""))


@dataclass(frozen=True)
class Shingles:
    """Shingles of ``chars`` characters, using only built-ins. A shorter line is one shingle."""

    chars: int = 8

    def _digests(self, line_col: str, hash_fn: Callable[[Column], Column]) -> Column:
        width = 4 * self.chars

        def hash_shingles(encoded: Column) -> Column:
            last_start = greatest(length(encoded) - width + 1, lit(1))
            starts = sequence(lit(1), last_start, lit(4))
            return transform(
                starts, lambda start: hash_fn(substring(encoded, start, width))
            )

        # Binding the line to a lambda argument encodes it only once. Non-nullable digests can be
        # sorted as primitives.
        return array_distinct(
            transform(array(_encode_utf32(line_col)), hash_shingles)[0]
        )

    def _with_ring(self, lines: DataFrame, n_segments: int) -> DataFrame:
        """Add ``ring`` (sorted hashes), its ``size`` and ``starts`` (each segment's offset)."""
        anchors = [lit(anchor).cast("long") for anchor in ring_anchors(n_segments)]
        positions = array(*[array_position("marked", anchor) for anchor in anchors])
        starts = transform("places", lambda position, i: (position - i - 1).cast("int"))
        return (
            lines.withColumn("ring", sort_array(self._digests("line", crc32)))
            .withColumn("marked", sort_array(concat("ring", array(*anchors))))
            .withColumns({"places": positions, "size": size("ring")})
            # Reference "places" twice so it keeps its own codegen instead of being interpreted.
            .withColumn("starts", when(size("places") > 0, starts))
        )

    def signatures(self, lines: DataFrame, bands: int, rows: int) -> DataFrame:
        """Replace ``line`` with ``buckets``: for each band, a hash of its ``rows`` min-hashes.

        The other columns must uniquely identify each distinct line. Input already partitioned by
        one of them is not shuffled again.
        """
        keys = [name for name in lines.columns if name != "line"]
        width = 4 * self.chars
        encoded = lines.select(*keys, _encode_utf32("line").alias("units"))
        encoded = encoded.selectExpr(
            "*", f"greatest(length(units) - {width - 1}, 1) AS last"
        )
        # Spark compiles blocks of columns and their aggregates, but would interpret a lambda.
        starts = f"explode(sequence(1, last, {4 * _BLOCK_SHINGLES})) AS start"
        # Pad a line's last block with its last shingle, which does not affect any minimum.
        hashes = {
            f"h{n}": expr(
                f"xxhash64(crc32(substr(units, least(start + {4 * n}, last), {width})))"
            )
            for n in range(_BLOCK_SHINGLES)
        }
        blocks = encoded.selectExpr("*", starts).withColumns(hashes)

        def min_hash(shift: int, mask: int) -> Column:
            permuted = ", ".join(
                f"{h} ^ shiftleft({h}, {shift}) ^ {mask}L" for h in hashes
            )
            return expr(f"min(least({permuted}))")

        min_hashes = [
            min_hash(*permutation) for permutation in permutations(bands * rows)
        ]
        buckets = [
            xxhash64(lit(n), *min_hashes[n * rows : (n + 1) * rows])
            for n in range(bands)
        ]
        return blocks.groupBy(*keys).agg(array(*buckets).alias("buckets"))

    def with_buckets(self, lines: DataFrame, bands: int, rows: int) -> DataFrame:
        """Add the ``buckets`` column from ``signatures`` to lines that have no unique key."""
        keyed = lines.withColumn("_line", xxhash64("line"))
        distinct_lines = keyed.select("_line", "line").dropDuplicates(["_line"])
        return keyed.join(self.signatures(distinct_lines, bands, rows), "_line").drop(
            "_line"
        )

    def with_sketches(self, lines: DataFrame) -> DataFrame:
        """Add the shingle set's ``size`` and a parity ``sketch`` in which each shingle flips a bit.

        The Hamming distance between two sketches is at most the number of differing shingles.
        """

        def flip_bit(acc: Column, index: Column) -> Column:
            bit = get("ring", index).bitwiseAND(63).cast("int")
            return acc.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), bit))

        def build_sketch_word(segment: Column) -> Column:
            start = get("starts", segment)
            stop = coalesce(get("starts", segment + 1), "size")
            parity = aggregate(sequence(start, stop - 1), lit(0).cast("long"), flip_bit)
            return when(start < stop, parity).otherwise(0)

        sketch = transform(lit(list(range(SKETCH_WORDS))), build_sketch_word).alias(
            "sketch"
        )
        return self._with_ring(lines, SKETCH_WORDS).select(
            *lines.columns, "size", sketch
        )

    def with_similarity(self, pairs: DataFrame) -> DataFrame:
        """Add the Jaccard ``similarity`` of the full shingle sets of ``a_line`` and ``b_line``."""
        shingle_sets = {
            side: self._digests(f"{side}_line", xxhash64) for side in ("a", "b")
        }
        return (
            pairs.withColumns(
                {f"{side}_set": digests for side, digests in shingle_sets.items()}
            )
            .withColumn("shared", size(array_intersect("a_set", "b_set")))
            .withColumn(
                "similarity", expr("shared / (size(a_set) + size(b_set) - shared)")
            )
            .select(*pairs.columns, "similarity")
        )
