"""Remove exact and near-duplicate lines across a corpus.

Lines are split on ``\\n``, identified by 64-bit hashes and compared as sets of character shingles.
By default, only built-in Spark functions are used.

1. **Signatures.** Compute a MinHash signature for each line and split it into LSH bands.
2. **Pivot pairs.** Lines that share a band form a bucket, and each is verified against a single
   pivot member. This connects a group of near-duplicates of any size at linear cost.
3. **Remaining pairs.** Lines still outside their bucket's largest component are compared with 64
   bucket members, then 64 times as many, until all are covered. A line with many near-duplicates
   therefore joins their component early and generates few pairs. Bucket size is not capped, and no
   edge within a bucket is lost. A pair is verified unless parity sketches rule it out.
4. **Union-find.** Merge verified edges into connected components and keep the first line of each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from marketlake.llm.rows import (
    document_key,
    to_keyed_rows,
    document_sort_key,
    unpack_with_text,
)
from marketlake.llm.shingles import SKETCH_WORDS, Shingles
from marketlake.llm.storage import temporary_table
from marketlake.operators.components import connected_components
from marketlake.operators.lookup import join_group_aggregates, skew_join
from marketlake.session import materialize, materialize_with_metrics

_TILE_LINES = 256
_GROWTH_FACTOR = 64


@dataclass(frozen=True)
class LineMatchConfig:
    """Near-duplicate settings. Default recall is 99% at similarity 0.8 and 99.9% at 0.85."""

    threshold: float = 0.8
    shingles: Shingles = Shingles(chars=8)
    bands: int = 12
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingles.chars, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "needs a threshold above 0 and up to 1, and positive sizes"
            )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line, with its document, line number and hash."""
    texts = docs.select("doc_id", document_key().alias("doc_key"), "text")
    exploded = posexplode_outer(split("text", "\n")).alias("line_no", "line")
    return texts.select("doc_id", "doc_key", exploded).withColumn(
        "line_id", xxhash64("line")
    )


def _has_words(text_col: str) -> Column:
    return col(text_col).rlike(r"[^ \t-\r]")


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Materialize ``line_id`` and ``bucket`` for buckets with more than one distinct line."""
    entries = signatures.select("line_id", explode("buckets").alias("bucket"))
    # Most buckets hold a single line, so shuffle only the bucket keys to find the shared ones.
    shared_buckets = (
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return materialize(
        join_group_aggregates(entries, shared_buckets, ["bucket"], "left_semi")
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each ``line_id`` with the ``pivot`` member of its bucket."""
    # XOR with the bucket key so that each band picks a different pivot.
    pivots = members.groupBy("bucket").agg(
        expr("min(line_id ^ bucket) ^ bucket AS pivot")
    )
    return skew_join(members, pivots, ["bucket"], "inner").drop("bucket")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the line id ``pairs`` whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.toDF("a", "b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    pairs = pairs.filter("a < b").distinct()
    for side in ("a", "b"):
        pairs = skew_join(pairs, texts.toDF(side, f"{side}_line"), [side], "inner")
    # Materialize before filtering, or the optimizer would recompute the shingle sets for each use.
    scored_pairs = materialize(
        config.shingles.with_similarity(pairs).select("a", "b", "similarity")
    )
    return scored_pairs.filter(col("similarity") >= config.threshold).select("a", "b")


def _with_root(lines: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_group_aggregates(
        lines, components.toDF("line_id", "root"), ["line_id"], "left"
    )
    return joined.withColumn("root", coalesce("root", "line_id"))


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple components, and the maximum bucket size.

    Each row has its component ``root``, its bucket's line count (``crowd``) and the root of the
    bucket's largest component (``main``).
    """
    with_roots = _with_root(members.select("bucket", "line_id"), components)
    component_sizes = with_roots.groupBy("bucket", "root").count()
    main_root = F.max(struct("count", "root"))["root"].alias("main")
    size_aggs = F.sum("count").alias("crowd"), count("*").alias("parts")
    bucket_stats = component_sizes.groupBy("bucket").agg(main_root, *size_aggs)
    unresolved = join_group_aggregates(
        with_roots, bucket_stats.filter("parts > 1").drop("parts"), ["bucket"]
    )
    unresolved, (max_bucket_size,) = materialize_with_metrics(
        unresolved, zeroifnull(F.max("crowd"))
    )
    return unresolved, max_bucket_size


def _generate_candidate_pairs(
    members: DataFrame, sample_size: int, threshold: float
) -> DataFrame:
    """Pair each line outside the largest component with about ``sample_size`` lines of its bucket.

    The sample is split into tiles to spread a skewed bucket across tasks. The join only emits
    pairs that their sketches cannot rule out.
    """
    with_slots = members.selectExpr(
        "*", "pmod(xxhash64(line_id, bucket), crowd) AS seat"
    )
    sampled = with_slots.filter(col("seat") < sample_size).selectExpr(
        "*", f"seat div {_TILE_LINES} AS tile"
    )
    tiles_expr = f"sequence(0, (least(crowd, {sample_size}) - 1) div {_TILE_LINES})"
    probes = members.filter("root != main").selectExpr(
        "*", f"explode({tiles_expr}) AS tile"
    )

    is_cross_component = expr(
        "a.root != b.root AND (a.root = a.main OR a.line_id < b.line_id)"
    )
    hamming_expr = " + ".join(
        f"bit_count(a.sketch[{n}] ^ b.sketch[{n}])" for n in range(SKETCH_WORDS)
    )
    min_distance = expr(f"greatest(abs(a.size - b.size), {hamming_expr})")
    allowed_distance = expr("a.size + b.size") * (1 - threshold) / (1 + threshold)
    joined = sampled.alias("a").join(probes.alias("b"), ["bucket", "tile"])
    return joined.filter(
        is_cross_component & (min_distance < allowed_distance + 1)
    ).select("a.line_id", "b.line_id")


def _cluster_lines(
    members: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return ``node`` and component ``root`` for each line that has a near-duplicate."""
    components = connected_components(
        _verify_pairs(_pair_with_pivots(members), texts, config)
    )

    members, max_bucket_size = _find_unresolved_buckets(members, components)
    unresolved_texts = texts.join(members.select("line_id"), "line_id", "left_semi")
    sketches = materialize(config.shingles.with_sketches(unresolved_texts).drop("line"))
    sample_size = 1
    while sample_size < max_bucket_size:
        sample_size *= _GROWTH_FACTOR
        pairs = _generate_candidate_pairs(
            members.join(sketches, "line_id"), sample_size, config.threshold
        )
        components = connected_components(
            components.union(_verify_pairs(pairs, texts, config))
        )
        if sample_size < max_bucket_size:
            members, max_bucket_size = _find_unresolved_buckets(
                members.filter(col("crowd") > sample_size), components
            )
    return components


def _candidates(
    lines: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return shared-bucket members, and all ``lines`` that are members or have an exact duplicate.

    The ``line`` text is set to NULL for non-members.
    """
    has_duplicates = (count("*") > 1).alias("copied")
    distinct_lines = lines.groupBy("line_id").agg(
        first("line").alias("line"), has_duplicates
    )
    non_blank_lines = distinct_lines.filter(_has_words("line"))
    with_signatures = config.shingles.signatures(
        non_blank_lines, config.bands, config.rows
    )
    with temporary_table(with_signatures) as signatures:
        members = _assign_buckets(signatures)
        exact_duplicates = signatures.filter("copied").selectExpr(
            "line_id", "false AS member"
        )
        candidate_ids = members.selectExpr("line_id", "true AS member").union(
            exact_duplicates
        )
        candidate_ids = candidate_ids.groupBy("line_id").agg(
            F.max("member").alias("member")
        )
        candidate_lines = join_group_aggregates(lines, candidate_ids, ["line_id"])
    return members, candidate_lines.withColumn(
        "line", expr("if(member, line, NULL)")
    ).drop("member")


def _find_duplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the line numbers to remove (``surplus``) for each affected ``doc_key``."""
    members, candidate_lines = _candidates(_explode_lines(docs), config)
    with temporary_table(candidate_lines) as candidates:
        texts = materialize(candidates.select("line_id", "line").dropna().distinct())
        components = _cluster_lines(members, texts, config)
        occurrences = materialize(_with_root(candidates.drop("line"), components))

    first_lines = occurrences.groupBy("root").agg(
        F.min(document_sort_key("line_no")).alias("first")
    )
    first_lines = first_lines.selectExpr(
        "root", "first.doc_key AS first_key", "first.line_no AS first_no"
    )
    duplicates = join_group_aggregates(occurrences, first_lines, ["root"]).filter(
        "doc_key != first_key OR line_no != first_no"
    )
    return duplicates.groupBy("doc_key").agg(
        sort_array(collect_set("line_no")).alias("surplus")
    )


def _with_deduplicated_text(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each ``row``, its removed line numbers (``surplus``, or NULL) and its new ``text``."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "surplus")
        return array_join(
            transform(line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )

    rows = join_group_aggregates(
        to_keyed_rows(docs), _find_duplicate_lines(docs, config), ["doc_key"], "left"
    )
    deduplicated_text = transform(array(split("row.text", "\n")), join_remaining_lines)[
        0
    ]
    text = when(isnull("surplus"), col("row.text")).otherwise(deduplicated_text)
    return rows.withColumn("text", text)


def deduplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and zero-based ``removed_lines`` for every row.

    Keeps the first line of each cluster of identical or similar lines, ordered by document id
    (nulls last) and then position, including within a single document. Blank lines, NULL texts and
    empty texts are always kept. Rows with the same id and text are treated as one document and
    each receive the same result.
    """
    removed_lines = coalesce("surplus", array().cast("array<int>")).alias(
        "removed_lines"
    )
    return _with_deduplicated_text(docs, config).select(
        "row.doc_id", "text", removed_lines
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``docs`` with text deduplicated as in ``deduplicate_lines``, preserving all columns.

    A document is dropped if deduplication removes all of its non-blank lines.
    """
    rows = _with_deduplicated_text(docs, config)
    should_keep = isnull("surplus") | _has_words("text")
    return unpack_with_text(rows.filter(should_keep), col("text"))
