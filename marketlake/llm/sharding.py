"""Shard rows into contiguous ranges of a Hilbert curve over several metadata dimensions.

Each range of the curve has a small bounding box, so a filter on any dimension can skip most shards
using their min/max statistics. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from marketlake.operators.ordered import running
from marketlake.session import materialize


def _compute_cell_boundaries(
    points: DataFrame, axes: Sequence[str], n_cells: int
) -> dict[str, list[tuple]]:
    """Return (minimum value, cell index) of each non-empty cell per axis, using exact quantiles."""

    def build_axis_entry(axis: str) -> Column:
        value = struct(*[when(lit(a == axis), col(a)).alias(a) for a in axes])
        return when(
            isnotnull(axis), struct(lit(axis).alias("axis"), value.alias("value"))
        )

    unpivoted = points.select(
        inline(array_compact(array(*map(build_axis_entry, axes))))
    )
    counts = unpivoted.groupBy("axis", "value").count()
    ranked = running(counts, ["axis"], ["value"], F.sum, {"rank": col("count")})
    cell = expr(f"(2 * rank - count) * {n_cells} div (2 * rank_overall)").alias("cell")
    bounds = sorted(ranked.groupBy("axis", cell).agg(F.min("value")).collect())
    return {
        axis: [(minimum[axis], n) for name, n, minimum in bounds if name == axis]
        for axis in axes
    }


def _find_cell(value: Column, bounds: Sequence[tuple]) -> Column:
    """Find the value's cell by binary search. NULL maps to the cell of the minimum value."""
    if len(bounds) < 2:
        return lit(bounds[0][1] if bounds else 0).cast("long")
    lower = bounds[: len(bounds) // 2]
    upper = bounds[len(bounds) // 2 :]
    return when(value >= lit(upper[0][0]), _find_cell(value, upper)).otherwise(
        _find_cell(value, lower)
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a point whose coordinates have ``bits`` bits each.

    Based on Skilling, "Programming the Hilbert curve" (2004): undo each level's reflection and
    axis swap, interleave the bits, and decode the result as a Gray code.
    """
    steps = array(
        *[
            struct(lit(1 << level).cast("long").alias("bit"), lit(axis).alias("axis"))
            for level in reversed(range(bits))
            for axis in range(len(coordinates))
        ]
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return get(point, step.axis).bitwiseAND(step.bit) != 0

    def undo_rotation(point: Column, step: Column) -> Column:
        reflected = is_bit_set(point, step)
        low_bits = step.bit - 1
        swap_mask = point[0].bitwiseXOR(get(point, step.axis)).bitwiseAND(low_bits)

        def update_coordinate(x: Column, axis: Column) -> Column:
            xor_mask = when(reflected & (axis == 0), low_bits)
            xor_mask = xor_mask.when(
                ~reflected & ((axis == 0) | (axis == step.axis)), swap_mask
            )
            return x.bitwiseXOR(xor_mask.otherwise(0))

        return transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + (index + is_bit_set(point, step).cast("long")) % 2

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(
        steps, array(*coordinates).cast("array<long>"), undo_rotation, decode_gray_code
    )


def _assign_shard_positions(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int,
    weight: Column | str | None,
    tie_breakers: Sequence[Column | str],
    bits: int,
) -> DataFrame:
    """Return each ``row`` as a struct, with ``curve_index``, ``shard`` and global ``position``."""
    if n_shards < 1 or not 0 < bits * len(dimensions) < 63:
        raise ValueError(
            "needs a shard, a dimension, and fewer than 63 bits over all dimensions"
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    # Materialize a unique id per row so that even identical rows can be split across shards.
    columns = {
        "row": struct("*"),
        "tie": struct(*tie_breakers, monotonically_increasing_id()),
        "weight": lit(1) if weight is None else greatest(weight, lit(1)),
    }
    points = materialize(
        df.select(*columns.values(), *dimensions).toDF(*columns, *axes)
    )
    bounds = _compute_cell_boundaries(points, axes, 2**bits)
    index = hilbert_index([_find_cell(col(axis), bounds[axis]) for axis in axes], bits)

    indexed = points.select(*columns, index.alias("curve_index"))
    totals = {"filled": col("weight").cast("long"), "position": lit(1)}
    ordered = running(indexed, [], ["curve_index", "tie"], F.sum, totals)
    doubled_midpoint = "CAST(2 * filled - weight AS DECIMAL(20, 0))"
    shard = expr(f"{doubled_midpoint} * {n_shards} div (2 * filled_overall)").cast(
        "int"
    )
    return ordered.select("row", "curve_index", shard.alias("shard"), "position")


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int,
    weight: Column | str | None = None,
    tie_breakers: Sequence[Column | str] = ("doc_id",),
    bits: int = 6,
) -> DataFrame:
    """Add or replace ``shard``, ``slot`` (zero-based position in the shard) and ``curve_index``.

    Each dimension, of any orderable scalar type, is binned into ``2 ** bits`` equal-frequency
    cells; NULL is binned with the minimum value. Each shard's total integer ``weight`` differs from
    the mean by at most the maximum row weight. Without ``weight``, row counts differ by at most
    one. A NULL weight or one below 1 counts as 1. Rows in the same cell are ordered by
    ``tie_breakers`` and can be split across shards, however large the cell is. Every row, including
    duplicates, is assigned exactly once.
    """
    assigned = materialize(
        _assign_shard_positions(df, dimensions, n_shards, weight, tie_breakers, bits)
    )
    # Small enough to broadcast: one row per shard.
    shard_starts = broadcast(
        assigned.groupBy("shard").agg(F.min("position").alias("first"))
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("first"))
        .withField("curve_index", col("curve_index"))
    )
    return assigned.join(shard_starts, "shard").select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, dimensions: Sequence[str], folder: str) -> None:
    """Write ``assign_hilbert_shards`` output in curve order to a new folder, with a manifest.

    The manifest records each shard's row count and the min/max of each column in ``dimensions``.
    Each shard is a partition directory, so multiple tasks can write a large shard in parallel.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(f"{folder}/shards")
    ranges = [
        struct(F.min(d).alias("low"), F.max(d).alias("high")).alias(d)
        for d in dimensions
    ]
    summary = count("*").alias("n_rows"), struct(*ranges).alias("ranges")
    sharded.groupBy("shard").agg(*summary).write.parquet(f"{folder}/manifest")
    sharded.limit(0).write.parquet(f"{folder}/schema")


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within the inclusive ``ranges``, pruning shards that do not overlap them."""

    def overlaps(get_min, get_max) -> Column:
        predicates = [
            (get_max(d) >= low) & (get_min(d) <= high)
            for d, (low, high) in ranges.items()
        ]
        return reduce(Column.__and__, predicates, lit(True))

    shard_filter = overlaps(
        lambda d: col("ranges")[d]["low"], lambda d: col("ranges")[d]["high"]
    )
    matching_shards = (
        spark.read.parquet(f"{folder}/manifest")
        .filter(shard_filter)
        .select("shard")
        .collect()
    )
    schema = spark.read.parquet(f"{folder}/schema").schema
    df = spark.read.schema(schema).parquet(f"{folder}/shards")
    return df.filter(
        col("shard").isin([row.shard for row in matching_shards]) & overlaps(col, col)
    )
