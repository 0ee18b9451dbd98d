"""Running totals, as-of joins and exact percentiles over groups too large for one task.

A standard window sends each group to a single task. These operators range-partition the rows into
roughly equal sizes and scan each partition independently, with one carry-in row per group holding
the aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from marketlake.operators.calendar import before, cumulative_window
from marketlake.session import materialize


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add a per-group running aggregate and a group-wide ``<name>_overall`` for each of ``values``.

    ``agg_func`` is ``sum``, ``min`` or ``max``. ``order_by`` must be unique within a group, and
    ``keys`` may be empty. With ``inclusive=False`` the running aggregate excludes the current row.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled, so materialize to give both reads the same partitions.
    partitioned = materialize(
        df.withColumns(dict(values))
        .repartitionByRange(*keys, *order_by)
        .withColumn("_range", spark_partition_id())
    )

    # A group has at most one subtotal per shuffle partition, so this window is small.
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        *[agg_func(name).alias(name) for name in values]
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_in_rows = subtotals.select(
        *keys,
        "_range",
        lit(True).alias("_carried"),
        *[agg_func(name).over(before(group_window)).alias(name) for name in values],
        *[
            agg_func(name).over(unbounded_window).alias(f"{name}_overall")
            for name in values
        ],
    )

    partition_window = Window.partitionBy(*keys, "_range").orderBy(
        desc_nulls_last("_carried"), *order_by
    )
    running_window = (
        cumulative_window(partition_window) if inclusive else before(partition_window)
    )
    output_columns = [*values, *(f"{name}_overall" for name in values)]
    return (
        partitioned.unionByName(carry_in_rows, allowMissingColumns=True)
        .repartitionById(num_partitions, "_range")
        .withColumns(
            {name: agg_func(name).over(running_window) for name in output_columns}
        )
        .filter(col("_carried").isNull())
        .drop("_range", "_carried")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    left_order_by: tuple[str, str],
    right_order_by: tuple[str, str],
    output_col: str,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row at or before its timestamp.

    Each ordering is a timestamp column and a unique id column; ties in ``right`` resolve to the
    highest id. The match is added as the struct ``output_col``, which is NULL if the left row has
    no timestamp or precedes all right rows.
    """

    def with_sort_columns(
        df: DataFrame, order_by: tuple[str, str], is_left: bool
    ) -> DataFrame:
        timestamp, row_id = map(col, order_by)
        return df.withColumns(
            {"_time": timestamp, "_probe": lit(is_left), "_id": row_id}
        )

    sort_columns = ["_time", "_probe", "_id"]
    right_struct = struct(
        *right_order_by,
        *[column for column in right.columns if column not in right_order_by],
    )
    events = with_sort_columns(left, left_order_by, True).unionByName(
        with_sort_columns(right, right_order_by, False).select(
            *sort_columns, right_struct.alias(output_col)
        ),
        allowMissingColumns=True,
    )
    matched = running(events, [], sort_columns, F.max, {output_col: col(output_col)})
    return matched.filter("_probe").select(*left.columns, output_col)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, ranked in ascending order.

    ``copies`` is the value's row count, ``position`` is the 1-based position of its last row, and
    ``position_overall`` is the group's non-null count. NULLs are included in the output but do not
    count towards positions. ``extra_aggs`` are additional aggregates computed in the same pass.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        count("*").alias("copies"), *extra_aggs
    )
    non_null_count = when(col(value_col).isNotNull(), col("copies"))
    return running(value_counts, keys, [value_col], F.sum, {"position": non_null_count})


def percentile_of(value_col: str, percentile: int) -> Column:
    """Build a nearest-rank percentile aggregate over ``rank_distinct_values`` output.

    Selects the value at position ``ceil(percentile * n / 100)``.
    """
    reaches_percentile = col("position") * 100 >= col("position_overall") * percentile
    return F.min(when(reaches_percentile, col(value_col)))


def median_of(value_col: str) -> Column:
    """Build a median aggregate over ``rank_distinct_values`` output.

    Averages the two middle values when the count is even.
    """
    upper_median = F.min(
        when(col("position") * 2 > col("position_overall"), col(value_col))
    )
    return (
        percentile_of(value_col, 50).cast("double") + upper_median.cast("double")
    ) / 2
