import itertools
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from marketlake.llm import queries
from marketlake.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    read_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    read_stored_texts,
    write_corpus,
)


def assert_contiguous_curve_ranges(rows):
    slots_by_shard = defaultdict(list)
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(a.curve_index <= b.curve_index for a, b in itertools.pairwise(rows))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells_df = spark.createDataFrame(
        list(itertools.product(range(2**bits), repeat=dimensions))
    )
    index_col = hilbert_index([col(name) for name in cells_df.columns], bits)
    ordered_cells = sorted(cells_df.select(index_col, "*").collect())
    assert [row[0] for row in ordered_cells] == list(range(2 ** (bits * dimensions)))
    for previous, current in itertools.pairwise(ordered_cells):
        assert sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1


@pytest.mark.parametrize("odd", [False, True])
def test_shards_are_balanced_by_byte_size(
    spark, request, tmp_path, many_partitions, odd
):
    data_dir = (
        write_corpus(tmp_path, EDGE_CASE_ROWS)
        if odd
        else request.getfixturevalue("sample")
    )
    actual = queries.document_shards(spark, data_dir).collect()
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text in read_stored_texts(data_dir)
    ]
    expected = [
        (i, len(content) + 8, zlib.crc32(content), "bytes") for i, content in contents
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert_contiguous_curve_ranges(actual)
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(24)
    ]
    assert sum(shard_sizes) == sum(row.size for row in actual)
    assert max(abs(size - sum(shard_sizes) / 24) for size in shard_sizes) <= max(
        row.size for row in actual
    )


def test_splits_duplicate_rows_across_shards_and_preserves_columns(
    spark, many_partitions
):
    docs_df = documents(spark, EDGE_CASE_ROWS[:6] + [(7, "same")] * 200)
    sharded_df = assign_hilbert_shards(docs_df, ["lang", "source", "n_chars"], 9)
    assert sharded_df.columns == [*docs_df.columns, "curve_index"]
    actual = sharded_df.collect()
    assert sorted(Counter(row.shard for row in actual).values()) == [22] + [23] * 8
    assert_contiguous_curve_ranges(actual)
    passthrough_cols = docs_df.drop("shard", "slot").columns
    assert sort_rows(sharded_df.select(passthrough_cols).collect()) == sort_rows(
        docs_df.select(passthrough_cols).collect()
    )


def test_sharding_is_independent_of_input_partitioning(spark):
    df = spark.range(500).selectExpr(
        "id AS doc_id", "id * 7 % 31 AS x", "string(id % 5) AS y"
    )
    first, second = (
        assign_hilbert_shards(df.repartition(n), ["x", "y"], 6).collect()
        for n in (1, 5)
    )
    assert sort_rows(first) == sort_rows(second)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id div 64) AS y"
    )
    write_shards(
        assign_hilbert_shards(grid_df, ["x", "y"], 16), ["x", "y"], str(tmp_path)
    )
    x_range, y_range = {"x": (3, 9)}, {"y": (0, 99)}
    for ranges, expected_partitions in [
        (x_range, 4),
        (y_range, 4),
        (x_range | y_range, 1),
    ]:
        filtered_df = read_shards(spark, str(tmp_path), ranges)
        predicate = " AND ".join(
            f"{name} BETWEEN {a} AND {b}" for name, (a, b) in ranges.items()
        )
        assert sort_rows(row[:3] for row in filtered_df.collect()) == sort_rows(
            grid_df.filter(predicate).collect()
        )
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numPartitions").value() == expected_partitions
