import math

import duckdb
import numpy as np
import pytest

from marketlake.definitions import definition
from marketlake.llm import queries
from marketlake.llm.neighbours import QuantizedTile, cosine_bounds, nearest_neighbours
from tests.llm.support import stored
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def assert_matches_brute_force(actual_df, vectors, query_ids, k):
    def cosine_similarity(a, b):
        return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))

    expected = []
    for query_id in sorted(query_ids):
        candidates = [
            (-cosine_similarity(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    actual_df = sorted(actual_df.collect())
    assert [row[:3] for row in actual_df] == [row[:3] for row in expected]
    assert [row.score for row in actual_df] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


def test_full_recall_on_sample(spark, large_sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored(large_sample, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert_matches_brute_force(
        queries.similar_vectors(spark, large_sample), vectors, query_ids, 5
    )


def test_query_matches_sql_definition(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(definition("similar_vectors")).fetchall()
    assert_same_rows(queries.similar_vectors(spark, sample).collect(), expected)


def test_multiple_blocks_with_duplicates_and_differences_below_quantization_error(
    spark,
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 12))
    points[:200] = points[0]
    points[200:300] = points[200] + rng.normal(size=(100, 12)) * 1e-3
    vectors = dict(zip(range(-100, 500), points.tolist()))
    corpus_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    neighbours_df = nearest_neighbours(
        corpus_df.filter("vec_id % 9 = 0"), corpus_df, 7, True, 20, 90
    )
    assert_matches_brute_force(
        neighbours_df, vectors, [i for i in vectors if i % 9 == 0], 7
    )


def test_handles_invalid_duplicate_and_empty_input(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 2.0], 3: [-3.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    corpus_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS dimension"
    )
    assert_matches_brute_force(
        nearest_neighbours(corpus_df, corpus_df), valid_vectors, valid_vectors, 5
    )
    assert nearest_neighbours(corpus_df, corpus_df.limit(0)).isEmpty()
    assert nearest_neighbours(corpus_df.limit(0), corpus_df).isEmpty()


def test_handles_extreme_magnitudes_and_self_matches(spark):
    corpus_df = spark.createDataFrame(
        [(1, [3e300, 4e300]), (2, [4e-300, 3e-300])], SCHEMA
    )
    actual = nearest_neighbours(
        corpus_df.filter("vec_id = 1"), corpus_df, exclude_self=False
    ).collect()
    assert [(row.vec_id, round(row.score, 9)) for row in sorted(actual)] == [
        (1, 1.0),
        (2, 0.96),
    ]


@pytest.mark.parametrize("dimension", [1, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(dimension):
    points = np.random.default_rng(dimension).normal(size=(80, dimension))
    tile = QuantizedTile.quantize(np.arange(80), points)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    lower, upper = cosine_bounds(tile, tile)
    assert tile.codes.dtype == np.int8
    assert np.all(lower <= unit_vectors @ unit_vectors.T) and np.all(
        unit_vectors @ unit_vectors.T <= upper
    )
    assert (upper - lower).max() < 0.06
