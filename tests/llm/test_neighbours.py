"""Compare the projection forest's approximate nearest neighbours with a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from swellcast.llm import queries
from swellcast.llm.neighbours import nearest_neighbours
from swellcast.llm.projection_forest import ProjectionForest
from tests.llm.texts import make_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def recall(results, points):
    """Check ranks and scores and return recall@10. Row ``n`` of ``points`` must have ID ``n``."""
    hits = []
    for query_id in range(0, len(points), 100):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = math.inf
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, 11))
        exact_distances = sorted(distances[row.vec_id] for row in neighbours)
        assert [row.score for row in neighbours] == pytest.approx(
            exact_distances, rel=1e-12
        )
        hits += [row.vec_id in np.argsort(distances)[:10] for row in neighbours]
    return np.mean(hits)


def test_meets_recall_target_on_random_vectors(spark):
    points = np.random.default_rng(0).normal(size=(16_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = make_df(spark, enumerate(points), VECTOR_SCHEMA)
    actual = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0")).collect()
    assert recall(actual, points.astype(float)) >= 0.9


def test_query_meets_recall_target(spark, data_dir, stored_rows):
    points = np.array(
        [row[1] for row in sorted(stored_rows("embeddings", "vec_id", "embedding"))]
    )
    assert recall(queries.similar_embeddings(spark, data_dir).collect(), points) >= 0.9


def test_candidate_count_is_bounded_for_identical_vectors():
    forest = ProjectionForest(np.ones((5_000, 3)), trees=4, leaf_size=16, seed=0)
    assert 100 <= len(forest.candidates(np.ones(3), 100)) < 116


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *(
            (0, [1.0, 0.0]),
            (0, [1.0, 0.0]),
            (3, [1.0, 1.0]),
            (2, [1.0, -1.0]),
            (4, [1.0, 0.0]),
        ),
        *((5, [4.0, 4.0]), (5, [9.0, 9.0]), (6, [1.0] * 3000), (None, [1.0, 0.0])),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = make_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"id": lit("x"), "score": lit("x")}
    )
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 5")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 4, 0),
        (0, 2, 2, 1),
        (0, 3, 3, 1),
        (0, 4, 5, 5),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    query_df = make_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert nearest_neighbours(empty_df, query_df).isEmpty()
