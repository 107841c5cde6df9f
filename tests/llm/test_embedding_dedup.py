"""Tests that the tiled similarity search finds the same pairs as an all-pairs comparison."""

import math

import numpy as np

from deedflow.llm.embedding_dedup import find_similar_vectors
from deedflow.llm.queries import similar_embeddings
from tests.llm.support import reference_connected_components
from tests.support import assert_same_rows, fail_first_task_attempt

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(ids, matrix):
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = reference_connected_components(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(adjacency))
    )
    return [
        (vec_id, int(degree), component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_query_matches_brute_force(spark, medium_dir):
    ids, vectors, _ = zip(
        *spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()
    )
    assert_same_rows(
        similar_embeddings(spark, medium_dir), brute_force_dedup(ids, np.array(vectors))
    )


def test_clusters_near_threshold_across_tiles_with_task_retries(
    spark, split_everything
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 10)) * np.geomspace(3, 0.5, 10)
    scattered = centroids[rng.integers(200, size=1_500)] + rng.normal(
        scale=0.4, size=(1_500, 10)
    )
    dense_cluster = centroids[0] + rng.normal(scale=0.05, size=(1_300, 10))
    matrix = rng.permutation(
        np.vstack([scattered, dense_cluster, scattered[:50], 3 * scattered[:50]])
    )
    vectors_df = fail_first_task_attempt(
        spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    )
    result_df = find_similar_vectors(vectors_df, tile_rows=600).drop("embedding")
    assert_same_rows(result_df, brute_force_dedup(range(len(matrix)), matrix))


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(23, [2.0]), (24, [5.0]), (24, [-5.0])]
    result_df = find_similar_vectors(
        spark.createDataFrame([*enumerate(invalid_vectors), *rows], SCHEMA)
    ).drop("embedding")
    expected_valid = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
    ]
    expected_valid += [(23, 1, 23, True), (24, 1, 23, False), (24, 0, 24, True)]
    assert_same_rows(
        result_df,
        [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
        + expected_valid,
    )
