"""Tests for embedding grouping against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from skytally.llm.embeddings import ForestConfig, embedding_groups
from skytally.llm.queries import embedding_components
from tests.llm.corpora import find_connected_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def create_embeddings_df(spark, matrix, labels):
    return spark.createDataFrame(
        zip(range(len(matrix)), matrix.tolist(), labels.tolist()), VECTOR_SCHEMA
    )


def brute_force_adjacency_matrix(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(20)
    bases = np.linalg.qr(rng.standard_normal((2000, 48, 2)))[0]
    cosines = np.where(np.arange(2000) < 1500, 0.930001, 0.929999)[:, None]
    matrix = np.concatenate(
        [
            bases[:, :, 0],
            cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1],
        ]
    )
    labels = np.zeros(len(matrix), int)
    rows = (
        embedding_groups(
            create_embeddings_df(spark, matrix, labels),
            forest=ForestConfig(leaf_size=32),
        )
        .orderBy("vec_id")
        .collect()
    )
    actual = np.array([row.n_links for row in rows])
    expected = brute_force_adjacency_matrix(matrix, labels).sum(axis=1)
    assert (actual <= expected).all() and expected.sum() == 3000
    assert actual.sum() >= 0.99 * expected.sum()


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(leaf_size=32, block_size=64)]
)
def test_dense_clusters_and_duplicates_match_brute_force(spark, forest):
    rng = np.random.default_rng(21)
    centroids = rng.standard_normal((3, 32))
    noise_scales = np.concatenate([np.full(250, 0.05), rng.uniform(0.1, 0.45, 250)])[
        :, None
    ]
    clusters = [
        centroids[0] + noise_scales * rng.standard_normal((500, 32)),
        centroids[1] + 0.01 * rng.standard_normal((150, 32)),
    ]
    matrix = np.concatenate([*clusters, rng.standard_normal((200, 32))])
    matrix = np.concatenate([matrix, matrix[::9], 2 * matrix[::50]])
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    adjacency = brute_force_adjacency_matrix(matrix, labels)
    components = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    rows = (
        embedding_groups(create_embeddings_df(spark, matrix, labels), forest=forest)
        .orderBy("vec_id")
        .collect()
    )
    assert rows == [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(matrix))
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    expected_isolated = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1.0, 0.0], 1), (30, [1.0, 0.0], 1), (31, [1e300, 1e299], 1)]
    rows += [(None, [1e-300, 0.0], 1), (None, None, 1)]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "vector", "node", "kept"
    )
    expected_linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
        (None, 0, None, False),
    ]
    assert sorted(map(tuple, embedding_groups(vectors).collect()), key=str) == sorted(
        expected_isolated + expected_linked, key=str
    )


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []


def test_sample_vectors_match_brute_force(spark, tiny_dir):
    input_rows = (
        spark.read.parquet(f"{tiny_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    adjacency = brute_force_adjacency_matrix(
        np.array([row.embedding for row in input_rows]),
        np.array([row.label for row in input_rows]),
    )
    rows = embedding_components(spark, tiny_dir).orderBy("vec_id").collect()
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
