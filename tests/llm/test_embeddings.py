import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.embeddings import embedding_groups, group_similar_vectors
from quotemill.llm.projection_forest import ProjectionForest
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import read_rows, collect_sorted_tuples

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def table(spark, vectors, ids=None):
    columns = {"vec_id": ids or range(len(vectors)), "embedding": list(vectors)}
    return spark.createDataFrame(pa.table(columns, SCHEMA))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def turned(rng, vectors, cosine):
    """Return random vectors with exactly the given cosine similarity to the unit ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None]
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    component_ids = reference_connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(2000, 64)))
    above = turned(rng, base[:1500], 0.950001)
    below = turned(rng, base[1500:], 0.949999)
    vectors = np.vstack([base, above, below])
    actual = collect_sorted_tuples(group_similar_vectors(table(spark, vectors)))
    expected = brute_force_groups(vectors)
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected)
    )
    assert (
        sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) == 2970
    )


@pytest.mark.parametrize("size", [10**3, 10**6, 10**9])
def test_projection_forest_maintains_recall_across_sizes(size):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(400, 32)))
    forest = ProjectionForest.sized(size, 0.95, 256, 0.01)
    base_leaves, neighbor_leaves = (
        set(zip(*forest.place(vectors))) for vectors in (base, turned(rng, base, 0.95))
    )
    assert len({row for row, _ in base_leaves & neighbor_leaves}) >= 0.97 * len(base)


def test_edges_in_oversized_leaves_are_counted_once(spark, no_broadcasts):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.normal(size=(2, 1, 24)))
    cluster_specs = [(0, 200, 0.999), (0, 120, 0.975), (1, 150, 0.98), (1, 1, 0.999)]
    clusters = [
        turned(rng, centroids[index].repeat(n, axis=0), cosine)
        for index, n, cosine in cluster_specs
    ]
    duplicates = [clusters[3].repeat(300, axis=0), clusters[0][:9]]
    vectors = np.vstack([rng.normal(size=(100, 24)), *clusters, *duplicates])
    result_df = group_similar_vectors(
        table(spark, vectors), miss_rate=1e-7, leaf_rows=16
    )
    assert collect_sorted_tuples(result_df) == brute_force_groups(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0],
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [0.0, 1.0],
        [-1.0, 0.0],
    ]
    ids = [*range(12), 20, 21, 21, None, 22, 22, None]
    result_df = group_similar_vectors(
        with_conflicting_columns(table(spark, invalid_vectors + valid_vectors, ids))
    )
    connected = [
        (21, 3, 21, True),
        (21, 3, 21, True),
        (None, 3, 21, False),
        (22, 3, 21, False),
    ]
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 22, None)]
    assert Counter(collect_sorted_tuples(result_df)) == Counter(connected + singletons)


def test_sample_embedding_groups_match_brute_force(spark, tiny_dir):
    vectors = np.array([row["embedding"] for row in read_rows(tiny_dir, "embeddings")])
    assert collect_sorted_tuples(
        embedding_groups(spark, tiny_dir)
    ) == brute_force_groups(vectors)


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(group_similar_vectors(table(spark, []))) == []
