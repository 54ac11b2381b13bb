"""Test near-duplicate embedding detection against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from faretrail.llm.vector_dedup import SortedProjections, near_duplicate_vectors
from faretrail.runtime import create_literal_df
from tests.llm.builders import brute_force_components, with_conflicting_columns
from tests.support import assert_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def generate_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_degrees_and_components_match_brute_force(scattered):
    rng = np.random.default_rng(8)
    vectors = list(rng.standard_normal((120, 24)))
    # Add a cluster much larger than the window (only some pairs match), exact duplicates and a transitive chain.
    vectors += [
        generate_vector_at_cosine(rng, vectors[0], cosine)
        for cosine in rng.uniform(0.955, 0.999, 70)
    ] + [vectors[1]] * 20
    vectors += [vectors[130]] * 2 + [
        generate_vector_at_cosine(rng, vectors[2], 0.9499),
        generate_vector_at_cosine(rng, vectors[3], 0.9501),
    ]
    for _ in range(12):
        vectors.append(generate_vector_at_cosine(rng, vectors[-1], 0.96))
    vectors_by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector)
        for vec_id, vector in vectors_by_id.items()
    }
    component_ids, degrees = brute_force_components(
        unit_vectors, lambda a, b: a @ b >= 0.95
    )

    embeddings_df = create_literal_df(
        scattered,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors_by_id.items()],
        EMBEDDING_SCHEMA,
    )
    result_df = near_duplicate_vectors(
        embeddings_df, SortedProjections(window=10, block_vectors=16)
    )
    assert_rows(
        result_df,
        [
            (vec_id, degrees[vec_id], root, vec_id == root)
            for vec_id, root in component_ids.items()
        ],
    )


def test_finds_pairs_just_above_threshold_in_large_dataset(spark):
    rng = np.random.default_rng(9)
    vectors = list(rng.standard_normal((6000, 64)))
    vectors += [
        generate_vector_at_cosine(rng, vector, 0.951) for vector in vectors[:500]
    ]
    result_df = near_duplicate_vectors(
        create_literal_df(
            spark, enumerate(vector.tolist() for vector in vectors), EMBEDDING_SCHEMA
        )
    )
    duplicates = result_df.filter("NOT kept").collect()
    assert len(duplicates) >= 495 and all(
        row.component_id == row.vec_id - 6000 for row in duplicates
    )


def test_finds_pairs_in_dense_cluster_of_non_duplicates(spark):
    rng = np.random.default_rng(10)
    cluster_center = rng.standard_normal(64)
    vectors = [
        generate_vector_at_cosine(rng, cluster_center, 0.945) for _ in range(2000)
    ] + list(rng.standard_normal((4400, 64)))
    vectors += [
        generate_vector_at_cosine(rng, vector, 0.951) for vector in vectors[:200]
    ]
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    left, right = np.nonzero(np.triu(adjacency, 1))

    embeddings_df = create_literal_df(
        spark, enumerate(vector.tolist() for vector in vectors), EMBEDDING_SCHEMA
    )
    result_df = near_duplicate_vectors(
        embeddings_df, SortedProjections(window=4, block_vectors=256)
    )
    _, degrees, component_ids, _ = np.array(sorted(result_df.collect())).T
    assert np.sum(component_ids[left] == component_ids[right]) == len(left) >= 200
    assert degrees.tolist() == (adjacency.sum(axis=1) - 1).tolist()


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    parallel_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *parallel_rows,
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(create_literal_df(spark, rows, EMBEDDING_SCHEMA))
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 23, 24)
    ]
    assert_rows(
        result_df,
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(
        create_literal_df(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()


def test_pass_count_grows_with_vector_count_at_fixed_recall():
    assert [SortedProjections().passes(count) for count in (0, 10**4, 10**9)] == [
        4,
        10,
        76,
    ]
    with pytest.raises(ValueError):
        SortedProjections(recall=1)
