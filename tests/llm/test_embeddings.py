"""Test cross-polytope LSH against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.support import create_df, reference_components, with_conflicting_columns
from wardline.llm.embeddings import (
    CrossPolytopeLsh,
    hadamard_transform,
    link_near_duplicates,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize("dimensions", [10, 64, 300])
def test_pairs_at_threshold_collide_and_multiprobe_improves_recall(dimensions):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(3000, dimensions)))
    left_keys, right_keys = (
        CrossPolytopeLsh().keys(batch)
        for batch in (vectors, rotate_to_cosine(vectors, 0.98, rng))
    )
    multiprobe_hits = (
        (left_keys == right_keys[..., :1]) | (right_keys == left_keys[..., :1])
    ).any(axis=(1, 2))
    single_probe_hits = (left_keys[..., 0] == right_keys[..., 0]).any(axis=1)
    assert multiprobe_hits.mean() >= 0.998 > single_probe_hits.mean()


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(150, 48)))
    cluster = rotate_to_cosine(np.tile(base_vectors[0], (200, 1)), 0.99, rng)
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.985, rng))
    near_threshold = [
        rotate_to_cosine(base_vectors[2:30], 0.9801, rng),
        rotate_to_cosine(base_vectors[30:60], 0.9799, rng),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            chain,
            *near_threshold,
            cluster[:20],
            3 * base_vectors[60:70],
            base_vectors[70:80],
        ]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - 10
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = [
        (vec_id, vector.tolist(), int(labels[vec_id]))
        for vec_id, vector in enumerate(vectors)
    ]
    result_df = link_near_duplicates(
        create_df(spark, rows, VECTORS_SCHEMA), tile_side=40
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum(),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in components
    ]
    assert sorted(result_df.collect()) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    rows = [(10 + index, *row) for index, row in enumerate(singletons)]
    rows += [(1, [1.0, 2.0], 1)] * 2 + [
        (None, [1e200, 2e200], 1),
        (2, [1e-200, 2e-200], 1),
    ]
    actual = link_near_duplicates(
        with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    ).collect()
    expected = [(1, 3, 1, True)] * 2 + [(2, 3, 1, False), (None, 3, 1, False)]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(singletons))
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert link_near_duplicates(create_df(spark, [], VECTORS_SCHEMA)).collect() == []
