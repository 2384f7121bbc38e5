import math

import numpy as np
import pytest

from cabcast.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tests.comparing import table, values
from tests.llm.corpora import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, topic int"


@pytest.mark.parametrize("block_size", [512, 7])
def test_edges_and_components_match_brute_force_regardless_of_block_size(
    spark, block_size
):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(60, 16))
    near_duplicates = centroids[np.maximum(rng.integers(-30, 60, 240), 0)] + rng.normal(
        0, 0.13, (240, 16)
    )
    vectors = np.vstack(
        [near_duplicates, near_duplicates[:20], 3 * near_duplicates[20:30]]
    )
    topics = rng.integers(0, 2, len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (topics[:, None] == topics)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]

    embeddings_df = table(
        spark, SCHEMA, zip(range(len(vectors)), vectors.tolist(), topics.tolist())
    )
    assert (
        sorted(
            values(
                find_near_duplicate_vectors(
                    embeddings_df, within="topic", block_size=block_size
                )
            )
        )
        == expected
    )
    assert adjacency.sum() > 500


def test_near_duplicates_are_counted_once_across_partitions(spark, full_shuffles):
    rng = np.random.default_rng(9)
    groups = np.concatenate(
        [
            np.zeros(150, int),
            np.repeat(np.arange(1, 31), 2),
            np.repeat(np.arange(31, 51), 3),
        ]
    )
    vectors = rng.normal(size=(51, 32))[groups] + rng.normal(0, 1e-3, (len(groups), 32))
    embeddings_df = table(
        spark,
        SCHEMA,
        [(node - 100, vector, 0) for node, vector in enumerate(vectors.tolist())],
    )
    actual = values(
        find_near_duplicate_vectors(embeddings_df, block_size=64).orderBy("vec_id"),
        "n_links",
        "component_id",
    )
    assert actual == [
        ((groups == group).sum() - 1, np.argmax(groups == group) - 100)
        for group in groups
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singleton_rows = [
        (10 + index, vector, 0) for index, vector in enumerate(2 * invalid_vectors)
    ]
    singleton_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 1),
        (33, [1.0, 2.0, 0.0], 0),
    ]
    collinear_rows = [
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1e-300, 2e-300], 0),
        (3, [1e-300, 2e-300], 0),
    ]
    high_dim_rows = [(40, [1.0] * 5000, 0), (41, [1.0] * 4999 + [2.0], 0)]
    embeddings_df = with_conflicting_columns(
        table(
            spark,
            SCHEMA,
            [*singleton_rows, *collinear_rows, *high_dim_rows, (None, [1.0, 2.0], 0)],
        ),
        "scope",
    )
    assert values(
        find_near_duplicate_vectors(embeddings_df, within="topic").orderBy("vec_id")
    ) == [
        (None, 0, None, True),
        *((vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in collinear_rows),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize("vectors", [0, 1000, 10**6, 10**10])
@pytest.mark.parametrize("threshold", [0.8, 0.98])
def test_lsh_false_negative_rate_is_bounded_regardless_of_input_size(
    vectors, threshold
):
    hyperplanes = Hyperplanes.sized_for(vectors, threshold, 1e-5, seed=0)
    assert (
        1 - (1 - math.acos(threshold) / math.pi) ** hyperplanes.bits
    ) ** hyperplanes.tables <= 1e-5
