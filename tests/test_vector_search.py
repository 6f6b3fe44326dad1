"""Tests comparing nearest-neighbour search and the vector index with brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from callsheet.operators.vectors import actors
from callsheet.queries import vectors as queries
from tests import brute_force
from tests.support import make_df, read_rows, recorded_writes

VECTORS_SCHEMA = "id bigint, embedding array<float>"


def read_unit_vectors(data_dir):
    valid_vectors = brute_force.valid_vectors(read_rows(data_dir, "graph_persons"))
    return {
        person: vector / np.linalg.norm(vector)
        for person, vector in valid_vectors.items()
    }


def assert_high_recall(rows, unit_vectors, k, with_self):
    """Assert correct ranks and scores and recall@k of at least 90%, and return the target IDs.

    A neighbour counts as a hit if it scores at least as high as the true k-th nearest neighbour.
    """
    neighbours_by_target = defaultdict(list)
    all_vectors = np.array(list(unit_vectors.values()))
    hits = 0
    for target, rank, candidate, score in sorted(rows):
        assert score == pytest.approx(
            (1 + unit_vectors[target] @ unit_vectors[candidate]) / 2, abs=1e-12
        )
        assert with_self or candidate != target
        neighbours_by_target[target].append((-score, candidate))
        assert rank == len(neighbours_by_target[target])
    for target, neighbours in neighbours_by_target.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        cutoff_score = np.sort((1 + all_vectors @ unit_vectors[target]) / 2)[
            -k if with_self else -k - 1
        ]
        hits += sum(
            -negated_score >= cutoff_score - 1e-6 for negated_score, _ in neighbours
        )
    assert hits >= 0.9 * len(rows)
    return set(neighbours_by_target)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_knn_has_high_recall(spark, data_dir):
    rows = queries.knn_approx(spark, data_dir).collect()
    targets = assert_high_recall(rows, read_unit_vectors(data_dir), 6, with_self=True)
    assert targets == {
        row.target_id for row in queries.knn_exact(spark, data_dir).collect()
    }


def test_knn_graph_covers_all_valid_vectors(spark, data_dir):
    unit_vectors = read_unit_vectors(data_dir)
    rows = queries.knn_graph_approx(spark, data_dir).collect()
    assert (
        assert_high_recall(rows, unit_vectors, 5, with_self=False)
        == unit_vectors.keys()
    )


def test_knn_graph_has_high_recall_on_unclustered_vectors(spark):
    points = (
        np.random.default_rng(6).normal(size=(900, 32)).astype(np.float32).astype(float)
    )
    rows = actors.build_knn_graph(
        make_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    ).collect()
    unit_vectors = dict(
        enumerate(points / np.linalg.norm(points, axis=1, keepdims=True))
    )
    assert_high_recall(rows, unit_vectors, 5, with_self=False)


def test_index_centroids_match_cell_members_and_converge(spark, data_dir):
    unit_vectors = read_unit_vectors(data_dir)
    rows = queries.build_vector_index(spark, data_dir).collect()
    assert sorted(row.person_id for row in rows) == sorted(unit_vectors)
    vectors_by_cell = defaultdict(list)
    for row in rows:
        vectors_by_cell[row.cell_id].append(unit_vectors[row.person_id])
    centroids = {
        cell: sum(vectors) / np.linalg.norm(sum(vectors))
        for cell, vectors in vectors_by_cell.items()
    }
    max_cells = math.ceil(math.sqrt(len(unit_vectors)))
    assert set(centroids) <= set(range(max_cells)) and len(centroids) >= max_cells / 2
    converged_count = 0
    for person, cell, size, cosine in rows:
        assert (size, cosine) == (
            len(vectors_by_cell[cell]),
            pytest.approx(centroids[cell] @ unit_vectors[person]),
        )
        converged_count += (
            cosine
            >= max(centroid @ unit_vectors[person] for centroid in centroids.values())
            - 1e-9
        )
    assert converged_count >= 0.95 * len(rows)


def test_initial_search_materializes_only_top_k_matches_once(spark):
    points = np.random.default_rng(4).normal(size=(900, 32))
    with recorded_writes() as writes:
        result_df = actors.build_knn_graph(
            make_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
        )
    assert [write.rows for write in writes if write.rows > 900] == [6 * 900]
    assert result_df.count() == 5 * 900
