"""Compare LSH near-duplicate vector groups with a brute-force all-pairs reference."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from callsheet.llm.embeddings import near_duplicate_vectors
from callsheet.llm.queries import embedding_groups
from tests.llm.support import min_component_ids
from tests.support import to_multiset, make_df, read_rows, recorded_writes

VECTORS_SCHEMA = (
    "vec_id bigint, embedding array<float>, label int, node int, bucket int, vector int"
)


def normalize(vector):
    if vector and None not in vector and np.isfinite(vector).all() and any(vector):
        values = np.array(vector, np.float32).astype(float)
        return values / np.linalg.norm(values)
    return np.empty(0)


def reference_groups(rows):
    unit_vectors = [
        normalize(vector if label is not None else None) for _, vector, label in rows
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
        if unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(row for edge in edges for row in edge)
    return [
        (ids[n], degrees[n], group)
        for n, group in enumerate(min_component_ids(ids, edges))
    ]


def rotate_to_similarity(vector, cosine, rng):
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_clusters_chains_duplicates_and_invalid_vectors(spark, block_rows):
    rng = np.random.default_rng(0)
    centre, chain = np.eye(32)[0], [np.eye(32)[1]]
    while len(chain) < 30:
        chain.append(rotate_to_similarity(chain[-1], 0.95, rng))
    cluster = [
        rotate_to_similarity(centre, 0.965, rng) * rng.uniform(0.1, 9)
        for _ in range(120)
    ]
    vectors = [*cluster, *chain, *[centre] * 100, *rng.normal(size=(60, 32))]
    rows = [
        (int(n), v.tolist(), 1) for n, v in zip(rng.permutation(len(vectors)), vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows += [(1000 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (2000 + n, centre.tolist(), label) for n, label in enumerate([2, None, None])
    ]
    rows += [(3000, [1.0, 0.0], 1)] * 2 + [(None, [3e38, 1e37], 1), (None, [1.0], 1)]
    df = make_df(spark, rows, VECTORS_SCHEMA)
    result = near_duplicate_vectors(
        df, within="label", miss_rate=1e-7, block_rows=block_rows
    )
    assert to_multiset(result) == to_multiset(reference_groups(rows))


def test_large_near_duplicate_cluster_with_outliers(spark):
    rng = np.random.default_rng(2)
    centre = np.eye(32)[0]
    cosines = [0.999] * 500 + rng.uniform(0.9, 0.99, 100).tolist()
    rows = [
        (n, rotate_to_similarity(centre, c, rng).tolist(), n % 4 // 3)
        for n, c in enumerate(cosines)
    ]
    rows += rows[::7]
    result = near_duplicate_vectors(
        make_df(spark, rows, VECTORS_SCHEMA), 0.93, "label", 1e-7, block_rows=16
    )
    assert to_multiset(result) == to_multiset(reference_groups(rows))


def test_large_cluster_that_is_not_a_clique(spark):
    rng = np.random.default_rng(3)
    centre = np.eye(32)[0]
    rows = [
        (n, rotate_to_similarity(centre, rng.uniform(0.94, 0.98), rng).tolist(), 1)
        for n in range(900)
    ]
    result = near_duplicate_vectors(
        make_df(spark, rows, VECTORS_SCHEMA), miss_rate=1e-9, block_rows=128
    )
    assert to_multiset(result) == to_multiset(reference_groups(rows))


def test_near_identical_vectors_are_counted_without_pairwise_comparison(spark):
    embedding_expr = "transform(sequence(1, 32), n -> float(1 + xxhash64(id, n) / 1e20)) AS embedding"
    with recorded_writes() as writes:
        result = near_duplicate_vectors(
            spark.range(20_000).selectExpr("id AS vec_id", embedding_expr)
        )
    assert to_multiset(result.drop("vec_id")) == {(19_999, 0): 20_000}
    assert [write.rows for write in writes if "MapInArrow verify" in write.plan] == [0]


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id, vector in enumerate(rng.normal(size=(1000, 64))):
        neighbor = rotate_to_similarity(
            vector / np.linalg.norm(vector), 0.9301 if pair_id < 500 else 0.9299, rng
        )
        rows += [(2 * pair_id, vector.tolist()), (2 * pair_id + 1, neighbor.tolist())]
    matched = (
        near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA))
        .where("n_links > 0")
        .collect()
    )
    assert all(
        row.vec_id < 1000 and row[1:] == (1, row.vec_id // 2 * 2) for row in matched
    )
    assert len(matched) >= 990


def test_embedding_groups_query_keeps_min_id_per_group(spark, small_dir):
    groups = reference_groups(read_rows(small_dir, "embeddings"))
    expected = [(*row, row[0] == row[2]) for row in groups]
    assert to_multiset(embedding_groups(spark, small_dir)) == to_multiset(expected)
