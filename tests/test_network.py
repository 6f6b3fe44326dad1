"""Tests comparing iterative and approximate graph algorithms with brute-force implementations."""

import itertools
from collections import Counter

import pytest
from callsheet.operators.graph.communities import detect_communities
from callsheet.operators.graph.components import connected_components
from callsheet.operators.graph.core import core_membership
from callsheet.operators.graph.interchangeable import find_interchangeable_actors
from callsheet.operators.graph.separation import degrees_of_separation
from callsheet.queries import network, vectors
from callsheet.session import session_settings
from tests import brute_force
from tests.odd_catalogue import generate_skewed_casts
from tests.support import to_multiset, make_cast_graph, read_rows, recorded_writes


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(request.param)


def read_casts(data_dir, person_ids=None):
    return brute_force.group_cast_by_movie(
        read_rows(data_dir, "graph_acted_in"), person_ids
    )


def test_connected_components_match_brute_force(spark, data_dir):
    person_ids = {person for person, *_ in read_rows(data_dir, "graph_persons")}
    expected = brute_force.components(person_ids, read_casts(data_dir, person_ids))
    assert to_multiset(network.graph_components(spark, data_dir)) == to_multiset(
        expected
    )


def test_long_chain_forms_single_component(spark):
    chain = make_cast_graph(spark, {movie: [movie, movie + 1] for movie in range(400)})
    result_df = connected_components(chain, spark.range(402))
    assert to_multiset(result_df) == to_multiset(
        [(n, 0, 401, 400) for n in range(401)] + [(401, 401, 1, 0)]
    )


def test_degrees_of_separation_match_brute_force(spark, data_dir):
    expected = brute_force.separation(read_casts(data_dir))
    assert to_multiset(network.degrees_of_separation(spark, data_dir)) == to_multiset(
        expected
    )


def test_degrees_of_separation_from_given_source_traverse_entire_chain(spark):
    chain = make_cast_graph(spark, {movie: [movie, movie + 1] for movie in range(12)})
    result_df = degrees_of_separation(chain, source_id=0).select(
        "person_id", "distance"
    )
    assert to_multiset(result_df) == to_multiset([(n, n) for n in range(13)])


def test_k_core_matches_brute_force(spark, data_dir):
    expected = brute_force.k_core(read_casts(data_dir))
    assert to_multiset(network.dense_cast_core(spark, data_dir)) == to_multiset(
        expected
    )


def test_k_core_node_removals_cascade(spark):
    casts = {movie: {movie, movie + 1, movie + 2} for movie in range(20)}
    casts |= {movie: {100, 101, 102} for movie in (100, 101, 102)}
    with recorded_writes() as writes:
        members_df = (
            core_membership(make_cast_graph(spark, casts))
            .where("in_core")
            .select("person_id")
        )
    assert to_multiset(members_df) == to_multiset([(100,), (101,), (102,)])
    (removed_node_count,) = [write.rows for write in writes if write.path.exists()]
    assert len(writes) > 4 and removed_node_count <= 22 + 20


def test_community_detection_retains_only_last_iteration_table(spark):
    with recorded_writes() as writes:
        result_df = detect_communities(
            make_cast_graph(spark, {1: [1, 2], 2: [3]}), iterations=4
        )
    assert [write.path.exists() for write in writes] == [False, False, False, True]
    assert result_df.count() == 3


def test_propagated_embeddings_match_brute_force(spark, data_dir):
    persons = read_rows(data_dir, "graph_persons")
    casts = read_casts(data_dir, {person for person, *_ in persons})
    expected = sorted(brute_force.imputed_embeddings(persons, casts))
    actual = sorted(vectors.propagate_embeddings(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, (*_, mean) in zip(actual, expected):
        assert row.embedding == (mean and pytest.approx(mean))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_reach_is_exact_for_one_hop_and_within_tolerance_for_multiple_hops(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    adjacency = brute_force.co_stars(read_casts(data_dir))
    rows = network.network_reach_approx(spark, data_dir).collect()
    assert {row.person_id: row.reach_1 for row in rows} == {
        p: len(c) for p, c in adjacency.items()
    }
    outlier_count = 0
    for person, *reach in rows:
        assert reach == sorted(reach) and (reach[0] > 0 or reach[2] == 0)
        distances = brute_force.bfs_distances(adjacency, person).values()
        for hops in (2, 3):
            exact_reach = sum(0 < distance <= hops for distance in distances)
            outlier_count += abs(reach[hops - 1] - exact_reach) > max(
                2, 0.1 * exact_reach
            )
    assert outlier_count <= 0.02 * len(rows)


@pytest.mark.parametrize("max_array_network", [0, 20, 1000])
def test_jaccard_similarity_matches_brute_force_for_array_and_count_strategies(
    spark, hot_keys, max_array_network
):
    _, casts = generate_skewed_casts(5)
    adjacency = brute_force.co_stars(casts)
    expected = [
        (a, b, shared_count, jaccard)
        for a, b in itertools.combinations(sorted(adjacency), 2)
        if (shared_count := len(adjacency[a] & adjacency[b]))
        if (jaccard := shared_count / len(adjacency[a] | adjacency[b])) >= 0.2
    ]
    result_df = find_interchangeable_actors(
        make_cast_graph(spark, casts), 0.2, max_array_network
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_label_propagation_matches_brute_force_with_hot_keys_and_small_batches(
    spark, hot_keys
):
    casts = {
        movie: {-(movie % 2), 1 + movie % 17, 20 + movie * 3 % 31}
        for movie in range(40)
    }
    casts[40] = {99}
    labels = {person: person for cast in casts.values() for person in cast}
    for _ in range(3):
        votes = {person: Counter([label]) for person, label in labels.items()}
        for cast in casts.values():
            for person, co_star in itertools.permutations(cast, 2):
                votes[person][labels[co_star]] += 1
        labels = {
            person: max(sorted(counts), key=counts.get)
            for person, counts in votes.items()
        }
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    with session_settings(spark, small_batch_conf), recorded_writes() as writes:
        result_df = detect_communities(make_cast_graph(spark, casts), iterations=3)
    assert to_multiset(result_df.drop("community_size")) == to_multiset(labels.items())
    assert all(write.plan.count("Join") == 1 for write in writes)
