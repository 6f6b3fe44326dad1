"""Tests for the recommendation endpoints on small hand-checked graphs and on random graphs."""

import json

import pytest
from callsheet.operators.recommend.ego import ego_network
from callsheet.operators.recommend.spelling import suggest_name_corrections
from callsheet.operators.vectors.actors import find_similar_actors
from callsheet.queries.recommendations import random_walk_alternatives
from callsheet.queries.steps import result_envelope
from callsheet.sources import schemas
from tests import brute_force
from tests.support import (
    to_multiset,
    make_df,
    make_graph,
    read_rows,
)


@pytest.fixture(scope="module")
def graph(spark):
    named_vectors = [
        *[
            ("Ann", [1, 0]),
            ("Bob", [4, 3]),
            ("Cy", [3, 4]),
            ("Dee", [0, 1]),
            ("Eve", [-3, 4]),
        ],
        *[("Ann", None), ("Solo", [-1, 0]), (None, [24, 7]), ("Dee", [-7, 24])],
    ]
    persons = [
        (n, name, v and v + [0] * 30)
        for n, (name, v) in enumerate(named_vectors, start=1)
    ]
    titles = ["Alpha", "Alpha", "Beta", "Gamma", "Delta", "Alone"]
    casts = {
        10: [1, 2, 3],
        11: [1, 2, 8],
        12: [2, 3, 4],
        13: [2, 5, 9],
        14: [5, 6],
        15: [7],
    }
    return make_graph(spark, persons, list(enumerate(titles, start=10)), casts)


def names(spark, *values):
    return make_df(spark, [(value,) for value in values], "actor_name string")


def make_ranked_rows(name, *entries):
    return [(name, rank, *entry) for rank, entry in enumerate(entries, start=1)]


def test_ego_network_merges_duplicate_actor_names_and_titles(graph):
    expected = make_ranked_rows(
        "Ann", ("Alpha", ["Bob", "Bob", "Cy"]), ("Delta", ["Eve"])
    )
    assert to_multiset(ego_network(graph, "Ann")) == to_multiset(expected)


def test_max_titles_limits_titles_without_truncating_casts(graph):
    expected = make_ranked_rows("Bob", ("Alpha", ["Ann", "Ann", "Cy"]))
    assert to_multiset(ego_network(graph, "Bob", max_titles=1)) == to_multiset(expected)


def test_similar_actors_applies_top_k_before_name_filter(spark, graph):
    expected = make_ranked_rows(
        "Bob", ("Cy", 0.98), ("Ann", 0.9), ("Dee", 0.8), ("Dee", 0.676)
    )
    expected += make_ranked_rows(
        "Dee", ("Eve", 0.968), ("Cy", 0.9), ("Eve", 0.9), ("Bob", 0.8), ("Cy", 0.8)
    )
    assert to_multiset(
        find_similar_actors(graph.persons, names(spark, "Bob", "Dee"))
    ) == to_multiset(expected)


def test_name_correction_suggests_spelling_with_most_credits(spark):
    persons = [(1, "Zoë Marr"), (2, "ZOE MARR"), (3, ""), (4, None), (5, "Ann")]
    stored_graph = make_graph(spark, persons, [], {10: [1, 2], 11: [1]})
    variants = ["zoe marr", "  Zoë\u00a0 Marr\n", "Zoe\u0308 Marr"]
    requested_names = [*variants, "zoe marr", "ann", "ZOE MARR", "Zoë Mar", " ", None]
    requests = [(n, None, None, name) for n, name in enumerate(requested_names)]
    requests_df = make_df(spark, requests * 2, schemas.REQUESTS)
    expected = [
        (name, requested_names.count(name), "Zoë Marr") for name in variants
    ] + [("ann", 1, "Ann")]
    assert to_multiset(
        suggest_name_corrections(stored_graph, requests_df)
    ) == to_multiset(expected)


def assert_walk_scores_close(rows, targets, casts, tolerance):
    exact_scores = brute_force.random_walk_scores(casts)
    adjacency = brute_force.co_stars(casts)
    assert {row.target_id for row in rows} <= targets & exact_scores.keys()
    for target in targets & exact_scores.keys():
        ranked_rows = sorted(
            (row for row in rows if row.target_id == target), key=lambda row: row.rank
        )
        assert ranked_rows == sorted(
            ranked_rows, key=lambda row: (-row.score, row.candidate_id)
        )
        candidates = (
            brute_force.bfs_distances(adjacency, target).keys()
            - adjacency[target]
            - {target}
        )
        for row in ranked_rows:
            candidates.remove(row.candidate_id)
            assert (
                -1e-12
                <= exact_scores[target][row.candidate_id] - row.score
                <= tolerance
            )
        cutoff_score = ranked_rows[-1].score if len(ranked_rows) == 5 else 0
        assert all(
            exact_scores[target][omitted] <= cutoff_score + tolerance
            for omitted in candidates
        )


def test_random_walk_scores_are_within_tolerance(spark, odd_dir):
    requested_names = {name for *_, name in read_rows(odd_dir, "actor_requests")} - {
        None
    }
    targets = {
        p
        for p, name, _ in read_rows(odd_dir, "graph_persons")
        if name in requested_names
    }
    casts = brute_force.group_cast_by_movie(read_rows(odd_dir, "graph_acted_in"))
    rows = random_walk_alternatives(spark, odd_dir).collect()
    assert_walk_scores_close(rows, targets, casts, tolerance=0.0003)
