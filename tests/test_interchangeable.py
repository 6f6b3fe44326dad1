"""Tests for the shuffle cost of comparing co-actor networks within a large cast."""

import itertools

from callsheet.operators.graph.interchangeable import find_interchangeable_actors
from callsheet.session import session_settings
from tests.support import to_multiset, make_cast_graph, shuffled_bytes


def test_co_actor_network_is_not_shuffled_once_per_pair(spark):
    pairs = list(itertools.combinations(range(150), 2))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_interchangeable_actors(make_cast_graph(spark, {1: range(150)}))
        assert to_multiset(result_df) == to_multiset(
            [(a, b, 148, 148 / 150) for a, b in pairs]
        )
    assert 0 < shuffled_bytes(result_df) < 400 * len(pairs)
