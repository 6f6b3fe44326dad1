"""Tests for the accuracy and shuffle size of network reach estimates."""

import random

import numpy as np
from callsheet.operators.graph.reach import estimate_network_reach
from tests.support import make_cast_graph, shuffled_bytes

_RANDOM = random.Random(3)
CASTS = {movie: {-(2**62), *_RANDOM.sample(range(900), 3)} for movie in range(1000)}


def test_total_shuffle_size_is_less_than_one_sketch_per_edge(spark):
    result_df = estimate_network_reach(make_cast_graph(spark, CASTS))
    rows = result_df.collect()
    assert all(abs(row.reach_3 - len(rows)) < 0.05 * len(rows) for row in rows)
    assert 0 < shuffled_bytes(result_df) < 1024 * 4 * len(CASTS)
