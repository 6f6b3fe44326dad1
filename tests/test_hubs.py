"""Tests on a skewed graph with twenty overlapping hub actors and ten very large casts."""

import random

import numpy as np
import pytest
from callsheet.operators.recommend import weighted
from callsheet.operators.skew import HOT_KEY_ROWS
from callsheet.session import session_settings
from tests.support import make_cast_graph, casts_to_edges, make_df

HUBS, HUGE_CASTS = 20, 10


def generate_hub_casts(scale):
    """Generate casts whose hub degrees and large cast sizes grow with ``scale``.

    Hubs 0 and 1 always appear together in the regular-sized casts.
    """
    rng = random.Random(scale)
    non_hub_ids = range(HUBS, HUBS + 400 * scale)
    casts = {}
    for movie in range(HUGE_CASTS, 360 * scale):
        hubs = set(rng.sample(range(1, HUBS), rng.choice([0, 1, 1, 2, 3])))
        casts[movie] = (
            hubs | ({0} if 1 in hubs else set()) | set(rng.sample(non_hub_ids, 2))
        )
    for movie in range(HUGE_CASTS):
        casts[movie] = {movie % 4, *rng.sample(non_hub_ids, 25 * scale)}
    return casts


CASTS = generate_hub_casts(1)
PERSONS = sorted({person for members in CASTS.values() for person in members})
TARGETS = PERSONS[::3]
CREWS = {movie: {movie % 7, 15 + movie % 200} for movie in CASTS if movie % 3}


@pytest.fixture(autouse=True)
def small_hubs(spark):
    with session_settings(spark, {HOT_KEY_ROWS[0]: "12"}):
        yield


@pytest.fixture
def links(spark):
    rows = [(*edge, "ACTED_IN") for edge in casts_to_edges(CASTS)]
    rows += [(*edge, "DIRECTED") for edge in casts_to_edges(CREWS)]
    return make_df(spark, rows, "person_id bigint, movie_id bigint, rel_type string")


def test_detects_all_hubs_and_large_casts_as_hot_keys(spark):
    graph = make_cast_graph(spark, CASTS)
    assert graph.hot_persons.row_counts.keys() == set(range(HUBS))
    assert graph.hot_movies.row_counts.keys() == set(range(HUGE_CASTS))
