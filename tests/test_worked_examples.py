"""Query tests on a five-actor dataset, with all expected values calculated by hand.

Ann (1) is the only requested actor. The casts are::

    movie 10: 1 2 3      movie 11: 2 3 4      movie 12: 2 5      movie 13: 4 5

Person 9 directs movies 10 and 13.
"""

from datetime import datetime

import pytest

from callsheet.queries.listing import all_queries
from tests.support import to_multiset, casts_to_edges, write_tables

DAY = datetime(2025, 7, 1)
CASTS = {10: [1, 2, 3], 11: [2, 3, 4], 12: [2, 5], 13: [4, 5]}
VECTORS = {1: [1, 0], 2: [-1, 0], 3: [0, 2], 4: [3, 4], 5: [5, 0]}


def document(movie_id, cast, crew=(), fetched_at=DAY):
    credits = {
        "cast": [{"id": person, "character": character} for person, character in cast],
        "crew": [{"id": person, "job": job} for person, job in crew],
    }
    return movie_id, None, None, None, None, None, credits, fetched_at


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    crew_by_movie = {movie: [(9, "Director")] for movie in (10, 13)}
    batch_edges = [(3, 13), (3, 13), (1, 10), (6, 99), (None, 10)]
    tables = {
        "actor_requests": [(1, DAY, "alternatives", "Ann")],
        "graph_persons": [
            (p, "Ann" if p == 1 else "X", v + [0] * 30) for p, v in VECTORS.items()
        ],
        "graph_movies": list(zip(CASTS)),
        "graph_acted_in": [(*edge, "Part") for edge in casts_to_edges(CASTS)],
        "person_docs": [(1, "Ann", None, None, DAY)],
        "movie_docs": [
            document(
                movie, [(person, None) for person in cast], crew_by_movie.get(movie, ())
            )
            for movie, cast in CASTS.items()
        ],
        "movies_flattened": [
            (movie, None, None, None, DAY) for movie in (13, 14, None)
        ],
        "acted_in_edges": [
            (actor, "X", movie, "Part", DAY) for actor, movie in batch_edges
        ],
    }
    return write_tables(tmp_path_factory.mktemp("five"), tables)


def test_influence_pagerank_for_single_movie(spark, tmp_path):
    tables = {"movie_docs": [document(10, [(1, None)], [(9, "Director")])]}
    result_df = all_queries()["influence_pagerank"](
        spark, write_tables(tmp_path, tables)
    )
    # The movie's score m is 1.85 after one iteration, then becomes 0.405 + 0.7225 * m every two iterations.
    fixed_point = 0.405 / (1 - 0.7225)
    movie_score = fixed_point + (1.85 - fixed_point) * 0.7225**9
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 1.0, 0.15 + 0.85 * movie_score / 3),
            (9, 2.0, 0.15 + 1.7 * movie_score / 3),
        ]
    )
