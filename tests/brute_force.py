"""Brute-force reference graph algorithms. ``casts`` maps each movie to its cast members."""

from collections import Counter, defaultdict

import numpy as np


def group_cast_by_movie(edges, persons=None):
    casts = defaultdict(set)
    for person, movie, *_ in edges:
        if persons is None or person in persons:
            casts[movie].add(person)
    return dict(casts)


def co_stars(casts):
    adjacency = defaultdict(set)
    for members in casts.values():
        for person in members:
            adjacency[person] |= set(members) - {person}
    return adjacency


def bfs_distances(adjacency, source):
    distances, queue = {source: 0}, [source]
    for person in queue:
        for neighbor in adjacency[person].difference(distances):
            distances[neighbor] = distances[person] + 1
            queue.append(neighbor)
    return distances


def alternatives(names, casts):
    adjacency = co_stars(casts)
    candidate_movies = defaultdict(lambda: defaultdict(set))
    for target, name in names.items():
        for movie, members in casts.items():
            for candidate in members:
                shared_co_stars = adjacency[target] & (set(members) - {candidate})
                if name is not None and target not in members and shared_co_stars:
                    candidate_movies[name][names[candidate]].add(movie)
    rows = []
    for name, movies in candidate_movies.items():
        ranked = sorted(
            movies, key=lambda other: (-len(movies[other]), other is None, other)
        )
        rows += [
            (name, rank, other, len(movies[other]))
            for rank, other in enumerate(ranked[:5], 1)
        ]
    return rows


def collaborator_scores(casts, target, crews=None):
    """Score each candidate by the total weight of movies shared with the target's collaborators."""
    crews = defaultdict(set, crews or {})
    teams = {movie: set(members) | crews[movie] for movie, members in casts.items()}
    collaborators = {
        p for movie, members in casts.items() if target in members for p in teams[movie]
    }
    scores = Counter()
    for movie, members in casts.items():
        shared = collaborators & teams[movie] if target not in teams[movie] else set()
        for candidate in members if shared else ():
            weights = (
                2 if person in crews[movie] else 1 for person in shared - {candidate}
            )
            scores[candidate] += max(weights, default=0)
    return +scores


def known_cast(casts, target):
    """For each of the target's movies, count the co-stars each non-cast person has in its cast.

    Only movies without the target count as evidence of co-starring.
    """
    adjacency = co_stars(
        {movie: members for movie, members in casts.items() if target not in members}
    )
    return {
        movie: Counter(
            candidate
            for person in members
            for candidate in adjacency[person] - set(members)
        )
        for movie, members in casts.items()
        if target in members
    }


def top_ranked(scores, limit=5):
    """Return the top ``(rank, candidate)`` pairs by score, breaking ties by ascending candidate."""
    return list(
        enumerate(
            sorted(scores, key=lambda candidate: (-scores[candidate], candidate))[
                :limit
            ],
            1,
        )
    )


def components(persons, casts):
    adjacency = co_stars(casts)
    component_by_person = {
        person: bfs_distances(adjacency, person).keys() for person in persons
    }
    return [
        (
            person,
            min(component),
            len(component),
            sum(bool(component & set(cast)) for cast in casts.values()),
        )
        for person, component in component_by_person.items()
    ]


def separation(casts):
    adjacency = co_stars(casts)
    movie_counts = Counter(p for members in casts.values() for p in members)
    source = min(movie_counts, key=lambda person: (-movie_counts[person], person))
    distances = bfs_distances(adjacency, source)
    rows = []
    for person in movie_counts:
        parent = movie = None
        if distances.get(person):
            parent = min(
                neighbor
                for neighbor in adjacency[person]
                if distances[neighbor] == distances[person] - 1
            )
            movie = min(
                m for m, members in casts.items() if {person, parent} <= set(members)
            )
        rows.append((person, source, distances.get(person), parent, movie))
    return rows


def k_core(casts):
    edges = core_edges = {
        (person, movie) for movie, members in casts.items() for person in members
    }
    while True:
        movie_counts, cast_sizes = Counter(p for p, _ in core_edges), Counter(
            m for _, m in core_edges
        )
        next_edges = {
            (p, m) for p, m in core_edges if movie_counts[p] >= 3 and cast_sizes[m] >= 3
        }
        if next_edges == core_edges:
            totals = Counter(p for p, _ in edges)
            return [
                (p, total, movie_counts[p], movie_counts[p] > 0)
                for p, total in totals.items()
            ]
        core_edges = next_edges


def random_walk_scores(casts):
    """For each start node, return the probability that the random walk ends at each person."""
    persons = sorted({person for members in casts.values() for person in members})
    incidence = np.array(
        [[p in members for members in casts.values()] for p in persons], float
    )
    transition = (incidence / incidence.sum(1, keepdims=True)) @ (
        incidence / incidence.sum(0)
    ).T
    end_probs = (
        0.5 * transition @ np.linalg.inv(np.eye(len(persons)) - 0.5 * transition)
    )
    return {start: dict(zip(persons, row)) for start, row in zip(persons, end_probs)}


def valid_vectors(persons):
    return {
        person: np.array(vector)
        for person, _, vector in persons
        if vector and len(vector) == 32 and None not in vector
        if np.isfinite(vector).all() and any(vector)
    }


def imputed_embeddings(persons, casts):
    adjacency, vectors = co_stars(casts), valid_vectors(persons)
    missing, rows, iteration = (
        {person for person, _, _ in persons} - vectors.keys(),
        [],
        1,
    )
    while donors := {
        p: neighbors for p in missing if (neighbors := adjacency[p] & vectors.keys())
    }:
        means = {
            p: np.mean([vectors[n] for n in neighbors], axis=0)
            for p, neighbors in donors.items()
        }
        rows += [
            (p, iteration, len(donors[p]), mean.tolist()) for p, mean in means.items()
        ]
        vectors, missing, iteration = (
            vectors | means,
            missing - means.keys(),
            iteration + 1,
        )
    return rows + [(person, None, 0, None) for person in missing]
