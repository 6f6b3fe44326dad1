"""Replacement scores weighted by crew links or embedding similarity, keyed by ``target_id``."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.functions.credits import ACTED_IN, CAST_WEIGHT, CREW_WEIGHT
from callsheet.functions.vectors import similarity, l2_normalize
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.recommend import linked_movies
from callsheet.operators.recommend.blocked_scores import blocked_scores
from callsheet.operators.recommend.ranking import (
    RECOMMENDATIONS,
    best_candidates,
    with_facts,
)
from callsheet.operators.recommend.shared_scores import find_links
from callsheet.operators.skew import salted_join
from callsheet.operators.tally import Merit, Tally
from callsheet.sources.scratch import materialize, materialize_and_count


def recommend_by_collaborators(
    links: DataFrame, targets: DataFrame, limit: int = RECOMMENDATIONS
) -> DataFrame:
    """Rank candidates by shared co-stars and key crew, using the credit link weights.

    Each movie without the target adds to each of its actors' scores the maximum weight that any
    other collaborator of the target has on it: the cast weight for any link, or the higher crew
    weight for a crew link.
    """
    is_cast = F.col("rel_type") == ACTED_IN
    credits = links.groupBy("person_id", "movie_id").agg(
        F.bool_or(is_cast).alias("in_cast"), F.bool_or(~is_cast).alias("in_crew")
    )
    graph = CastGraph.of(materialize(credits))
    appearances = linked_movies.appearances(graph.where(F.col("in_cast")))
    queries, query_count = materialize_and_count(
        linked_movies.each_on_their_own(targets)
    )

    def count_linked_movies(link_condition: Column | bool) -> Tally:
        matched_links = find_links(
            graph, queries, query_count, meets=F.col("in_cast"), links=link_condition
        )
        return matched_links.tally(matched_links.movies, appearances)

    crew_points = round(CREW_WEIGHT / CAST_WEIGHT)
    if graph.hot_movies:
        any_link_counts, crew_link_counts = run_concurrently(
            links.sparkSession,
            partial(count_linked_movies, True),
            partial(count_linked_movies, F.col("in_crew")),
        )
        scores = any_link_counts.plus(
            crew_link_counts, times=crew_points - 1
        ).contenders(limit)
    else:
        points = F.when(F.col("in_crew"), crew_points).otherwise(1)
        scores = blocked_scores(
            graph, queries, appearances, limit, meets=F.col("in_cast"), points=points
        )
    scored = scores.toDF("target_id", "candidate_id", "score")
    return best_candidates(
        scored.withColumn("score", F.col("score") * CAST_WEIGHT), "score", limit
    )


def _weight_by_similarity(
    scores: np.ndarray, unit_vectors: np.ndarray, own: np.ndarray
) -> np.ndarray:
    return scores * (1 + np.einsum("ij,j->i", unit_vectors, own))


def recommend_by_graph_and_vectors(
    graph: CastGraph,
    vectors: DataFrame,
    targets: DataFrame,
    limit: int = RECOMMENDATIONS,
) -> DataFrame:
    """Rank by graph score times embedding similarity, among persons in ``(id, embedding)``.

    A hub's network is scored in blocks of vectors to avoid one row per target and member. The
    remaining candidates are pruned using the fact that similarity is at most 1: the lowest weighted
    score among the top candidates by graph score is a threshold, and candidates whose graph score
    is below it are dropped before the embedding join.
    """
    graph = graph.bare()
    embedded_ids = vectors.select(F.col("id").alias("person_id"))
    targets = targets.join(embedded_ids.toDF("target_id"), "target_id", "left_semi")
    appearances = linked_movies.appearances(
        graph.with_persons(embedded_ids, "left_semi")
    )
    queries = linked_movies.each_on_their_own(targets)
    scorer = Merit(
        vectors.select("id", l2_normalize(F.col("embedding"))), _weight_by_similarity
    )
    if graph.hot_movies:
        links = find_links(graph, *materialize_and_count(queries))
        scores = links.tally(links.movies, appearances).contenders(limit, scorer)
    else:
        scores = blocked_scores(graph, queries, appearances, limit, scorer)
    scores = materialize(scores.toDF("target_id", "candidate_id", "graph_score"))

    def add_weighted_score(pairs: DataFrame) -> DataFrame:
        vector_score = similarity(
            F.col("target_embedding"), F.col("candidate_embedding")
        )
        return (
            with_facts(graph, pairs, vectors)
            .select(
                "target_id",
                "candidate_id",
                "graph_score",
                vector_score.alias("vector_score"),
            )
            .withColumn("score", F.col("graph_score") * F.col("vector_score"))
        )

    top_by_graph_score = add_weighted_score(
        best_candidates(scores, "graph_score", limit)
    )
    thresholds = top_by_graph_score.groupBy("target_id").agg(
        F.floor(F.min("score")).alias("floor")
    )
    candidates = salted_join(scores, thresholds, "target_id", ["candidate_id"])
    candidates = candidates.where(F.col("graph_score") >= F.col("floor"))
    return best_candidates(add_weighted_score(candidates), "score", limit)
