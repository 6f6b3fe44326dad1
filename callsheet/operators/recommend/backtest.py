"""Backtest the recommenders by checking whether actors later work with the listed candidates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.model import Graph
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.co_stars import dated
from callsheet.operators.recommend.alternatives import alternatives_by_id
from callsheet.operators.recommend.ranking import RECOMMENDATIONS, best_candidates
from callsheet.operators.recommend.targets import Names, find_targets
from callsheet.operators.rows import union_all
from callsheet.operators.skew import salted_join
from callsheet.operators.vectors.actors import find_nearest_persons
from callsheet.sources.scratch import materialize

_PAIR_KEY = ["target_id", "candidate_id"]


def _top_candidates_excluding_target(scored: DataFrame, limit: int) -> DataFrame:
    return best_candidates(
        scored.drop("rank").where("candidate_id != target_id"), "score", limit
    )


def _popularity_baseline(
    movie_counts: DataFrame, targets: DataFrame, limit: int
) -> DataFrame:
    """Pair every target with the ``limit`` persons who have the most movies."""
    top_persons = movie_counts.orderBy(F.desc("movie_count"), "person_id").take(limit)
    top_ids = F.lit([row.person_id for row in top_persons]).cast("array<bigint>")
    candidates = targets.select(
        "target_id", F.posexplode(top_ids).alias("place", "candidate_id")
    )
    return candidates.withColumn("score", -F.col("place"))


def _filter_co_star_pairs(graph: CastGraph, pairs: DataFrame) -> DataFrame:
    """Return the pairs that share a movie, joining on the target's movies to avoid cast fan-out."""
    appearances = graph.edges.withColumnRenamed("person_id", "candidate_id")
    roles = graph.roles_of(pairs)
    shared_movies = salted_join(
        roles, appearances, ["candidate_id", "movie_id"], ["target_id"]
    )
    return shared_movies.select(_PAIR_KEY).distinct()


def backtest(
    graph: Graph, names: Names, cutoff: date, limit: int = RECOMMENDATIONS
) -> DataFrame:
    """Recommend from movies released before the cutoff and evaluate on the remaining movies.

    Returns ``(method, target_id, listed, hits, first_hit_rank)``. The methods are ``graph`` (shared
    co-stars), ``vector`` (stored embeddings) and ``baseline`` (most credits). Targets are the named
    persons with movies on both sides of the cutoff. A hit is a recommended person who acts with the
    target on or after the cutoff. Movies without a valid release date are excluded.
    """
    cast_graph = dated(CastGraph.of(graph.acted_in), graph.movies).materialized()
    is_past = F.col("released_on") < cutoff
    past = cast_graph.where(is_past).bare()
    future = cast_graph.where(~is_past).bare()
    movie_counts = materialize(past.movie_counts())
    eligible = (
        movie_counts.join(future.movie_counts(), "person_id")
        .select("person_id")
        .toDF("target_id")
    )
    targets = materialize(
        eligible.join(find_targets(graph.persons, names), "target_id", "left_semi")
    )
    past_persons = graph.persons.join(
        movie_counts.toDF("id", "movie_count"), "id", "left_semi"
    )
    methods = {
        "graph": lambda: alternatives_by_id(past, targets, limit),
        "vector": lambda: _top_candidates_excluding_target(
            find_nearest_persons(past_persons, targets, limit + 1), limit
        ),
        "baseline": lambda: _top_candidates_excluding_target(
            _popularity_baseline(movie_counts, targets, limit + 1), limit
        ),
    }
    rankings = zip(methods, run_concurrently(targets.sparkSession, *methods.values()))
    recommendations = materialize(
        union_all(
            df.select(F.lit(name).alias("method"), *_PAIR_KEY, "rank")
            for name, df in rankings
        )
    )
    hits = _filter_co_star_pairs(
        future, recommendations.select(_PAIR_KEY).distinct()
    ).withColumn("hit", F.lit(True))
    return (
        recommendations.join(hits, _PAIR_KEY, "left")
        .unionByName(
            targets.withColumn("method", F.explode(F.lit(list(methods)))), True
        )
        .groupBy("method", "target_id")
        .agg(
            F.count("rank").cast("int").alias("listed"),
            F.count("hit").cast("int").alias("hits"),
            F.min(F.when(F.col("hit"), F.col("rank"))).alias("first_hit_rank"),
        )
    )


def summarize_backtest(results: DataFrame) -> DataFrame:
    """Return coverage (``answered``) and hit rate (``with_hit``) per :func:`backtest` method."""
    return results.groupBy("method").agg(
        F.avg(F.sign("listed")).alias("answered"),
        F.avg(F.sign("hits")).alias("with_hit"),
    )
