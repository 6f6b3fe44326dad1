"""Rank the actors that each director, writer and composer works with most often."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.credits import ACTED_IN
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.rows import top_k_per_key
from callsheet.operators.tally import BARRED, Tally, crowd


def _count_shared_movies(graph: CastGraph, crew_credits: DataFrame) -> Tally:
    """Count the movies that each crew ``query`` shares with each actor, excluding self-matches.

    The cast of a hot movie is scored as a group instead of being expanded per actor.
    """
    hot_graph, regular_graph = graph.split_casts()
    hot_credits, regular_credits = graph.hot_movies.split(crew_credits, "movie_id")
    cast_group = crowd("cast", "movie_id")
    return Tally(
        own=[
            regular_graph.cast_of(regular_credits).select(
                "query", "person_id", F.lit(1)
            ),
            crew_credits.select("query", "query.crew_id", F.lit(BARRED)).distinct(),
        ],
        holdings=[hot_credits.select("query", cast_group, F.lit(1))],
        offers=[hot_graph.edges.select("person_id", F.array(cast_group), F.lit(1))],
    )


def rank_crew_partnerships(links: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top actors by shared movie count for each crew member and edge type.

    ``links`` holds distinct ``(person_id, movie_id, rel_type)`` rows and should be cheap to read.
    """
    is_cast_credit = F.col("rel_type") == ACTED_IN
    graph = CastGraph.of(links).where(is_cast_credit).bare()
    crew_key = F.struct(F.col("person_id").alias("crew_id"), "rel_type").alias("query")
    crew_credits = links.where(~is_cast_credit).select(crew_key, "movie_id")
    counts = (
        _count_shared_movies(graph, crew_credits)
        .contenders(limit)
        .toDF("query", "actor_id", "shared_movies")
    )
    return (
        top_k_per_key(counts, ["query"], [F.desc("shared_movies"), "actor_id"], limit)
        .join(
            crew_credits.groupBy("query").agg(F.count("*").alias("crew_movies")),
            "query",
        )
        .select("query.*", "rank", "actor_id", "shared_movies", "crew_movies")
    )
