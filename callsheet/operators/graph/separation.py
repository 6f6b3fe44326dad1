"""Degrees of separation between actors, computed by breadth-first search over co-stars."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.sources.scratch import materialize_and_count


def find_most_prolific_actor(graph: CastGraph) -> int | None:
    """Return the id of the person with the most movies (lowest id on ties), or None if empty."""
    top_row = graph.movie_counts().orderBy(F.desc("movie_count"), "person_id").first()
    return top_row["person_id"] if top_row else None


def _expand_frontier(graph: CastGraph, frontier: DataFrame) -> DataFrame:
    """Return everyone sharing a movie with the frontier, with the lowest predecessor and movie ids.

    Aggregating to one predecessor per movie first keeps the step linear in the cast size.
    """
    predecessors = (
        graph.with_persons(frontier.select("person_id"), "left_semi")
        .edges.groupBy("movie_id")
        .agg(F.min("person_id").alias("via_person_id"))
    )
    via = F.struct("via_person_id", F.col("movie_id").alias("via_movie_id"))
    reached = (
        graph.with_movies(predecessors)
        .edges.groupBy("person_id")
        .agg(F.min(via).alias("via"))
    )
    return reached.select("person_id", "via.*")


def degrees_of_separation(graph: CastGraph, source_id: int | None = None) -> DataFrame:
    """Return each person's distance from the source, and the co-star and movie one hop closer.

    The source defaults to the most prolific actor. These columns are null for unreachable persons.
    """
    graph = graph.bare()
    source = F.lit(
        find_most_prolific_actor(graph) if source_id is None else source_id
    ).cast("bigint")
    all_persons = graph.edges.select("person_id").distinct()
    null_id = F.lit(None).cast("bigint")
    initial_columns = {
        "via_person_id": null_id,
        "via_movie_id": null_id,
        "distance": F.lit(0),
    }
    levels = [
        all_persons.where(F.col("person_id") == source).withColumns(initial_columns)
    ]
    while True:
        # A visited neighbour of the frontier can only be in the current or the previous level.
        visited = reduce(DataFrame.union, levels[-2:]).select("person_id")
        unvisited = _expand_frontier(graph, levels[-1]).join(
            visited, "person_id", "left_anti"
        )
        frontier, frontier_size = materialize_and_count(
            unvisited.withColumn("distance", F.lit(len(levels)))
        )
        if frontier_size == 0:
            break
        levels.append(frontier)
    return all_persons.join(
        reduce(DataFrame.union, levels), "person_id", "left"
    ).select(
        "person_id",
        source.alias("source_id"),
        "distance",
        "via_person_id",
        "via_movie_id",
    )
