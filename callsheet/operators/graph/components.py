"""Connected components using iterative graph contraction."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import (
    materialize,
    materialize_and_count,
    release_materialized,
)


def _select_leaders(graph: CastGraph, seed: int) -> DataFrame:
    """Return ``(person_id, leader_id)``, the highest-priority cast member in each person's movies.

    Priority is ordered first by the log of the degree, so that a hub absorbs its neighbours at
    once, then by a seeded hash, so that a chain shrinks by a constant fraction in every iteration.
    """
    log_degree = F.floor(F.log2("movie_count"))
    priority = F.struct(log_degree, F.xxhash64("person_id", F.lit(seed)), "person_id")
    priorities = graph.movie_counts().select("person_id", priority.alias("standing"))
    max_priority = F.max("standing").alias("standing")
    per_movie = (
        graph.with_persons(priorities).edges.groupBy("movie_id").agg(max_priority)
    )
    per_person = (
        graph.with_movies(per_movie).edges.groupBy("person_id").agg(max_priority)
    )
    return per_person.select(
        "person_id", F.col("standing.person_id").alias("leader_id")
    )


def _contract_components(graph: CastGraph) -> DataFrame:
    """Return ``(person_id, leader_id)`` for persons with edges, with one leader per component.

    Each iteration merges persons into their leaders and drops movies left with a single member, so
    the number of iterations is logarithmic rather than linear in a component's diameter.
    The retained leader mappings shrink geometrically.
    """
    leader_mappings, to_release = [], []
    for seed in itertools.count():
        leaders = materialize(_select_leaders(graph, seed))
        leader_mappings.append(leaders)
        merged_edges = (
            graph.with_persons(leaders).edges.select("leader_id", "movie_id").distinct()
        )
        contracted = graph.with_edges(
            merged_edges.withColumnRenamed("leader_id", "person_id")
        )
        edges, edge_count = materialize_and_count(contracted.ensembles().edges)
        release_materialized(*to_release)
        to_release = [edges]
        if edge_count == 0:
            break
        graph = CastGraph.for_lookups(edges)

    final_leaders = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        leader_lookup = final_leaders.toDF("leader_id", "final_id")
        final_leaders = salted_join(
            leaders, leader_lookup, "leader_id", ["person_id"], "left"
        ).select("person_id", F.coalesce("final_id", "leader_id").alias("leader_id"))
    return final_leaders


def connected_components(graph: CastGraph, persons: DataFrame) -> DataFrame:
    """Return each person's component, with its person and movie counts.

    A component is identified by its smallest person id.
    """
    graph = graph.bare().within(persons)
    # Attribute each movie to its cast member with the smallest id, so that it is counted once.
    attributed_movie_counts = (
        graph.edges.groupBy("movie_id")
        .agg(F.min("person_id").alias("person_id"))
        .groupBy("person_id")
        .agg(F.count("*").alias("movies"))
    )
    members = materialize(
        persons.select(F.col("id").alias("person_id"))
        .join(_contract_components(graph), "person_id", "left")
        .join(attributed_movie_counts, "person_id", "left")
        .withColumn("leader_id", F.coalesce("leader_id", "person_id"))
    )
    components = members.groupBy("leader_id").agg(
        F.min("person_id").alias("component_id"),
        F.count("*").alias("component_persons"),
        F.zeroifnull(F.sum("movies")).alias("component_movies"),
    )
    return salted_join(members, components, "leader_id", ["person_id"]).drop(
        "leader_id", "movies"
    )
