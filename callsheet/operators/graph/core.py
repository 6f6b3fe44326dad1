"""Bipartite k-core extraction by iteratively removing low-degree persons and movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.sources.parquet import create_empty_table
from callsheet.sources.scratch import materialize_and_count, release_materialized


def _remove_nodes(graph: CastGraph, nodes: DataFrame) -> CastGraph:
    persons, movies = (nodes.select(key).dropna() for key in ("person_id", "movie_id"))
    return graph.with_persons(persons, "left_anti").with_movies(movies, "left_anti")


def _find_low_degree_nodes(
    graph: CastGraph, min_movies: int, min_cast: int
) -> DataFrame:
    """Return persons below ``min_movies``, and movies below ``min_cast`` without those persons."""
    persons = (
        graph.movie_counts()
        .where(F.col("movie_count") < min_movies)
        .select("person_id")
    )
    cast_sizes = graph.with_persons(persons, "left_anti").cast_sizes()
    movies = cast_sizes.where(F.col("cast_size") < min_cast).select("movie_id")
    return persons.unionByName(movies, allowMissingColumns=True)


def extract_core_graph(
    graph: CastGraph, min_movies: int = 3, min_cast: int = 3
) -> CastGraph:
    """Return the largest subgraph in which every person and movie meets its minimum degree.

    The edges are never rewritten. Each iteration materializes only the nodes removed so far.
    """
    graph = graph.bare()
    removed = create_empty_table(
        graph.edges.sparkSession, "person_id long, movie_id long"
    )
    count = 0
    while True:
        low_degree_nodes = _find_low_degree_nodes(
            _remove_nodes(graph, removed), min_movies, min_cast
        )
        previous_removed, previous_count = removed, count
        removed, count = materialize_and_count(previous_removed.union(low_degree_nodes))
        release_materialized(previous_removed)
        if count == previous_count:
            return _remove_nodes(graph, removed)


def core_membership(
    graph: CastGraph, min_movies: int = 3, min_cast: int = 3
) -> DataFrame:
    """Return each person's total movie count, core movie count and ``in_core`` flag."""
    core_counts = extract_core_graph(graph, min_movies, min_cast).movie_counts()
    return (
        graph.movie_counts()
        .join(
            core_counts.withColumnRenamed("movie_count", "core_movies"),
            "person_id",
            "left",
        )
        .fillna({"core_movies": 0})
        .withColumn("in_core", F.col("core_movies") > 0)
    )
