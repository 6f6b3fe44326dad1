"""Build graph updates from a loader batch, deduplicated by key and free of dangling edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.model import LoaderBatch
from callsheet.operators.rows import deduplicate_by_min
from callsheet.operators.skew import HotKeys

NODE_KEY = ["id"]
EDGE_KEY = ["person_id", "movie_id"]


def build_movie_nodes(batch: LoaderBatch) -> DataFrame:
    """Return the batch's movie nodes, deduplicated by keeping the minimum row for each id."""
    movies = batch.movies.select("id", "title", "release_date", "popularity")
    return deduplicate_by_min(movies.dropna(subset=NODE_KEY), NODE_KEY)


def build_person_nodes(batch: LoaderBatch) -> DataFrame:
    """Return one person node per actor in the batch, keeping the minimum name."""
    return (
        batch.edges.where(F.col("actor_id").isNotNull())
        .groupBy(F.col("actor_id").alias("id"))
        .agg(F.min("actor_name").alias("name"))
    )


def build_edges(batch: LoaderBatch) -> DataFrame:
    """Return one edge per person and movie in the batch, keeping the minimum character name."""
    return (
        batch.edges.dropna(subset=["actor_id", "movie_id"])
        .groupBy(F.col("actor_id").alias("person_id"), "movie_id")
        .agg(F.min("character_name").alias("character_name"))
    )


def get_submitted_edges(batch: LoaderBatch) -> DataFrame:
    """Return the ``row_count`` per ``(actor_id, movie_id, character_name)``, including nulls."""
    grouped_edges = batch.edges.groupBy("actor_id", "movie_id", "character_name")
    return grouped_edges.agg(F.count("*").alias("row_count"))


def known_movies(batch: LoaderBatch, stored_movies: DataFrame) -> DataFrame:
    """Return every ``movie_id`` that the graph will contain after the batch's nodes are merged."""
    ids = stored_movies.select("id").union(batch.movies.select("id"))
    return ids.dropna().distinct().withColumnRenamed("id", "movie_id")


def get_accepted_edges(batch: LoaderBatch, stored_movies: DataFrame) -> DataFrame:
    """Return the batch's edges that reference a known movie.

    Persons need no check, because the batch creates their nodes from the same edges.
    """
    hot_movies = HotKeys.for_lookups(batch.edges, "movie_id")
    movie_ids = known_movies(batch, stored_movies)
    return hot_movies.join(
        build_edges(batch), movie_ids, "movie_id", ["person_id"], "left_semi"
    )
