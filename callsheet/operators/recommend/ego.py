"""Ego networks: an actor's co-stars, grouped by movie title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsheet.model import Graph
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.recommend.targets import Names, find_targets


def ego_network(
    graph: Graph, names: Names | None = None, max_titles: int = 10
) -> DataFrame:
    """Return ``(actor_name, position, movie_title, co_actors)`` for each name's first titles.

    Titles are sorted in ascending order. Persons with the same name are merged, as are movies with
    the same title. ``co_actors`` is sorted and repeats a name once per co-appearance. Movies with
    only one actor are excluded.

    The ``max_titles`` limit is applied before joining casts, so the join output does not grow with
    an actor's movie count. Each cast is shuffled as one array, or as several salted slices for a
    hot movie, rather than as one row per pair.
    """
    persons = graph.persons.select(F.col("id").alias("person_id"), "name")
    titles = graph.movies.select(
        F.col("id").alias("movie_id"), F.col("title").alias("movie_title")
    )
    cast_graph = CastGraph.of(graph.acted_in).bare().with_persons(persons)
    targets = find_targets(graph.persons, names)
    roles = cast_graph.bare().ensembles().with_movies(titles).roles_of(targets)
    title_window = Window.partitionBy("actor_name").orderBy(
        F.asc_nulls_last("movie_title")
    )
    ranked_roles = roles.withColumn("position", F.dense_rank().over(title_window))
    hot_movies = cast_graph.hot_movies
    casts = (
        hot_movies.dealt(cast_graph.edges, "movie_id", ["person_id"])
        .groupBy("movie_id", *(["_slice"] if hot_movies else []))
        .agg(F.collect_list(F.struct("person_id", "name")).alias("cast"))
        .drop("_slice")
    )
    co_stars = F.filter(
        "cast", lambda member: member["person_id"] != F.col("target_id")
    )
    return (
        hot_movies.join(
            ranked_roles.where(F.col("position") <= max_titles),
            casts,
            "movie_id",
            ["target_id"],
        )
        .select(
            "actor_name", "position", "movie_title", co_stars["name"].alias("names")
        )
        .where(F.size("names") > 0)
        # Partition by name only, so that nesting titles per name later needs no extra shuffle.
        .repartition(hot_movies.tasks, "actor_name")
        .groupBy("actor_name", "position", "movie_title")
        .agg(
            F.sort_array(F.array_compact(F.flatten(F.collect_list("names")))).alias(
                "co_actors"
            )
        )
    )
