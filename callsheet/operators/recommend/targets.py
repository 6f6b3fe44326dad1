"""Resolve requested actor names to persons by exact match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.model import Graph
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.co_stars import CoStarNetwork, dated
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import materialize

# A single name, or a DataFrame with an ``actor_name`` column.
Names = str | DataFrame


def distinct_names(spark: SparkSession, names: Names) -> DataFrame:
    """Return the distinct non-null ``actor_name`` values requested."""
    if isinstance(names, str):
        return spark.range(1, numPartitions=1).select(F.lit(names).alias("actor_name"))
    return names.select("actor_name").dropna().distinct()


def find_targets(persons: DataFrame, names: Names | None) -> DataFrame:
    """Return ``(actor_name, target_id)`` for persons matching ``names`` (any name if None)."""
    all_targets = persons.select(
        F.col("name").alias("actor_name"), F.col("id").alias("target_id")
    )
    if names is None:
        return all_targets.dropna()
    requested_names = distinct_names(persons.sparkSession, names)
    return salted_join(
        all_targets.dropna(), requested_names, "actor_name", ["target_id"], "left_semi"
    )


def get_actor_profiles(graph: Graph, names: Names) -> DataFrame:
    """Return each person with a requested name, with career stats to disambiguate shared names."""
    targets = find_targets(graph.persons, names).withColumnRenamed(
        "target_id", "person_id"
    )
    targets = materialize(targets)
    person_ids = targets.select("person_id")
    cast_graph = CastGraph.of(graph.acted_in).bare()
    career_stats = (
        dated(cast_graph.with_persons(person_ids, "left_semi"), graph.movies)
        .edges.groupBy("person_id")
        .agg(
            F.count("*").alias("movie_count"),
            F.min("released_on").alias("first_release"),
            F.max("released_on").alias("last_release"),
        )
    )
    namesake_counts = targets.groupBy("actor_name").agg(
        (F.count("*") - 1).alias("namesakes")
    )
    return (
        salted_join(targets, namesake_counts, "actor_name", ["person_id"])
        .join(career_stats, "person_id", "left")
        .join(CoStarNetwork.of(cast_graph).sizes(person_ids), "person_id", "left")
        .fillna({"movie_count": 0, "co_star_count": 0})
        .select(
            "person_id",
            "actor_name",
            "namesakes",
            "movie_count",
            "co_star_count",
            "first_release",
            "last_release",
        )
    )
