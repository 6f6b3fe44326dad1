"""Impute missing embeddings by averaging the embeddings of each person's co-stars."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.vectors import (
    divide_vector,
    embedding_validation_error,
    vector_sum,
)
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.co_stars import CoStarNetwork
from callsheet.operators.vectors.actors import filter_valid_embeddings
from callsheet.sources.scratch import materialize, materialize_and_count


def _sum_neighbour_embeddings(
    network: CoStarNetwork, pairs: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Return partial sums ``(person_id, embedding, sources)`` over co-stars in ``frontier``."""
    frontier = frontier.select("person_id", "embedding", F.lit(1).alias("sources"))
    pair_embeddings = network.graph.hot_persons.join(
        pairs,
        frontier.withColumnRenamed("person_id", "co_star_id"),
        "co_star_id",
        ["person_id"],
    )
    home_sums = (
        frontier.join(network.homes, "person_id")
        .groupBy("home_id")
        .agg(vector_sum("embedding").alias("embedding"), F.count("*").alias("sources"))
    )
    return pair_embeddings.select(frontier.columns).union(
        network.residents(home_sums).select(frontier.columns)
    )


def impute_embeddings(graph: CastGraph, persons: DataFrame) -> DataFrame:
    """Return ``(person_id, fill_round, sources, embedding)`` for persons with no valid embedding.

    Embeddings propagate breadth-first until no new person is reached. Each person gets the mean of
    their co-stars in the previous frontier; a co-star in an earlier frontier would have reached
    them in an earlier round.
    """
    network = CoStarNetwork.of(graph.within(persons))
    missing_df = persons.where(
        embedding_validation_error(F.col("embedding")).isNotNull()
    )
    missing_df = missing_df.select(F.col("id").alias("person_id"))
    pairs = materialize(network.outside_pairs(missing_df).drop("co_star_home"))
    frontiers = [
        filter_valid_embeddings(persons).select(
            F.col("id").alias("person_id"), F.col("embedding").cast("array<double>")
        )
    ]
    frontier_size = True
    while frontier_size:
        # Any visited co-star of the current frontier is in one of the last two frontiers.
        visited = reduce(
            DataFrame.union, (df.select("person_id") for df in frontiers[-2:])
        )
        next_frontier, frontier_size = materialize_and_count(
            _sum_neighbour_embeddings(network, pairs, frontiers[-1])
            .groupBy("person_id")
            .agg(
                F.sum("sources").alias("sources"),
                vector_sum("embedding").alias("total"),
            )
            .join(visited, "person_id", "left_anti")
            .select(
                "person_id",
                F.lit(len(frontiers)).alias("fill_round"),
                "sources",
                divide_vector(F.col("total"), F.col("sources")).alias("embedding"),
            )
        )
        frontiers.append(next_frontier)
    imputed_df = reduce(DataFrame.union, frontiers[1:])
    return missing_df.join(imputed_df, "person_id", "left").fillna({"sources": 0})
