"""PageRank on the weighted graph of persons and movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.sources.scratch import materialize, release_materialized

_ITERATIONS_PER_PLAN = 10


def influence(
    graph: CastGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each person's total ``link_weight`` and PageRank, scaled to a mean of 1 per node.

    In a bipartite graph, person ranks depend only on the previous movie ranks, and vice versa.
    Each iteration therefore computes only the side that the final result depends on.
    """
    link_weight = F.sum("weight").alias("link_weight")
    updated_rank = (1 - damping) + damping * F.sum(F.col("weight") * F.col("share"))

    node_key = "movie_id" if iterations % 2 else "person_id"
    ranks = graph.edges.groupBy(node_key).agg(
        link_weight, F.lit(1.0).alias("influence")
    )
    checkpoint = ranks
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            ranks = materialize(ranks)
            release_materialized(checkpoint)
            checkpoint = ranks
        shares = ranks.select(
            node_key, (F.col("influence") / F.col("link_weight")).alias("share")
        )
        if node_key == "person_id":
            contributions = graph.with_persons(shares)
            node_key = "movie_id"
        else:
            contributions = graph.with_movies(shares)
            node_key = "person_id"
        ranks = contributions.edges.groupBy(node_key).agg(
            link_weight, updated_rank.alias("influence")
        )
    return ranks
