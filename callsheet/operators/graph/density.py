"""Local clustering coefficient of the co-star network, from per-person triangle counts.

Each person's largest cast is assigned as their home cast. Triangles with two or three vertices in
the same home cast are derived from counts. Only those spanning three home casts are enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.co_stars import CoStarNetwork
from callsheet.operators.skew import HotKeys, salted_join
from callsheet.sources.scratch import materialize


def _count_pairs(count: Column) -> Column:
    return F.shiftright(count * (count - 1), 1)


def _density_count_columns(
    person_col: str, co_stars: Column | int, linked_pairs: Column | int
) -> list[Column]:
    return [
        F.col(person_col).alias("person_id"),
        F.lit(co_stars).alias("co_stars"),
        F.lit(linked_pairs).alias("linked_pairs"),
    ]


def _count_cross_home_triangles(pairs: DataFrame) -> DataFrame:
    """Count the triangles spanning three home casts, emitting one row per triangle vertex.

    Each pair is directed towards its higher-degree endpoint (Suri and Vassilvitskii, 2011). With m
    pairs, the out-degree is then at most sqrt(2m), which bounds the collected adjacency lists.
    """
    hot_keys = HotKeys.measure(pairs, "person_id")
    degrees = pairs.groupBy("person_id").agg(F.count("*").alias("degree"))
    with_degrees = hot_keys.join(pairs, degrees, "person_id", ["co_star_id"])
    with_degrees = hot_keys.join(
        with_degrees,
        degrees.toDF("co_star_id", "co_degree"),
        "co_star_id",
        ["person_id"],
    )
    adjacency = materialize(
        with_degrees.where(
            F.array("degree", "person_id") < F.array("co_degree", "co_star_id")
        )
        .groupBy("person_id")
        .agg(F.collect_list("co_star_id").alias("ahead"))
    )
    directed_edges = adjacency.withColumn("second", F.explode("ahead"))
    second_adjacency = adjacency.toDF("second", "beyond")
    candidates = hot_keys.join(
        directed_edges, second_adjacency, "second", ["person_id"], fans_out=True
    )
    triangles = candidates.withColumn(
        "third", F.explode(F.array_intersect("ahead", "beyond"))
    )
    vertices = triangles.select(
        F.explode(F.array("person_id", "second", "third")).alias("corner")
    )
    return vertices.select(_density_count_columns("corner", 0, 1))


def network_density(graph: CastGraph) -> DataFrame:
    """Return each person's co-star count, linked co-star pairs and local clustering coefficient."""
    network = CoStarNetwork.with_homes_in(graph, graph.bare())
    pairs = materialize(network.outside_pairs())
    cross_home_count = F.col("known")
    same_home_count = F.col("housemates")
    per_home = pairs.groupBy("person_id", "co_star_home").agg(
        F.count("*").alias("known")
    )
    pairs_with_counts = salted_join(
        pairs, per_home, ["person_id", "co_star_home"], ["co_star_id"]
    )
    partial_counts = (
        network.housemates()
        .select(
            _density_count_columns(
                "person_id", same_home_count, _count_pairs(same_home_count)
            )
        )
        .union(
            per_home.select(
                _density_count_columns(
                    "person_id", cross_home_count, _count_pairs(cross_home_count)
                )
            )
        )
        .union(
            pairs_with_counts.select(
                _density_count_columns("co_star_id", 0, cross_home_count - 1)
            )
        )
        .union(_count_cross_home_triangles(pairs.drop("co_star_home")))
    )
    return (
        partial_counts.groupBy("person_id")
        .agg(
            F.sum("co_stars").alias("co_star_count"),
            F.sum("linked_pairs").alias("linked_pairs"),
        )
        .withColumn(
            "density",
            F.try_divide("linked_pairs", _count_pairs(F.col("co_star_count"))),
        )
    )
