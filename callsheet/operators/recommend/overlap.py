"""Recommend replacements by Jaccard similarity of co-star sets, avoiding bias to prolific actors.

Persons who are in the same set of huge casts form a *group*, and a member of any of those casts is
a co-star of the whole group. Only the remaining *local* co-stars are expanded into explicit pairs.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.recommend.ranking import (
    RECOMMENDATIONS,
    best_candidates,
    with_facts,
)
from callsheet.operators.skew import salted_join
from callsheet.operators.tally import BARRED, Merit, Tally, crowd
from callsheet.sources.scratch import materialize


def _find_local_pairs(regular_graph: CastGraph) -> DataFrame:
    """Return ``(person_id, casts, co_star_id, their_casts)`` for co-stars sharing no huge cast."""
    co_star_graph = regular_graph.with_edges(
        regular_graph.edges.withColumnRenamed("casts", "their_casts")
    )
    return (
        co_star_graph.cast_of(regular_graph.edges, "co_star_id")
        .where("person_id != co_star_id")
        .where(~F.arrays_overlap("casts", "their_casts"))
        .select("person_id", "casts", "co_star_id", "their_casts")
        .distinct()
    )


def _find_fully_connected_groups(huge_graph: CastGraph) -> DataFrame:
    """Return ``(person_id, their_casts, size, is_own)`` per person and fully connected group."""
    groups = huge_graph.edges.groupBy("movie_id", "casts").count()
    other_groups = groups.toDF("movie_id", "their_casts", "size")
    neighbours = groups.drop("count").join(other_groups, "movie_id")
    members = huge_graph.edges.where(F.col("movie_id") == F.get("casts", 0)).drop(
        "movie_id"
    )
    connected = salted_join(
        members, neighbours.drop("movie_id").distinct(), ["casts"], ["person_id"]
    )
    is_own = (F.col("casts") == F.col("their_casts")).cast("int").alias("is_own")
    return connected.select("person_id", "their_casts", "size", is_own)


def _count_common_co_stars(
    huge_graph: CastGraph, local_pairs: DataFrame, groups: DataFrame, targets: DataFrame
) -> Tally:
    """Count the co-stars that each target has in common with each other person."""
    hot_persons = huge_graph.hot_persons

    def filter_to_targets(df: DataFrame, salt_column: str) -> DataFrame:
        return hot_persons.join(
            df, targets.toDF("person_id"), "person_id", [salt_column], "left_semi"
        )

    def has_huge_cast(casts_column: str) -> Column:
        return F.size(casts_column) > 0

    target_pairs = filter_to_targets(local_pairs, "co_star_id")
    target_groups = filter_to_targets(groups, "their_casts")
    target_hub_pairs, target_non_hub_pairs = hot_persons.split(
        target_pairs, "co_star_id"
    )
    hub_pairs, non_hub_pairs = hot_persons.split(local_pairs, "co_star_id")
    first_hops = target_non_hub_pairs.select(
        F.col("person_id").alias("query"), "co_star_id"
    )
    two_hop_paths = hot_persons.join(
        non_hub_pairs, first_hops, "co_star_id", ["person_id"], fans_out=True
    )
    # A member of a huge cast is connected to their own group, so is counted as their own co-star.
    self_count = has_huge_cast("casts").cast("int") + has_huge_cast("their_casts").cast(
        "int"
    )
    hub_key = crowd("hub", "co_star_id")
    group_key = crowd("group", "their_casts")
    cast_keys = F.transform("their_casts", lambda movie_id: crowd("cast", movie_id))
    return Tally(
        own=[
            two_hop_paths.select("query", "person_id", F.lit(1)),
            target_pairs.where(self_count > 0).select(
                "person_id", "co_star_id", -self_count
            ),
            targets.select("target_id", "target_id", F.lit(BARRED)),
        ],
        holdings=[
            target_hub_pairs.select("person_id", hub_key, F.lit(1)),
            target_groups.select(
                "person_id", group_key, F.col("size") - 2 * F.col("is_own")
            ),
            target_pairs.where(has_huge_cast("their_casts")).select(
                "person_id", group_key, F.lit(1)
            ),
            huge_graph.roles_of(targets).select(
                "target_id", crowd("cast", "movie_id"), F.lit(1)
            ),
        ],
        offers=[
            hub_pairs.select("person_id", F.array(hub_key), F.lit(1)),
            groups.select("person_id", F.array(group_key), F.lit(1)),
            local_pairs.where(has_huge_cast("their_casts")).select(
                "person_id", cast_keys, F.lit(1)
            ),
        ],
    )


def _jaccard_rank_score(
    shared: np.ndarray, sizes: np.ndarray, target_size: np.ndarray
) -> np.ndarray:
    """Return a score that gives the same ranking as Jaccard similarity."""
    return shared / (sizes[:, 0] + target_size)


def recommend_by_network_overlap(
    graph: CastGraph, targets: DataFrame, limit: int = RECOMMENDATIONS
) -> DataFrame:
    """Return ``(target_id, rank, candidate_id, shared_co_stars, jaccard)`` per ``target_id``."""
    huge_graph, regular_graph = graph.bare().with_huge_casts().split_casts()
    local_pairs, groups, target_ids = run_concurrently(
        targets.sparkSession,
        lambda: materialize(_find_local_pairs(regular_graph)),
        lambda: materialize(_find_fully_connected_groups(huge_graph)),
        lambda: materialize(targets.select("target_id")),
    )
    sizes = materialize(
        groups.select("person_id", (F.col("size") - F.col("is_own")).alias("size"))
        .union(local_pairs.select("person_id", F.lit(1)))
        .groupBy("person_id")
        .agg(F.sum("size").alias("size"))
    )
    scorer = Merit(sizes.select("person_id", F.array("size")), _jaccard_rank_score)
    overlaps = _count_common_co_stars(
        huge_graph, local_pairs, groups, target_ids
    ).contenders(limit, scorer)
    overlaps = overlaps.toDF("target_id", "candidate_id", "shared_co_stars")
    shared = F.col("shared_co_stars")
    jaccard = shared / (F.col("target_size") + F.col("candidate_size") - shared)
    scored = with_facts(graph, overlaps, sizes).select(
        *overlaps.columns, jaccard.alias("jaccard")
    )
    return best_candidates(scored, "jaccard", limit)
