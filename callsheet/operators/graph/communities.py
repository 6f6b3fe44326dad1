"""Actor community detection using synchronous label propagation."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.operators.blocks import Batches, find_run_starts
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.co_stars import CoStarNetwork
from callsheet.operators.skew import salted_join
from callsheet.session import ship_package
from callsheet.sources.scratch import run_iteration, materialize


def _select_top_label(votes: DataFrame, key: str) -> DataFrame:
    """Return the ``label`` with the most ``votes`` per key, breaking ties by smallest label."""
    top_label = F.min_by("label", F.struct(-F.col("votes"), "label"))
    return votes.groupBy(key).agg(top_label.alias("label"))


def _add_home_votes(
    votes: DataFrame, movie_votes: DataFrame, network: CoStarNetwork
) -> DataFrame:
    """Add the votes from each person's home cast without enumerating all of that cast's labels.

    A label found only in the person's home cast can win only if it is that cast's top label.
    """
    movie_votes, _ = network.graph.hot_movies.split(movie_votes, "movie_id")
    movie_votes = movie_votes.withColumnRenamed("movie_id", "home_id")
    candidate_cols = ["person_id", "home_id", "label"]
    top_labels = network.residents(_select_top_label(movie_votes, "home_id")).select(
        candidate_cols
    )
    candidates = materialize(
        votes.select(candidate_cols).dropna().union(top_labels).distinct()
    )
    home_votes = salted_join(
        candidates, movie_votes, ["home_id", "label"], ["person_id"]
    )
    grouped_votes = votes.unionByName(home_votes).groupBy("person_id", "label")
    return grouped_votes.agg(F.sum("votes").alias("votes"))


def _propagate_labels(network: CoStarNetwork, labels: DataFrame) -> DataFrame:
    """Run one iteration of label propagation, pre-aggregating the votes per movie.

    Each person receives one vote per co-star and shared movie, plus one for their own label.
    """
    labeled_graph = network.graph.with_persons(
        labels.withColumnRenamed("label", "own_label")
    )
    movie_votes = labeled_graph.edges.groupBy(
        "movie_id", F.col("own_label").alias("label")
    ).agg(F.count("*").alias("votes"))
    # Every per-movie count includes the person's own vote, which must count only once.
    # For a person with a home cast, that cast's count supplies it.
    is_own_label = F.col("label") == F.col("own_label")
    has_no_home = F.col("home_id").isNull()
    total = (
        F.sum("votes")
        - F.count_if(is_own_label)
        + F.bool_or(is_own_label & has_no_home).cast("int")
    )
    votes = (
        labeled_graph.where(has_no_home | (F.col("home_id") != F.col("movie_id")))
        .cast_of(movie_votes)
        .groupBy("person_id", "home_id", "label")
        .agg(total.alias("votes"))
    )
    if network.graph.hot_movies:
        votes = _add_home_votes(votes, movie_votes, network)
    return _select_top_label(votes, "person_id")


def _count_label_votes(batches: Batches) -> Batches:
    """Count the votes per person and label.

    Persons whose rows may span batches keep all partial counts. Others keep only their top label.
    """
    for batch in batches:
        person_codes, person_ids = pd.factorize(batch["person_id"].to_numpy())
        label_codes, labels = pd.factorize(batch["labels"].flatten().to_numpy())
        pairs = (
            person_codes[pc.list_parent_indices(batch["labels"]).to_numpy()]
            * len(labels)
            + label_codes
        )
        pairs.sort()
        run_starts = find_run_starts(pairs)
        person_idx = pairs[run_starts] // len(labels)
        labels = labels[pairs[run_starts] % len(labels)]
        votes = np.diff(run_starts, append=len(pairs))
        person_starts = find_run_starts(person_idx)
        is_max = votes == np.maximum.reduceat(votes, person_starts)[person_idx]
        top_labels = np.minimum.reduceat(
            np.where(is_max, labels, labels.max()), person_starts
        )
        is_split = np.zeros(len(person_ids), bool)
        is_split[[0, -1]] = is_split[person_codes[np.array(batch["_is_hot"])]] = True
        keep_mask = is_split[person_idx] | (labels == top_labels[person_idx])
        columns = [
            person_ids[person_idx[keep_mask]],
            labels[keep_mask],
            votes[keep_mask],
        ]
        yield pa.record_batch(columns, ["person_id", "label", "votes"])


def _propagate_labels_with_arrays(graph: CastGraph, labels: DataFrame) -> DataFrame:
    """Run the equivalent of :func:`_propagate_labels` on a graph with no hot movies.

    Each edge receives the labels of its co-stars as a single array.
    """
    by_movie = (
        graph.with_persons(labels).edges.repartition("movie_id").groupBy("movie_id")
    )
    casts = by_movie.agg(
        F.collect_list(F.struct("person_id", "label")).alias("members")
    )
    position = F.col("pos")
    co_star_labels = F.concat(
        F.slice("all", 1, position), F.slice("all", position + 2, F.size("all"))
    )
    label_arrays = (
        casts.where(F.isnotnull("movie_id") & (F.size("members") > 1))
        .select("movie_id", F.col("members.label").alias("all"), "members.person_id")
        .select("movie_id", "all", F.posexplode("person_id"))
        .select(
            "movie_id", F.col("col").alias("person_id"), co_star_labels.alias("labels")
        )
        .union(labels.select(F.lit(None), "person_id", F.array("label")))
    )
    partial_counts = (
        graph.hot_persons.dealt(label_arrays, "person_id", ["movie_id"])
        .drop("movie_id")
        .repartition("person_id", "_slice")
        .sortWithinPartitions("person_id")
        .mapInArrow(
            _count_label_votes,
            labels.withColumn("votes", F.lit(0).cast("bigint")).schema,
        )
    )
    grouped_votes = partial_counts.repartition("person_id").groupBy(
        "person_id", "label"
    )
    return _select_top_label(
        grouped_votes.agg(F.sum("votes").alias("votes")), "person_id"
    )


def detect_communities(graph: CastGraph, iterations: int = 10) -> DataFrame:
    """Return each person's ``community_id`` and ``community_size``. Labels start as person ids."""
    if graph.hot_movies:
        propagate = partial(_propagate_labels, CoStarNetwork.of(graph))
    else:
        ship_package(graph.edges.sparkSession)
        propagate = partial(_propagate_labels_with_arrays, graph.bare())
    persons = graph.bare().edges.dropna().select("person_id").distinct()
    labels = persons.withColumn("label", F.col("person_id"))
    for _ in range(iterations):
        labels = run_iteration(labels, propagate)
    members = labels.withColumnRenamed("label", "community_id")
    sizes = members.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return salted_join(members, sizes, "community_id", ["person_id"]).select(
        "person_id", "community_id", "community_size"
    )
