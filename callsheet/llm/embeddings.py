"""Find near-duplicate vectors using random-hyperplane LSH and exact cosine similarity.

Identical vectors are first deduplicated into one weighted node. Each hash table buckets a node by
the signs of its projections onto random hyperplanes. Vectors are fetched only for nodes that share
a bucket, and each pair is verified and counted in the first table where it collides, so candidate
pairs are never shuffled.

A large cluster of near duplicates would still have quadratic cost. However, vectors within half the
threshold angle of a centroid are all linked to each other. They form a *clique*, whose internal
links are derived from its size and whose members are compared only with non-members. Every other
node is a singleton clique.
"""

import math
from collections import defaultdict
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.vectors import l2_normalize
from callsheet.llm.batches import Batches
from callsheet.llm.components import LINKS_SCHEMA, find_component_roots
from callsheet.llm.grouping import (
    salted_join,
    store,
    store_and_count,
    with_group_aggregates,
)
from callsheet.llm.sign_hashing import (
    COSINE_TOLERANCE,
    SignHashing,
    as_padded_matrix,
    split_row_chunks,
)
from callsheet.llm.tiles import BLOCK_ROWS, partition_into_tiles
from callsheet.operators.vectors.kernels import normalize_rows
from callsheet.sources.scratch import keeping_last_table, release_materialized

# Minimum bucket size for computing a centroid, and maximum number of centroids (largest buckets
# first). Neither affects which pairs can be found: clusters without a centroid are compared in tiles.
_CROWDED_NODES, _MOST_CENTRES = 32, 1024
_MEMBERS_SCHEMA = "node long, clique long, bucket long"


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _compute_centroids(nodes: DataFrame, hashing: SignHashing) -> dict[int, np.ndarray]:
    """Return the unit centroids of one hash table's largest buckets by scope, largest first."""
    members = store(nodes.mapInArrow(replace(hashing, tables=1).file, _MEMBERS_SCHEMA))
    bucket_sizes = (
        members.groupBy("bucket").count().where(F.col("count") >= _CROWDED_NODES)
    )
    largest_buckets = bucket_sizes.orderBy(F.desc("count"), "bucket").limit(
        _MOST_CENTRES
    )
    sum_vector = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    bucket_sums = (
        nodes.join(members.join(F.broadcast(largest_buckets), "bucket"), "node")
        .select("count", "bucket", "scope", F.posexplode(l2_normalize(F.col("vector"))))
        .groupBy("count", "bucket", "scope", "pos")
        .agg(F.zeroifnull(F.sum("col")).alias("total"))
        .groupBy("count", "bucket", "scope")
        .agg(sum_vector.alias("direction"))
        .collect()
    )
    release_materialized(members)
    by_scope = defaultdict(list)
    for bucket in sorted(bucket_sums, reverse=True):
        by_scope[bucket.scope].append(bucket.direction)
    return {
        scope: normalize_rows(np.array(directions))
        for scope, directions in by_scope.items()
    }


def _assign_cliques(batches: Batches, centres: Broadcast, threshold: float) -> Batches:
    """Assign each node to the first centroid in range, if any. These cliques have negative ids."""
    min_cosine = math.cos(math.acos(threshold) / 2) + COSINE_TOLERANCE
    for batch in batches:
        unit_vectors = normalize_rows(as_padded_matrix(batch["vector"]))
        scopes = batch["scope"].to_numpy()
        cliques = np.array(batch["clique"])
        base_id = -1
        for scope, centroids in centres.value.items():
            for rows in filter(
                len, split_row_chunks(np.flatnonzero(scopes == scope), len(centroids))
            ):
                in_range = (
                    unit_vectors[rows, : centroids.shape[1]] @ centroids.T >= min_cosine
                )
                has_centroid = in_range.any(axis=1)
                cliques[rows[has_centroid]] = (
                    base_id - in_range.argmax(axis=1)[has_centroid]
                )
            base_id -= len(centroids)
        yield batch.set_column(
            batch.column_names.index("clique"), "clique", pa.array(cliques)
        )


def _filter_multi_clique_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of multi-clique buckets, marking each bucket's first clique as its core."""
    # Centroid cliques sort first, starting with the largest bucket's, followed by singleton nodes.
    sort_key = F.when(F.col("clique") < 0, -F.col("clique")).otherwise(
        F.col("node") + 2**32
    )
    min_max_aggs = {"first": (F.min, sort_key), "last": (F.max, sort_key)}
    multi_clique = with_group_aggregates(
        members, ["bucket"], ["node"], min_max_aggs, F.expr("first < last")
    )
    multi_clique = store(
        multi_clique.select(
            "bucket", "node", (sort_key == F.col("first")).alias("in_core")
        )
    )
    size_aggs = {
        "bucket_rows": (F.sum, F.lit(1)),
        "core_rows": (F.sum, F.col("in_core").cast("int")),
    }
    return with_group_aggregates(multi_clique, ["bucket"], ["node"], size_aggs)


def _link_similar_nodes(
    nodes: DataFrame, hashing: SignHashing, block_rows: int
) -> DataFrame:
    """Return each node's ``n_links`` and the ``root`` of its connected component."""
    centroids = nodes.sparkSession.sparkContext.broadcast(
        _compute_centroids(nodes, hashing)
    )
    assign_cliques = partial(
        _assign_cliques, centres=centroids, threshold=hashing.threshold
    )
    nodes = store(nodes.mapInArrow(assign_cliques, nodes.schema))
    vectors = nodes.select("node", "clique", "scope", "vector", "copies")
    members = store(vectors.mapInArrow(hashing.file, _MEMBERS_SCHEMA))
    tiles = partition_into_tiles(
        _filter_multi_clique_buckets(members).join(vectors, "node"), block_rows
    )
    release_materialized(members)
    links = store(tiles.mapInArrow(hashing.verify, f"{LINKS_SCHEMA}, linked long"))

    roots = find_component_roots(links.where("node != root")).toDF("clique", "root")
    clique_sizes = nodes.groupBy("clique").agg(F.sum("copies").alias("vectors"))
    external_link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    return (
        salted_join(
            nodes.drop("vector"),
            clique_sizes.join(roots, "clique", "left"),
            "clique",
            ["node"],
        )
        .join(external_link_counts, "node", "left")
        .withColumn("n_links", F.col("vectors") - 1 + F.zeroifnull("linked"))
        .select(
            "digest", "first_id", "n_links", F.coalesce("root", "clique").alias("root")
        )
    )


@keeping_last_table()
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    miss_rate: float = 0.001,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` for every row of ``(vec_id, embedding)``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``, their
    vectors have the same dimension, and the ``within`` column, if given, is equal and not null. A
    pair exactly at the threshold is missed with probability ``miss_rate``, more similar pairs far
    less often, and identical vectors never. ``component_id`` is the smallest id in the connected
    component.

    Vectors that are null, all zero, or contain null or non-finite values are never linked.
    Duplicate rows count as separate vectors. A row with a null id can be linked, but never supplies
    the component id.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1.")
    vector = F.col("embedding")
    group_key = F.col(within) if within else F.lit(0)
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), group_key, vector).alias(seed) for seed in "ab")
    )
    hashed = embeddings.select(
        "vec_id",
        vector.alias("vector"),
        F.xxhash64(group_key, F.size(vector)).alias("scope"),
        F.when(group_key.isNotNull() & _is_valid_vector(vector), digest).alias(
            "digest"
        ),
    )
    nodes, num_nodes = store_and_count(
        hashed.where(F.col("digest").isNotNull())
        .groupBy("digest", "scope")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id"),
        )
        .withColumnRenamed("min(vec_id)", "first_id")
        .withColumn("node", F.monotonically_increasing_id())
    )
    hashing = SignHashing.sized_for(num_nodes, threshold, miss_rate)
    linked = store(
        _link_similar_nodes(
            nodes.withColumn("clique", F.col("node")), hashing, block_rows
        )
    )
    components = with_group_aggregates(
        linked, ["root"], ["digest"], {"component_id": (F.min, "first_id")}
    )
    return salted_join(
        hashed.select("vec_id", "digest"), components, "digest", ["vec_id"]
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
