"""Find pairs of actors with nearly the same co-stars, using an exact set-similarity join.

Two similar networks must share one of their rarest members (prefix and position filtering; Xiao,
Wang, Lin and Yu, 2008). Only those members generate candidates, so sharing a hub is not enough.
Networks too large to compare as arrays are compared by counting their common co-stars instead.

Persons in the same cast share many co-stars, so they are assigned the same partition id
(``place``). Their matches are then partially aggregated before the shuffle, and each network is
sent to that partition once rather than once per person.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.co_stars import CoStarNetwork
from callsheet.operators.rows import union_all
from callsheet.operators.skew import HotKeys
from callsheet.sources.scratch import (
    materialize,
    materialize_and_count,
    release_materialized,
)

MAX_ARRAY_NETWORK_SIZE = 2048
_MEMBERS_PER_TASK = 2**21
# A cast is salted across several partitions once its persons' networks have more pairs than this.
_PAIRS_PER_PARTITION = 2**17
# Prevents floating-point error from tightening a bound that falls exactly on an integer.
_TOLERANCE = 1e-9

_PAIR_COLUMNS = ["small_id", "small_size", "large_id", "large_size", "large_place"]


def _is_candidate_pair(threshold: float) -> Column:
    """Match each pair once, smaller network first, if its sizes allow it to reach the threshold."""
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (F.col("small_id") < F.col("large_id"))
    )
    return is_ordered & (small_size >= threshold * large_size - _TOLERANCE)


def _build_network_arrays(
    graph: CastGraph, sizes: DataFrame, max_size: int, num_partitions: int
) -> DataFrame:
    """Return ``(person_id, size, members, hubs, place)`` for networks of up to ``max_size``.

    ``members`` is sorted rarest first, and its last ``hubs`` entries have networks larger than
    ``max_size``. ``place`` is a partition id derived from the person's largest cast.
    """
    hot_movies, size = graph.hot_movies, F.col("size")
    edges = graph.with_persons(sizes).edges
    cast_members = F.collect_list(F.struct("size", "person_id"))
    hubs = F.collect_list(F.when(size > max_size, F.col("person_id"))).alias("hubs")
    casts = (
        hot_movies.dealt(edges, "movie_id", ["person_id"])
        .groupBy("movie_id", "_slice")
        .agg(
            cast_members["size"].alias("sizes"),
            cast_members["person_id"].alias("ids"),
            hubs,
        )
        .drop("_slice")
    )
    person_casts = F.collect_list(F.struct("sizes", "ids", "hubs"))
    largest_cast = F.max_by("movie_id", F.struct(F.size("ids"), "movie_id")).alias(
        "largest"
    )
    rarest_first = F.array_distinct(F.sort_array(F.arrays_zip("sizes", "ids"))["ids"])
    salt = F.pmod(F.hash("person_id"), 1 + F.floor(size * size / _PAIRS_PER_PARTITION))
    return (
        hot_movies.join(
            edges.where(size.between(1, max_size)), casts, "movie_id", ["person_id"]
        )
        .repartition(num_partitions, "person_id")
        .groupBy("person_id", "size")
        .agg(
            largest_cast,
            *(
                F.flatten(person_casts[name]).alias(name)
                for name in ("sizes", "ids", "hubs")
            ),
        )
        .select(
            "person_id",
            "size",
            F.array_remove(rarest_first, F.col("person_id")).alias("members"),
            F.size(F.array_distinct("hubs")).alias("hubs"),
            F.pmod(F.hash("largest", salt), F.lit(num_partitions)).alias("place"),
        )
    )


def _is_in_prefix(side: str, min_overlap_ratio: float) -> Column:
    """Check whether a member is in the network's prefix, which any match must overlap."""
    return (
        F.col(f"{side}_rest") + 1
        >= min_overlap_ratio * F.col(f"{side}_size") - _TOLERANCE
    )


def _join_on_prefix_members(
    graph: CastGraph, networks: DataFrame, threshold: float, num_partitions: int
) -> DataFrame:
    """Return one row per candidate pair and shared prefix member.

    ``small_rest`` and ``large_rest`` count the members that follow it in each network.
    """

    def flatten_side(name: str) -> list[Column]:
        return [
            F.col(name)[f].alias(f"{name}_{f}") for f in ("id", "size", "place", "rest")
        ]

    prefix_length = F.col("size") - F.ceil(threshold * F.col("size") - _TOLERANCE) + 1
    members = F.posexplode(F.slice("members", 1, prefix_length.cast("int"))).alias(
        "position", "member"
    )
    suffix_length = F.col("size") - F.col("position") - 1
    owner = F.struct(
        F.col("person_id").alias("id"), "size", "place", suffix_length.alias("rest")
    )
    prefix_members = networks.select("*", members).withColumn("owner", owner)

    # A member appears in one network per co-star, so only hubs have unbounded owner lists.
    hub_members = prefix_members.where(suffix_length < F.col("hubs")).select(
        "member", "owner"
    )
    large, small = (hub_members.toDF("member", name) for name in ("large", "small"))
    hub_pairs = graph.hot_persons.join(large, small, "member", ["large"], fans_out=True)
    non_hub_pairs = (
        prefix_members.where(suffix_length >= F.col("hubs"))
        .repartition(num_partitions, "member")
        .groupBy("member")
        .agg(F.collect_list("owner").alias("owners"))
        .join(networks.select(F.col("person_id").alias("member"), "place"), "member")
        .repartitionById(num_partitions, "place")
        .withColumn("small", F.explode("owners"))
        .withColumn("large", F.explode("owners"))
    )
    pairs = union_all(
        df.select(*flatten_side("small"), *flatten_side("large"))
        for df in (non_hub_pairs, hub_pairs)
    )
    return pairs.where(
        _is_in_prefix("small", 2 * threshold / (1 + threshold))
        & _is_candidate_pair(threshold)
    )


def _compute_array_overlaps(
    graph: CastGraph, networks: DataFrame, threshold: float, num_partitions: int
) -> DataFrame:
    min_overlap = (F.col("small_size") + F.col("large_size")) * threshold / (
        1 + threshold
    ) - _TOLERANCE
    overlap = F.array_size(F.array_intersect("small_members", "large_members")).cast(
        "bigint"
    )
    members = networks.select("person_id", "size", "members", "place")
    small = members.drop("place").toDF("small_id", "small_size", "small_members")
    large = members.toDF("large_id", "large_size", "large_members", "large_place")
    # Use a shuffle hash join, because sorting the other side would copy a network for each pair.
    large = large.repartitionById(num_partitions, "large_place").hint("shuffle_hash")
    return (
        _join_on_prefix_members(graph, networks, threshold, num_partitions)
        .groupBy(_PAIR_COLUMNS)
        .agg(
            (F.count("*") + F.min(F.least("small_rest", "large_rest"))).alias("at_most")
        )
        .where(F.col("at_most") >= min_overlap)
        .repartition(num_partitions, "small_id")
        .groupBy("small_id", "large_place")
        .agg(F.collect_list("large_id").alias("large_ids"))
        .join(small, "small_id")
        .repartitionById(num_partitions, "large_place")
        .withColumn("large_id", F.explode("large_ids"))
        .join(large, ["large_place", "large_id"])
        .select(
            F.least("small_id", "large_id").alias("person_a"),
            F.greatest("small_id", "large_id").alias("person_b"),
            overlap.alias("shared_co_stars"),
            (F.col("small_size") + F.col("large_size")).alias("both_sizes"),
        )
    )


def _passes_size_filter(threshold: float) -> Column:
    size_cols = ("first_size", "size")
    return F.least(*size_cols) >= threshold * F.greatest(*size_cols) - _TOLERANCE


def _get_outside_co_stars(
    network: CoStarNetwork, sizes: DataFrame, threshold: float, max_deferred: int
) -> DataFrame:
    """Return the cross-home co-stars of the persons in ``sizes``, flagging deferred ones ``aside``.

    Hot co-stars, shared by many of these persons, are deferred when a person has too few of them
    to produce a match on their own. They then count only for pairs with another co-star in common.
    """
    hot_persons = network.graph.hot_persons
    pairs = materialize(network.outside_pairs(sizes.select("person_id")))
    hot_pairs, regular_pairs = HotKeys.measure(pairs, "co_star_id").split(
        pairs, "co_star_id"
    )
    can_defer = F.col("count") < F.least(
        threshold * F.col("size") - _TOLERANCE, F.lit(max_deferred)
    )
    person_stats = sizes.join(
        hot_pairs.groupBy("person_id").count(), "person_id", "left"
    )
    co_stars = hot_pairs.withColumn("aside", F.lit(True)).union(
        regular_pairs.withColumn("aside", F.lit(False))
    )
    co_stars = materialize(
        hot_persons.join(co_stars, person_stats, "person_id", ["co_star_id"])
        .withColumn("aside", F.col("aside") & can_defer)
        .drop("count")
    )
    release_materialized(pairs)
    return co_stars


def _count_common_co_stars(
    network: CoStarNetwork,
    sizes: DataFrame,
    outside_co_stars: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return ``(first, second, shared)`` partial counts of common co-stars for similar-sized pairs.

    A common co-star shares a home cast with both persons, one or neither. Counting these cases
    separately makes a hot movie cost one row per pair rather than one per pair and cast member.
    Co-stars deferred for both persons are excluded.
    """
    graph = network.graph
    person_id = F.col("person_id")
    home_members = network.homes.join(sizes, "person_id")

    def rename_as_first(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"person_id": "first", "size": "first_size"})

    def join_home_members(df: DataFrame) -> DataFrame:
        return graph.hot_movies.join(
            home_members, df, "home_id", ["person_id"], fans_out=True
        )

    in_both_homes = join_home_members(
        rename_as_first(home_members.join(network.housemates(), "person_id"))
    )
    co_star_homes = rename_as_first(outside_co_stars.dropna()).withColumnRenamed(
        "co_star_home", "home_id"
    )
    in_one_home = join_home_members(
        co_star_homes.groupBy("first", "first_size", "home_id").count()
    )
    direct_co_stars = co_star_homes.withColumnRenamed("co_star_id", "person_id")
    self_matches = graph.hot_persons.join(
        direct_co_stars, sizes, "person_id", ["first"]
    )
    non_deferred = rename_as_first(outside_co_stars.where("not aside")).select(
        "first", "first_size", "co_star_id"
    )
    in_neither_home = HotKeys.measure(outside_co_stars, "co_star_id").join(
        outside_co_stars, non_deferred, "co_star_id", ["person_id"], fans_out=True
    )
    cases = [
        (in_both_homes.where(F.col("first") < person_id), F.col("housemates") - 1),
        (in_one_home, F.col("count")),
        (self_matches, F.lit(-1)),
        (
            in_neither_home.where(F.col("aside") | (F.col("first") < person_id)),
            F.lit(1),
        ),
    ]
    partial_counts = (
        df.where(_passes_size_filter(threshold)).select("first", person_id, n)
        for df, n in cases
    )
    return union_all(partial_counts).toDF("first", "second", "shared")


def _count_large_network_overlaps(
    network: CoStarNetwork, sizes: DataFrame, threshold: float, size_cutoff: int
) -> DataFrame:
    """Count the overlaps of networks above ``size_cutoff`` with those large enough to match them."""
    sizes = sizes.where(F.col("size") >= threshold * size_cutoff)
    outside_co_stars = _get_outside_co_stars(
        network, sizes, threshold, MAX_ARRAY_NETWORK_SIZE
    )
    deferred = (
        outside_co_stars.where("aside")
        .groupBy("person_id")
        .agg(F.collect_list("co_star_id"))
    )
    attributes = sizes.join(deferred, "person_id", "left")
    pair_cols = ("first", "second")
    deferred_overlap = F.zeroifnull(
        F.array_size(F.array_intersect("aside_a", "aside_b"))
    )
    return (
        _count_common_co_stars(network, sizes, outside_co_stars, threshold)
        .groupBy(
            F.least(*pair_cols).alias("person_a"),
            F.greatest(*pair_cols).alias("person_b"),
        )
        .agg(F.sum("shared").alias("shared"))
        .join(attributes.toDF("person_a", "size_a", "aside_a"), "person_a")
        .join(attributes.toDF("person_b", "size_b", "aside_b"), "person_b")
        .where(F.greatest("size_a", "size_b") > size_cutoff)
        .select(
            "person_a",
            "person_b",
            F.col("shared") + deferred_overlap,
            F.expr("size_a + size_b"),
        )
    )


def find_interchangeable_actors(
    graph: CastGraph,
    threshold: float = 0.5,
    max_array_network: int = MAX_ARRAY_NETWORK_SIZE,
) -> DataFrame:
    """Return all actor pairs whose co-star sets have a Jaccard similarity of at least ``threshold``."""
    graph = graph.bare()
    network = CoStarNetwork.of(graph)
    sizes, oversized_count = materialize_and_count(
        network.sizes().toDF("person_id", "size"),
        where=F.col("size") > max_array_network,
    )
    total_members = (
        sizes.where(F.col("size") <= max_array_network).agg(F.sum("size")).first()[0]
        or 0
    )
    num_partitions = max(graph.hot_persons.tasks, total_members // _MEMBERS_PER_TASK)
    networks = materialize(
        _build_network_arrays(graph, sizes, max_array_network, num_partitions)
    )
    overlaps = _compute_array_overlaps(graph, networks, threshold, num_partitions)
    if oversized_count:
        overlaps = overlaps.union(
            _count_large_network_overlaps(network, sizes, threshold, max_array_network)
        )
    jaccard = F.col("shared_co_stars") / (
        F.col("both_sizes") - F.col("shared_co_stars")
    )
    return (
        overlaps.withColumn("jaccard", jaccard)
        .where(jaccard >= threshold)
        .drop("both_sizes")
    )
