"""Recommend stand-ins per role: non-cast members connected to the most remaining cast members.

Two persons are connected only through a movie that does not include the target (the actor being
replaced). A huge cast without the target is *open*, and its members are all connected. To avoid
double counting, a connection through regular movies counts only if no open cast provides it.

A *troupe* is a hub, or an entire huge cast, among a role's co-stars. Its connections are computed
once for all targets in the same huge casts, and each target then subtracts the few that depend on
their own movies. A hub target would have too many to subtract, so its troupes are not shared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.recommend.ranking import RECOMMENDATIONS
from callsheet.operators.rows import top_k_per_key
from callsheet.operators.tally import BARRED, Tally, crowd
from callsheet.sources.scratch import materialize

_ROLE_KEY = ["target_id", "movie_id"]


def _casts_without_target() -> Column:
    return F.array_except("casts", "target_casts")


def _find_co_stars_without_target(
    regular_graph: CastGraph, roles: DataFrame, members: DataFrame, key: str
) -> DataFrame:
    """Return ``(key, person_id, candidate, movies)`` for co-stars in movies without the target."""
    members = members.select(
        key, "target_id", "person_id", _casts_without_target().alias("open")
    )
    other_movies = (
        regular_graph.bare()
        .movies_of(members, per=key)
        .join(roles, _ROLE_KEY, "left_anti")
    )
    return (
        regular_graph.cast_of(other_movies, "candidate", per=key)
        .where(~F.arrays_overlap("open", "casts"))
        .groupBy(key, "person_id", "candidate")
        .agg(F.count("*").alias("movies"))
    )


def _count_via_huge_casts(
    huge_graph: CastGraph, huge_roles: DataFrame, co_stars: DataFrame
) -> Tally:
    """Count co-stars connected through open casts, excluding candidates in the role's huge cast."""
    groups = huge_graph.edges.groupBy("movie_id", "casts").count()
    co_star_counts = (
        huge_graph.hot_movies.join(huge_roles, groups, "movie_id", ["query"])
        .select("query", _casts_without_target().alias("open"), "count")
        .union(co_stars.select("query", _casts_without_target(), F.lit(1)))
        .where(F.size("open") > 0)
    )
    open_casts_key = crowd("open casts", "open")
    cast_key = crowd("cast", "movie_id")
    open_casts = (
        co_star_counts.select("open")
        .distinct()
        .select(open_casts_key, F.explode("open").alias("movie_id"))
    )
    members = huge_graph.with_movies(open_casts).edges.select(
        "person_id", F.array("crowd"), F.lit(1)
    )
    return Tally(
        own=[],
        holdings=[
            co_star_counts.select("query", open_casts_key, "count"),
            huge_roles.select("query", cast_key, F.lit(BARRED)),
        ],
        offers=[
            members.distinct(),
            huge_graph.edges.select("person_id", F.array(cast_key), F.lit(1)),
        ],
    )


def _count_via_troupes(
    graph: CastGraph, roles: DataFrame, role_casts: DataFrame
) -> Tally:
    """Count the troupe members connected to each candidate through regular movies."""
    hot_persons, (huge_graph, regular_graph) = graph.hot_persons, graph.split_casts()
    scope_columns = ["target_casts", "viewer"]
    hubs, _ = hot_persons.split(role_casts.where("person_id != target_id"), "person_id")
    hubs = hubs.select(
        "*", crowd("hub", "person_id", F.size("target_casts"), *scope_columns)
    )
    huge_roles, _ = graph.hot_movies.split(roles, "movie_id")
    huge_roles = huge_roles.select(
        "*", crowd("troupe", "movie_id", F.size("target_casts"), *scope_columns)
    )
    huge_cast_members = huge_graph.with_movies(
        huge_roles.select("crowd", "movie_id", *scope_columns).distinct()
    ).edges
    member_columns = [
        "crowd",
        "person_id",
        "casts",
        "target_casts",
        F.col("viewer").alias("target_id"),
    ]
    members = (
        hubs.select(member_columns)
        .distinct()
        .union(huge_cast_members.select(member_columns))
    )
    connections = materialize(
        _find_co_stars_without_target(regular_graph, roles, members, "crowd")
    )

    pair_key = ["target_id", "person_id"]
    is_shared_scope = F.isnull("viewer")
    common_casts = F.explode(F.array_intersect("casts", "target_casts")).alias(
        "movie_id"
    )
    huge_cast_co_stars = (
        role_casts.select(*pair_key, common_casts)
        .distinct()
        .join(huge_roles, _ROLE_KEY)
    )
    troupe_co_stars = hubs.unionByName(
        huge_cast_co_stars, allowMissingColumns=True
    ).where(is_shared_scope)
    troupe_co_stars = troupe_co_stars.select(*pair_key, "query", "crowd")
    shared_movies = (
        role_casts.where(is_shared_scope)
        .join(troupe_co_stars, pair_key, "left_semi")
        .select(*pair_key, "movie_id")
    )
    overcounted = (
        regular_graph.bare()
        .cast_of(shared_movies, "candidate")
        .groupBy(*pair_key, "candidate")
        .agg(F.count("*").alias("movies"))
        .join(troupe_co_stars, pair_key)
        .join(connections, connections.columns, "left_semi")
    )
    return Tally(
        own=[overcounted.select("query", "candidate", F.lit(-1))],
        holdings=[
            troupes.select("query", "crowd", F.lit(1)) for troupes in (hubs, huge_roles)
        ],
        offers=[connections.select("candidate", F.array("crowd"), F.lit(1))],
    )


def _assign_role_query_ids(graph: CastGraph, targets: DataFrame) -> DataFrame:
    """Assign each role a unique ``query`` id, and set ``viewer`` to the target id for hubs."""
    roles = graph.roles_of(targets.select("target_id")).withColumnRenamed(
        "casts", "target_casts"
    )
    hub_roles, non_hub_roles = graph.hot_persons.split(roles, "target_id")
    roles = hub_roles.withColumn("viewer", F.col("target_id")).unionByName(
        non_hub_roles, True
    )
    return materialize(roles.withColumn("query", F.monotonically_increasing_id()))


def recommend_stand_ins(
    graph: CastGraph, targets: DataFrame, limit: int = RECOMMENDATIONS
) -> DataFrame:
    """Return the top candidates per role of each ``target_id``. Edges need ``character_name``."""
    graph = graph.with_huge_casts()
    role_queries = _assign_role_query_ids(graph, targets)
    roles = role_queries.select("query", *_ROLE_KEY, "target_casts", "viewer")
    graph = graph.with_edges(graph.edges.select("person_id", "movie_id", "casts"))
    huge_graph, regular_graph = graph.split_casts()
    huge_roles, regular_roles = graph.hot_movies.split(roles, "movie_id")

    role_casts = materialize(regular_graph.cast_of(regular_roles))
    co_stars = role_casts.where("person_id != target_id")
    _, non_hubs = graph.hot_persons.split(co_stars, "person_id")
    connections = _find_co_stars_without_target(
        regular_graph, roles, non_hubs, "query"
    ).select("query", "candidate", F.lit(1))
    tally = Tally(
        [connections, role_casts.select("query", "person_id", F.lit(BARRED))], [], []
    )
    if graph.hot_persons or graph.hot_movies:
        tally = tally.plus(_count_via_troupes(graph, roles, role_casts))
    if graph.hot_movies:
        tally = tally.plus(_count_via_huge_casts(huge_graph, huge_roles, co_stars))

    counts = tally.contenders(limit).toDF("query", "candidate_id", "known_cast")
    return (
        top_k_per_key(counts, ["query"], [F.desc("known_cast"), "candidate_id"], limit)
        .join(role_queries, "query")
        .select(*_ROLE_KEY, "rank", "character_name", "candidate_id", "known_cast")
    )
