"""Recommendation queries over the cast graph, for requested actor names or for all actors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.operators import gold, silver
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.co_stars import CoStarNetwork
from callsheet.operators.recommend import alternatives as ranking
from callsheet.operators.recommend import endpoints, weighted
from callsheet.operators.recommend.overlap import recommend_by_network_overlap
from callsheet.operators.recommend.random_walk import by_random_walk
from callsheet.operators.recommend.spelling import suggest_name_corrections
from callsheet.operators.recommend.stand_ins import recommend_stand_ins
from callsheet.operators.recommend.targets import get_actor_profiles, find_targets
from callsheet.operators.vectors.actors import filter_valid_embeddings
from callsheet.plans import serving
from callsheet.plans.end_to_end import build_graph_from_documents
from callsheet.queries.inputs import (
    answer_request_log,
    load_cast_graph,
    get_requested_targets,
)
from callsheet.sources.catalog import Catalog
from callsheet.sources.scratch import materialize, new_scratch_path
from callsheet.sources.versions import replace_table


def ego_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``|``-delimited co-stars for the first ten titles of each requested name."""
    ego_graph_df = answer_request_log(Catalog(spark, data_dir), endpoints.EGO_GRAPH)
    return ego_graph_df.withColumn("co_actors", F.array_join("co_actors", "|"))


def alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five alternative actors for each requested name."""
    return answer_request_log(Catalog(spark, data_dir), endpoints.ALTERNATIVES)


def ego_envelopes_all_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and write the nested ego-graph response for every name in the graph."""
    graph = Catalog(spark, data_dir).graph()
    return serving.precompute_responses(
        endpoints.EGO_GRAPH, graph, new_scratch_path(spark, "egos")
    )


def alternatives_all_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the top five alternatives for every name in the graph."""
    alternatives_df = ranking.alternatives(Catalog(spark, data_dir).graph())
    return replace_table(alternatives_df, new_scratch_path(spark, "alternatives"))


def documents_to_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer and a new graph from raw documents, then recommend alternatives."""
    catalog = Catalog(spark, data_dir)
    graph = build_graph_from_documents(
        catalog.read("movie_docs"),
        catalog.read("person_docs"),
        new_scratch_path(spark, "lake"),
    )
    return ranking.alternatives(graph, catalog.read("actor_requests"))


def alternatives_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested person's alternatives before and after loading the pending batch."""
    catalog = Catalog(spark, data_dir)
    targets_df = get_requested_targets(catalog)

    def rank_after_load() -> DataFrame:
        accepted_df = gold.get_accepted_edges(
            catalog.loader_batch(), catalog.read("graph_movies")
        )
        edges_df = (
            catalog.read("graph_acted_in")
            .unionByName(accepted_df)
            .select(gold.EDGE_KEY)
        )
        return ranking.alternatives_by_id(
            CastGraph.of(materialize(edges_df.distinct())), targets_df
        )

    before_df, after_df = run_concurrently(
        spark,
        lambda: ranking.alternatives_by_id(load_cast_graph(catalog), targets_df),
        rank_after_load,
    )
    return ranking.ranking_changes(before_df, after_df)


def alternatives_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five alternatives per requested person by Jaccard similarity of co-stars."""
    catalog = Catalog(spark, data_dir)
    return recommend_by_network_overlap(
        load_cast_graph(catalog), get_requested_targets(catalog)
    )


def alternatives_crew_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five alternatives per requested person by shared key crew and co-stars."""
    catalog = Catalog(spark, data_dir)
    targets_df = find_targets(
        catalog.read("person_docs"), catalog.read("actor_requests")
    )
    links_df = silver.credit_links(catalog.read("movie_docs"))
    return weighted.recommend_by_collaborators(
        links_df, targets_df.select("target_id").distinct()
    )


def hybrid_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five alternatives per requested person by graph score times vector score."""
    catalog = Catalog(spark, data_dir)
    vectors_df = filter_valid_embeddings(catalog.read("graph_persons"))
    return weighted.recommend_by_graph_and_vectors(
        load_cast_graph(catalog), vectors_df, get_requested_targets(catalog)
    )


def random_walk_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five alternatives per requested person by random walk, excluding co-stars."""
    catalog = Catalog(spark, data_dir)
    return by_random_walk(load_cast_graph(catalog), get_requested_targets(catalog))


def recast_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stand-ins for each role of each requested person."""
    catalog = Catalog(spark, data_dir)
    return recommend_stand_ins(load_cast_graph(catalog), get_requested_targets(catalog))


def actor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a career summary for every person matching a requested name."""
    catalog = Catalog(spark, data_dir)
    return get_actor_profiles(catalog.graph(), catalog.read("actor_requests"))


def second_degree_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first- and second-degree co-stars of each requested person."""
    catalog = Catalog(spark, data_dir)
    return CoStarNetwork.of(load_cast_graph(catalog)).second_degree(
        get_requested_targets(catalog)
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged requests that get a not-found response, with the reason."""
    catalog = Catalog(spark, data_dir)
    return endpoints.unanswered_requests(
        catalog.graph(), catalog.read("actor_requests")
    )


def requested_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching stored name for each misspelt requested name."""
    catalog = Catalog(spark, data_dir)
    return suggest_name_corrections(catalog.graph(), catalog.read("actor_requests"))
