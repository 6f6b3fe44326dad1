"""Graph analytics over the full network of actors, crew and movies."""

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators import silver
from callsheet.operators.graph import co_stars, separation
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.communities import detect_communities
from callsheet.operators.graph.components import connected_components
from callsheet.operators.graph.core import core_membership
from callsheet.operators.graph.density import network_density
from callsheet.operators.graph.influence import influence
from callsheet.operators.graph.interchangeable import find_interchangeable_actors
from callsheet.operators.graph.partnerships import rank_crew_partnerships
from callsheet.operators.graph.reach import estimate_network_reach
from callsheet.queries.inputs import load_cast_graph
from callsheet.sources.catalog import Catalog
from callsheet.sources.scratch import materialize


def co_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each co-star pair with its shared movie count and first and last release dates."""
    catalog = Catalog(spark, data_dir)
    return co_stars.co_star_pairs(
        load_cast_graph(catalog), catalog.read("graph_movies")
    )


def crew_actor_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five actors by shared movies for each director, writer and composer."""
    links = silver.credit_links(Catalog(spark, data_dir).read("movie_docs"))
    return rank_crew_partnerships(materialize(links))


def ego_network_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's local clustering coefficient in the co-star graph."""
    return network_density(load_cast_graph(Catalog(spark, data_dir)))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of every stored person."""
    catalog = Catalog(spark, data_dir)
    return connected_components(load_cast_graph(catalog), catalog.read("graph_persons"))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest co-star path from each actor to the most prolific actor."""
    return separation.degrees_of_separation(load_cast_graph(Catalog(spark, data_dir)))


def influence_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for actors and key crew over the weighted credit graph."""
    links = silver.credit_links(Catalog(spark, data_dir).read("movie_docs"))
    return influence(CastGraph.weighted(links))


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each actor to a community using label propagation."""
    return detect_communities(load_cast_graph(Catalog(spark, data_dir)))


def dense_cast_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's membership in the k-core (k=3) of the person-movie graph."""
    return core_membership(load_cast_graph(Catalog(spark, data_dir)))


def network_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of people within one, two and three co-star hops of each actor."""
    return estimate_network_reach(load_cast_graph(Catalog(spark, data_dir)))


def interchangeable_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actor pairs whose co-star sets have a Jaccard similarity of at least 0.5."""
    return find_interchangeable_actors(load_cast_graph(Catalog(spark, data_dir)))
