"""Queries that run each streaming job until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.model import LoaderBatch
from callsheet.sources.catalog import Catalog
from callsheet.sources.graph_store import GraphStore
from callsheet.sources.landing import LandingZone
from callsheet.sources.scratch import new_scratch_path
from callsheet.streaming import bronze, co_stars, graph_load, requests, silver
from callsheet.streaming.credit_match import CreditMatcher


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all listings, then count records and distinct responses per month and movie."""
    zone = LandingZone(spark, new_scratch_path(spark, "bronze"))
    bronze.land_listings(Catalog(spark, data_dir).stream("listing_responses"), zone)
    grouped_listings = zone.listings().groupBy("ingest_month", "movie_id")
    return grouped_listings.agg(
        F.count("*").alias("records"),
        F.count_distinct("response_id").alias("responses"),
    )


def stream_backfill_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill credits for each pending month and movie, returning one row per saved document."""
    catalog = Catalog(spark, data_dir)
    zone = LandingZone(
        spark, new_scratch_path(spark, "bronze"), catalog.read("bronze_files")
    )
    bronze.land_credits(catalog.stream("credit_responses"), zone)
    return zone.credits().select("ingest_month", "movie_id", "file_name", "fetched_at")


def stream_movie_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the movie table with the latest version of each document."""
    output_path = new_scratch_path(spark, "movies")
    silver.update_movie_nodes(
        Catalog(spark, data_dir).stream("movie_docs"), output_path
    )
    return silver.read_movie_nodes(spark, output_path)


def stream_credit_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cast and key-crew edges with the latest version of each document."""
    output_path = new_scratch_path(spark, "edges")
    silver.update_credit_edges(
        Catalog(spark, data_dir).stream("movie_docs"), output_path
    )
    return silver.read_credit_edges(spark, output_path)


def stream_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream movies and edges into the graph store and return every edge with its load state."""
    catalog = Catalog(spark, data_dir)
    store = GraphStore(spark, new_scratch_path(spark, "gold"), seed=catalog.graph())
    streams = LoaderBatch(
        catalog.stream("movies_flattened"), catalog.stream("acted_in_edges")
    )
    graph_load.load_graph(streams, store)
    return graph_load.read_edge_states(store)


def stream_listing_credit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each listing entry to the credits fetched for its movie within 30 days."""
    catalog = Catalog(spark, data_dir)
    matcher = CreditMatcher(spark, new_scratch_path(spark, "matches"))
    matcher.update(
        catalog.stream("listing_responses"), catalog.stream("credit_responses")
    )
    return matcher.read()


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one response per alternatives request, including not-found responses."""
    catalog = Catalog(spark, data_dir)
    output_path = new_scratch_path(spark, "responses")
    requests.answer_requests(
        catalog.stream("actor_requests"), catalog.graph(), output_path
    )
    return requests.read_responses(spark, output_path)


def stream_co_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count shared movies per actor pair from the edge stream."""
    output_path = new_scratch_path(spark, "co_stars")
    co_stars.update_co_star_counts(
        Catalog(spark, data_dir).stream("acted_in_edges"), output_path
    )
    return co_stars.read_co_star_counts(spark, output_path)
