"""Intermediate job results, for tracing row lineage and debugging dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators import gold, landed, responses, silver
from callsheet.operators.recommend import linked_movies
from callsheet.operators.recommend.endpoints import answer_log
from callsheet.plans import ingest
from callsheet.queries.inputs import (
    load_cast_graph,
    export_as_json,
    get_requested_targets,
)
from callsheet.sources import schemas
from callsheet.sources.catalog import Catalog
from callsheet.sources.documents import read_documents
from callsheet.sources.landing import LandingZone
from callsheet.sources.marks import get_latest_watermark
from callsheet.sources.scratch import new_scratch_path


def released_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing entries released on or after the watermark, by response and position."""
    catalog = Catalog(spark, data_dir)
    entries_df = responses.parse_listing_entries(catalog.read("listing_responses"))
    recent_df = entries_df.where(
        F.col("released_on") >= get_latest_watermark(catalog.read("hwm_state"))
    )
    return recent_df.select("response_id", "position", "movie_id", "released_on")


def distinct_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie IDs in each month's landed listing pages."""
    return landed.extract_listed_movies(
        Catalog(spark, data_dir).read("bronze_files")
    ).distinct()


def attach_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits response that a backfill would write for each pending month and movie."""
    catalog = Catalog(spark, data_dir)
    zone = LandingZone(
        spark, new_scratch_path(spark, "bronze"), catalog.read("bronze_files")
    )
    pending_df = ingest.build_credits_work_list(zone).where(~F.col("is_landed"))
    documents_df = responses.attach_credits(
        pending_df, catalog.read("credit_responses")
    )
    return documents_df.select("ingest_month", "movie_id", "fetched_at", "body")


def scan_json_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie documents from multi-line JSON files, as the silver job does."""
    json_dir = export_as_json(Catalog(spark, data_dir), "movie_docs")
    return read_documents(spark, json_dir, schemas.MOVIE_DOCUMENTS)


def explode_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cast entry, before type conversion and deduplication."""
    return silver.cast_entries(Catalog(spark, data_dir).read("movie_docs"))


def explode_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crew entry, before filtering by job."""
    return silver.crew_entries(Catalog(spark, data_dir).read("movie_docs"))


def key_crew_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key-crew entries with their edge types."""
    return silver.extract_key_crew_credits(Catalog(spark, data_dir).read("movie_docs"))


def cast_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver cast edges without writing them."""
    return silver.cast_edges(Catalog(spark, data_dir).read("movie_docs"))


def crew_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver key-crew edges without writing them."""
    return silver.crew_edges(Catalog(spark, data_dir).read("movie_docs"))


def gold_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie nodes that the pending batch would upsert."""
    return gold.build_movie_nodes(Catalog(spark, data_dir).loader_batch())


def gold_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person nodes that the pending batch would upsert."""
    return gold.build_person_nodes(Catalog(spark, data_dir).loader_batch())


def gold_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per distinct role in the pending batch, including invalid roles."""
    return gold.get_submitted_edges(Catalog(spark, data_dir).loader_batch())


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending edges to upsert: one per person and movie, with both nodes resolved."""
    catalog = Catalog(spark, data_dir)
    return gold.get_accepted_edges(
        catalog.loader_batch(), catalog.read("graph_movies")
    ).select(*gold.EDGE_KEY, "character_name")


def co_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requested person, movie and co-star."""
    catalog = Catalog(spark, data_dir)
    paths_df = (
        load_cast_graph(catalog).bare().meetings_of(get_requested_targets(catalog))
    )
    return paths_df.select("target_id", "movie_id", "person_id")


def count_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate's score for each requested person, before the top-k limit."""
    catalog = Catalog(spark, data_dir)
    graph = load_cast_graph(catalog).bare()
    targets = linked_movies.each_on_their_own(get_requested_targets(catalog))
    scores_df = linked_movies.all_scores(
        graph, targets, linked_movies.appearances(graph)
    )
    return scores_df.toDF("target_id", "candidate_id", "score")


def result_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and JSON response for each endpoint and name in the request log."""
    catalog = Catalog(spark, data_dir)
    return answer_log(catalog.graph(), catalog.read("actor_requests"))
