"""End-to-end pipeline under a single root folder. Rerun it to complete an interrupted run."""

from datetime import date

from pyspark.sql import DataFrame

from callsheet.model import Graph
from callsheet.operators import landed, silver
from callsheet.plans.gold import load_batch
from callsheet.plans.ingest import backfill_credits, ingest_listings
from callsheet.plans.silver import SilverLayer
from callsheet.sources.graph_store import GraphStore
from callsheet.sources.landing import LandingZone
from callsheet.sources.marks import MarkStore


def build_graph_from_documents(
    movie_documents: DataFrame, person_documents: DataFrame, root: str
) -> Graph:
    """Rebuild ``<root>/silver``, load it into ``<root>/gold`` and return the resulting graph."""
    spark = movie_documents.sparkSession
    layer = SilverLayer(spark, f"{root}/silver")
    layer.refresh_all(movie_documents, person_documents)
    store = GraphStore(spark, f"{root}/gold")
    load_batch(layer.export_loader_batch(), store)
    return store.read()


def build_graph_from_responses(
    listing_responses: DataFrame,
    credit_responses: DataFrame,
    person_documents: DataFrame,
    root: str,
    run_date: date,
    previous_watermarks: DataFrame | None = None,
) -> Graph:
    """Ingest listings and credits into ``<root>/bronze``, then build silver and gold from them."""
    spark = listing_responses.sparkSession
    zone = LandingZone(spark, f"{root}/bronze")
    watermark_store = MarkStore(spark, f"{root}/marks", previous_watermarks)
    ingest_listings(listing_responses, zone, watermark_store, run_date)
    backfill_credits(credit_responses, zone, run_date=run_date)
    # Deduplicate listings before the join so that each movie's credits are attached only once.
    movies = silver.movie_nodes(landed.parse_listings(zone.listings()))
    documents = movies.join(landed.get_latest_credits(zone.credits()), "id", "left")
    return build_graph_from_documents(documents, person_documents, root)
