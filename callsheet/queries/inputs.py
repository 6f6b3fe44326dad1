"""Shared helpers that prepare query inputs from the catalog tables."""

from pyspark.sql import DataFrame

from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.recommend.endpoints import Endpoint
from callsheet.operators.recommend.targets import find_targets
from callsheet.plans.serving import answer_names
from callsheet.sizing import repartition_if_small
from callsheet.sources.catalog import Catalog
from callsheet.sources.documents import write_documents
from callsheet.sources.scratch import new_scratch_path


def export_as_json(catalog: Catalog, table: str) -> str:
    """Export a table's documents unchanged as JSON for the silver job and return the directory."""
    output_dir = new_scratch_path(catalog.spark, table)
    write_documents(repartition_if_small(catalog.read(table)), output_dir)
    return output_dir


def load_cast_graph(catalog: Catalog) -> CastGraph:
    """Load all stored acting edges as a graph ready for traversal."""
    return CastGraph.of(catalog.read("graph_acted_in"))


def get_requested_targets(catalog: Catalog) -> DataFrame:
    """Return the stored persons whose name appears in the request log for any endpoint."""
    return find_targets(catalog.read("graph_persons"), catalog.read("actor_requests"))


def answer_request_log(catalog: Catalog, endpoint: Endpoint) -> DataFrame:
    """Persist the endpoint's response for each name in the request log; return them flattened."""
    path = new_scratch_path(catalog.spark, endpoint.name)
    responses = answer_names(
        endpoint, catalog.graph(), catalog.read("actor_requests"), path
    )
    return endpoint.flatten(responses)
