"""Queries that search, index and impute actor embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.operators.recommend.endpoints import SIMILAR_ACTORS
from callsheet.operators.vectors import actors
from callsheet.operators.vectors.index import train_index
from callsheet.operators.vectors.propagation import impute_embeddings
from callsheet.queries.inputs import (
    answer_request_log,
    load_cast_graph,
    get_requested_targets,
)
from callsheet.sources.catalog import Catalog
from callsheet.sources.index_store import load_index, save_index
from callsheet.sources.scratch import new_scratch_path
from callsheet.sources.versions import replace_table


def similar_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five actors by embedding similarity for each requested name."""
    return answer_request_log(Catalog(spark, data_dir), SIMILAR_ACTORS)


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six exact nearest neighbours of each requested person."""
    catalog = Catalog(spark, data_dir)
    return actors.find_nearest_persons(
        catalog.read("graph_persons"), get_requested_targets(catalog)
    )


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six approximate nearest neighbours of each requested person, using an index."""
    catalog = Catalog(spark, data_dir)
    return actors.find_nearest_persons_approx(
        catalog.read("graph_persons"), get_requested_targets(catalog)
    )


def knn_graph_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the approximate k-NN graph (k=5, no self-loops) of all persons with an embedding."""
    neighbours_df = actors.build_knn_graph(
        Catalog(spark, data_dir).read("graph_persons")
    )
    return replace_table(neighbours_df, new_scratch_path(spark, "neighbours"))


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a vector index; return each person's cell, cell size and centroid cosine."""
    index_path = new_scratch_path(spark, "index")
    vectors_df = actors.filter_valid_embeddings(
        Catalog(spark, data_dir).read("graph_persons")
    )
    save_index(train_index(vectors_df), index_path)
    index = load_index(spark, index_path)
    return index.members.join(F.broadcast(index.cell_table()), "cell_id").select(
        F.col("id").alias("person_id"), "cell_id", "cell_size", "centre_cosine"
    )


def unusable_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report persons with missing or invalid embeddings, with their movie and request counts."""
    catalog = Catalog(spark, data_dir)
    return actors.report_invalid_embeddings(
        catalog.read("graph_persons"),
        catalog.read("graph_acted_in"),
        SIMILAR_ACTORS.requests(catalog.read("actor_requests")),
    )


def propagate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing or invalid embedding from the person's co-stars."""
    catalog = Catalog(spark, data_dir)
    return impute_embeddings(load_cast_graph(catalog), catalog.read("graph_persons"))
