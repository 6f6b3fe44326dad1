"""Queries that build the silver tables and audit their source documents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.operators import document_audits, history
from callsheet.plans import silver
from callsheet.plans.silver import (
    CAST_EDGES,
    CREW_EDGES,
    MOVIE_NODES,
    PERSON_NODES,
    SilverLayer,
)
from callsheet.queries.inputs import export_as_json
from callsheet.sources.catalog import TABLE_SCHEMAS, Catalog
from callsheet.sources.documents import read_documents
from callsheet.sources.scratch import new_scratch_path
from callsheet.sources.versions import replace_table


def _rebuild_tables(
    spark: SparkSession, data_dir: str, source_table: str, *tables: str
) -> DataFrame:
    """Rebuild the given silver tables from JSON documents and return their union."""
    json_dir = export_as_json(Catalog(spark, data_dir), source_table)
    layer = SilverLayer(spark, new_scratch_path(spark, "silver"))
    layer.refresh(read_documents(spark, json_dir, TABLE_SCHEMAS[source_table]), *tables)
    return reduce(DataFrame.union, map(layer.read, tables))


def movie_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver movie table."""
    return _rebuild_tables(spark, data_dir, "movie_docs", MOVIE_NODES)


def person_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver person table."""
    return _rebuild_tables(spark, data_dir, "person_docs", PERSON_NODES)


def credit_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver cast and key-crew edge tables."""
    return _rebuild_tables(spark, data_dir, "movie_docs", CAST_EDGES, CREW_EDGES)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four silver tables and return their union with table name, IDs and label."""
    catalog = Catalog(spark, data_dir)
    movies_path, persons_path = run_concurrently(
        spark,
        lambda: export_as_json(catalog, "movie_docs"),
        lambda: export_as_json(catalog, "person_docs"),
    )
    layer = silver.build_silver(
        spark, movies_path, persons_path, new_scratch_path(spark, "silver")
    )
    renames_by_table = {
        MOVIE_NODES: {"id": "movie_id", "title": "label"},
        PERSON_NODES: {"id": "person_id", "name": "label"},
        CAST_EDGES: {"role_details": "label"},
        CREW_EDGES: {"role_details": "label"},
    }
    tables = [
        layer.read(table)
        .withColumnsRenamed(renames)
        .withColumn("table_name", F.lit(table))
        for table, renames in renames_by_table.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return combined_df.select(
        "table_name", "person_id", "movie_id", "rel_type", "label", "weight"
    )


def credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of added, changed and withdrawn cast and key-crew credits."""
    history_df = history.build_credit_history(
        Catalog(spark, data_dir).read("movie_docs")
    )
    return replace_table(history_df, new_scratch_path(spark, "history"))


def build_loader_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph loader's two input tables from raw documents and return the edge table."""
    catalog = Catalog(spark, data_dir)
    batch = silver.build_loader_batch_from_documents(
        catalog.read("movie_docs"),
        catalog.read("person_docs"),
        new_scratch_path(spark, "batch"),
    )
    return batch.edges


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and invalid values per document field."""
    catalog = Catalog(spark, data_dir)
    return document_audits.profile_field_quality(
        catalog.read("movie_docs"), catalog.read("person_docs")
    )


def credits_without_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credited people with no person document, for the crawler to fetch."""
    catalog = Catalog(spark, data_dir)
    return document_audits.find_credits_without_person(
        catalog.read("movie_docs"), catalog.read("person_docs")
    )
