"""Silver tables updated incrementally from a stream of document versions.

Each table has one row per movie and keeps the row with the latest ``fetched_at``, regardless of
arrival order. The upsert is order-independent and idempotent, so the stream needs no state beyond
the table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.binding import evaluate_once
from callsheet.functions.credits import ACTED_IN, crew_relation, relation_weight
from callsheet.functions.defaults import UNNAMED_CHARACTER, int32, fill_null
from callsheet.operators.rows import deduplicate_by_latest
from callsheet.operators.silver import movie_columns
from callsheet.sources import schemas
from callsheet.sources.versions import MergeOnReadTable
from callsheet.streaming.runs import run_foreach_batch

_MOVIE_SCHEMA = f"{schemas.MOVIE_NODES}, fetched_at timestamp_ntz"
_EDGES_BY_MOVIE_SCHEMA = (
    "id int, fetched_at timestamp_ntz,"
    " edges array<struct<person_id: int, rel_type: string, role_details: string>>"
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return deduplicate_by_latest(versions, ["id"], by=["fetched_at"])


def _open_table(spark: SparkSession, root: str, schema: str) -> MergeOnReadTable:
    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return _get_latest_versions(existing.unionByName(changes.drop("version")))

    return MergeOnReadTable(spark, f"{root}/table", schema, merge)


def _upsert_stream(versions: DataFrame, root: str, schema: str) -> None:
    table = _open_table(versions.sparkSession, root, schema)
    run_foreach_batch(
        versions.where(F.col("id").isNotNull()),
        lambda batch, label: table.add_changes(_get_latest_versions(batch), label),
        f"{root}/checkpoint",
    )


def update_movie_nodes(documents: DataFrame, root: str) -> None:
    """Upsert a stream of movie documents into the movie table under ``root``."""
    _upsert_stream(
        documents.select(*movie_columns(), "fetched_at"), root, _MOVIE_SCHEMA
    )


def read_movie_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest version of each movie, including its ``fetched_at``."""
    return _open_table(spark, root, _MOVIE_SCHEMA).read()


def _build_document_edges(credits: Column) -> Column:
    """Build a document's edges, keeping the minimum ``role_details`` per person and edge type."""

    def build_edge(credit: Column, relation: Column, role: Column) -> Column:
        person_id = int32(credit["id"]).alias("person_id")
        return F.struct(
            person_id, relation.alias("rel_type"), role.alias("role_details")
        )

    def build_cast_edge(credit: Column) -> Column:
        return build_edge(
            credit, F.lit(ACTED_IN), fill_null(credit["character"], UNNAMED_CHARACTER)
        )

    def build_crew_edge(credit: Column) -> Column:
        return build_edge(credit, crew_relation(credit["job"]), credit["job"])

    def deduplicate_sorted(edges: Column) -> Column:
        def is_first_valid(current: Column, index: Column) -> Column:
            previous = F.get(edges, index - 1).dropFields("role_details")
            is_complete = (
                current["person_id"].isNotNull() & current["rel_type"].isNotNull()
            )
            return is_complete & ~current.dropFields("role_details").eqNullSafe(
                previous
            )

        return F.filter(edges, is_first_valid)

    cast = F.transform(credits["cast"], build_cast_edge)
    crew = F.transform(credits["crew"], build_crew_edge)
    all_edges = F.flatten(F.array_compact(F.array(cast, crew)))
    return evaluate_once(F.sort_array(all_edges), deduplicate_sorted)


def update_credit_edges(documents: DataFrame, root: str) -> None:
    """Upsert credit edges under ``root``. A newer document replaces all of its movie's edges."""
    versions = documents.select(
        int32(F.col("id")).alias("id"),
        "fetched_at",
        _build_document_edges(F.col("credits")).alias("edges"),
    )
    _upsert_stream(versions, root, _EDGES_BY_MOVIE_SCHEMA)


def read_credit_edges(spark: SparkSession, root: str) -> DataFrame:
    """Return the cast and key-crew edges from each movie's latest document."""
    edges_by_movie = _open_table(spark, root, _EDGES_BY_MOVIE_SCHEMA).read()
    return (
        edges_by_movie.select(F.col("id").alias("movie_id"), F.inline("edges"))
        .select("person_id", "movie_id", "role_details", "rel_type")
        .withColumn("weight", relation_weight(F.col("rel_type")))
    )
