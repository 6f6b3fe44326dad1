"""Flatten nested documents into typed node and edge tables.

Deduplication keeps the minimum row per key, so the output does not depend on document order or
on duplicate documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.credits import ACTED_IN, crew_relation, relation_weight
from callsheet.functions.defaults import (
    DEFAULT_DEPARTMENT,
    UNKNOWN_RELEASE_DATE,
    UNKNOWN_TITLE,
    UNNAMED_CHARACTER,
    int32,
    fill_null,
)
from callsheet.model import LoaderBatch
from callsheet.operators.rows import deduplicate_by_min
from callsheet.operators.skew import salted_join


def movie_columns() -> list[Column]:
    """Return a movie document's scalar columns, with silver types and defaults applied."""
    return [
        int32(F.col("id")).alias("id"),
        fill_null("title", UNKNOWN_TITLE).alias("title"),
        F.col("popularity").cast("float"),
        fill_null("release_date", UNKNOWN_RELEASE_DATE).alias("release_date"),
        F.col("vote_average").cast("float"),
        int32(F.col("vote_count")).alias("vote_count"),
    ]


def movie_nodes(documents: DataFrame) -> DataFrame:
    """Return one typed row per movie id. Null and overflowing ids collapse into one null-id row."""
    return deduplicate_by_min(documents.select(movie_columns()), ["id"])


def person_nodes(documents: DataFrame) -> DataFrame:
    """Return one typed row per person id. Null names are not filled with a default."""
    typed_df = documents.select(
        int32(F.col("id")).alias("id"),
        "name",
        fill_null("known_for_department", DEFAULT_DEPARTMENT).alias("primary_role"),
        F.col("popularity").cast("float"),
    )
    return deduplicate_by_min(typed_df, ["id"])


def cast_entries(documents: DataFrame) -> DataFrame:
    """Explode cast entries into raw ``(movie_id, person_id, character)`` rows."""
    entries = F.inline("credits.cast").alias("person_id", "character")
    return documents.select(F.col("id").alias("movie_id"), entries)


def crew_entries(documents: DataFrame) -> DataFrame:
    """Explode crew entries into raw ``(movie_id, person_id, job)`` rows."""
    entries = F.inline("credits.crew").alias("person_id", "job")
    return documents.select(F.col("id").alias("movie_id"), entries)


def extract_cast_credits(documents: DataFrame) -> DataFrame:
    """Return ``(person_id, movie_id, rel_type, role_details)`` for each cast entry."""
    return cast_entries(documents).select(
        "person_id",
        "movie_id",
        F.lit(ACTED_IN).alias("rel_type"),
        fill_null("character", UNNAMED_CHARACTER).alias("role_details"),
    )


def extract_key_crew_credits(documents: DataFrame) -> DataFrame:
    """Return ``(person_id, movie_id, rel_type, role_details)`` per director, writer or composer."""
    crew_df = crew_entries(documents).select(
        "person_id",
        "movie_id",
        crew_relation(F.col("job")).alias("rel_type"),
        F.col("job").alias("role_details"),
    )
    return crew_df.where(F.col("rel_type").isNotNull())


def _build_edges(credits_df: DataFrame) -> DataFrame:
    endpoint_cols = [
        int32(F.col(name)).alias(name) for name in ("person_id", "movie_id")
    ]
    return (
        credits_df.groupBy(*endpoint_cols, "rel_type")
        .agg(F.min("role_details").alias("role_details"))
        .select("person_id", "movie_id", "role_details", "rel_type")
        .withColumn("weight", relation_weight(F.col("rel_type")))
    )


def cast_edges(documents: DataFrame) -> DataFrame:
    """Return one acting edge per person and movie."""
    return _build_edges(extract_cast_credits(documents))


def crew_edges(documents: DataFrame) -> DataFrame:
    """Return one key-crew edge per person, movie and edge type."""
    return _build_edges(extract_key_crew_credits(documents))


def credit_links(documents: DataFrame) -> DataFrame:
    """Return the distinct ``(person_id, movie_id, rel_type, weight)`` rows for cast and key crew.

    This is the weighted graph used for analysis: ids stay 64-bit, and null ids are dropped.
    """
    credits_df = extract_cast_credits(documents).union(
        extract_key_crew_credits(documents)
    )
    links_df = credits_df.drop("role_details").dropna().distinct()
    return links_df.withColumn("weight", relation_weight(F.col("rel_type")))


def loader_batch(
    movies: DataFrame, persons: DataFrame, acting_edges: DataFrame
) -> LoaderBatch:
    """Reshape silver tables for the graph loader. Actors without a person row get a null name."""
    edges_df = acting_edges.dropna(subset=["person_id", "movie_id"])
    names_df = persons.select(F.col("id").alias("person_id"), "name")
    joined_df = salted_join(
        edges_df, names_df, "person_id", spread_by=["movie_id"], how="left"
    )
    return LoaderBatch(
        movies=movies.dropna(subset=["id"]).select(
            "id", "title", "release_date", "popularity"
        ),
        edges=joined_df.select(
            F.col("person_id").alias("actor_id"),
            F.col("name").alias("actor_name"),
            "movie_id",
            F.col("role_details").alias("character_name"),
        ),
    )
