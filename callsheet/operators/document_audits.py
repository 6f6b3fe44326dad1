"""Data quality reports on the raw documents, and drift checks against the stored graph."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.credits import ACTED_IN
from callsheet.functions.dates import calendar_day
from callsheet.functions.defaults import int32
from callsheet.model import Graph
from callsheet.operators import silver
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import materialize


def _field_metrics(
    field: str, value: Column, is_empty: Column, is_invalid: Column
) -> Column:
    return F.struct(
        F.lit(field).alias("field"),
        F.count("*").alias("total"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(is_empty).alias("empty_count"),
        F.count_if(is_invalid).alias("invalid_count"),
    )


def _number_field_metrics(field: str, column: str) -> Column:
    value = F.col(column)
    return _field_metrics(
        field, value, F.lit(False), value.isNotNull() & int32(value).isNull()
    )


def _text_field_metrics(field: str, column: str) -> Column:
    value = F.col(column)
    return _field_metrics(field, value, value == "", F.lit(False))


def _date_field_metrics(field: str, column: str) -> Column:
    value = F.col(column)
    return _field_metrics(
        field, value, value == "", (value != "") & calendar_day(value).isNull()
    )


def profile_field_quality(
    movie_documents: DataFrame, person_documents: DataFrame
) -> DataFrame:
    """Count the null, empty and invalid values of each field.

    These are the values that the silver layer would default, lose in a cast or pass on malformed.
    """
    movie_metrics = [
        _number_field_metrics("movie.id", "id"),
        _text_field_metrics("movie.title", "title"),
        _date_field_metrics("movie.release_date", "release_date"),
        _number_field_metrics("movie.vote_count", "vote_count"),
    ]
    cast_metrics = [
        _number_field_metrics("cast.id", "person_id"),
        _text_field_metrics("cast.character", "character"),
    ]
    crew_metrics = [
        _number_field_metrics("crew.id", "person_id"),
        _text_field_metrics("crew.job", "job"),
    ]
    person_metrics = [
        _number_field_metrics("person.id", "id"),
        _text_field_metrics("person.known_for_department", "known_for_department"),
    ]
    reports = [
        movie_documents.agg(F.array(movie_metrics).alias("tallies")),
        silver.cast_entries(movie_documents).agg(F.array(cast_metrics)),
        silver.crew_entries(movie_documents).agg(F.array(crew_metrics)),
        person_documents.agg(F.array(person_metrics)),
    ]
    return reduce(DataFrame.union, reports).select(F.inline("tallies"))


def find_credits_without_person(
    movie_documents: DataFrame, person_documents: DataFrame
) -> DataFrame:
    """Return actors and key crew with no person document, with counts of the affected movies."""
    is_cast_credit = F.col("rel_type") == ACTED_IN
    known_person_ids = person_documents.select(
        F.col("id").alias("person_id")
    ).distinct()
    return (
        silver.extract_cast_credits(movie_documents)
        .union(silver.extract_key_crew_credits(movie_documents))
        .dropna(subset=["person_id", "movie_id"])
        .groupBy("person_id", "movie_id")
        .agg(
            F.bool_or(is_cast_credit).alias("in_cast"),
            F.bool_or(~is_cast_credit).alias("in_crew"),
        )
        .groupBy("person_id")
        .agg(
            F.count_if("in_cast").alias("cast_movies"),
            F.count_if("in_crew").alias("crew_movies"),
            F.count("*").alias("movies"),
        )
        .join(known_person_ids, "person_id", "left_anti")
    )


def find_stale_edges(movie_documents: DataFrame, graph: Graph) -> DataFrame:
    """Return acting edges that are withdrawn, missing or changed according to the latest documents.

    A movie is skipped if its latest document has a null cast array. An empty array is compared.
    """
    latest_documents = materialize(
        movie_documents.groupBy("id")
        .agg(F.max_by(F.struct("credits.cast"), "fetched_at").alias("credits"))
        .where(F.col("credits.cast").isNotNull())
        .join(graph.movies, "id", "left_semi")
    )
    document_edges = (
        silver.extract_cast_credits(latest_documents)
        .where(F.col("person_id").isNotNull())
        .groupBy("person_id", "movie_id")
        .agg(F.min("role_details").alias("document_character"))
    )
    movie_ids = latest_documents.select(F.col("id").alias("movie_id"))
    stored_edges = salted_join(
        graph.acted_in, movie_ids, "movie_id", ["person_id"], "left_semi"
    ).select(
        "person_id",
        "movie_id",
        F.col("character_name").alias("stored_character"),
        F.lit(True).alias("is_stored"),
    )
    finding = (
        F.when(F.col("document_character").isNull(), "withdrawn")
        .when(F.col("is_stored").isNull(), "missing")
        .when(
            ~F.col("stored_character").eqNullSafe(F.col("document_character")),
            "changed",
        )
    )
    return (
        stored_edges.join(document_edges, ["person_id", "movie_id"], "full")
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .select(
            "person_id", "movie_id", "finding", "stored_character", "document_character"
        )
    )
