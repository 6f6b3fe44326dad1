"""Spelling suggestions for requested names that have no exact match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.model import Graph
from callsheet.operators.rows import top_k_per_key


def _normalize_name(column_name: str) -> Column:
    """Normalize whitespace and apply a collation that ignores case, accents and Unicode form."""
    trimmed = F.trim(F.regexp_replace(column_name, r"[\s\p{Z}]+", " "))
    return F.collate(F.nullif(trimmed, F.lit("")), "UNICODE_CI_AI").alias("loose_name")


def suggest_name_corrections(graph: Graph, request_log: DataFrame) -> DataFrame:
    """Return ``(actor_name, requests, suggested_name)`` for names that only match once normalized.

    If several stored spellings match, suggest the one of the person with the most movies.
    """
    movie_counts = graph.acted_in.groupBy(F.col("person_id").alias("id")).count()
    spellings = graph.persons.join(movie_counts, "id", "left").select(
        _normalize_name("name"), "name", "count"
    )
    suggestions = top_k_per_key(
        spellings, ["loose_name"], [F.desc_nulls_last("count"), "name"], 1
    )
    stored_names = graph.persons.select(F.col("name").alias("actor_name")).distinct()
    return (
        request_log.groupBy("actor_name")
        .agg(F.count_distinct("request_id").alias("requests"))
        .join(stored_names, "actor_name", "left_anti")
        .select("*", _normalize_name("actor_name"))
        .join(suggestions, "loose_name")
        .select("actor_name", "requests", F.col("name").alias("suggested_name"))
    )
