"""Parsing of credits documents and mapping of their entries to edge types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsheet.functions.binding import evaluate_once
from callsheet.functions.json_values import decode, json_integer, json_string

# Edge types and their weights. Only the crew jobs listed here become edges.
ACTED_IN = "ACTED_IN"
KEY_CREW_RELATIONS = {
    "Director": "DIRECTED",
    "Screenplay": "WROTE",
    "Writer": "WROTE",
    "Original Music Composer": "COMPOSED_MUSIC",
}
CAST_WEIGHT = 1.0
CREW_WEIGHT = 2.0

_CREDITS_SCHEMA = (
    "struct<cast: array<struct<id: variant, character: variant>>,"
    " crew: array<struct<id: variant, job: variant>>>"
)


def crew_relation(job: Column) -> Column:
    """Map a key crew job to its edge type by exact match. Other jobs map to null."""
    return F.coalesce(
        *(
            F.when(job == name, relation)
            for name, relation in KEY_CREW_RELATIONS.items()
        )
    )


def relation_weight(relation: Column) -> Column:
    """Return the weight of an edge type. Key crew edges have twice the weight of cast edges."""
    return F.when(relation == ACTED_IN, CAST_WEIGHT).otherwise(CREW_WEIGHT)


def _cast_entries(entries: Column, role_field: str) -> Column:
    def convert_entry(entry: Column) -> Column:
        role = json_string(entry[role_field]).alias(role_field)
        return F.when(
            entry.isNotNull(), F.struct(json_integer(entry["id"]).alias("id"), role)
        )

    return F.transform(entries, convert_entry)


def decode_credits(body: Column) -> Column:
    """Parse a credits document into the ``credits`` struct of a movie document.

    The result is null unless the body is a JSON object. Non-object entries become null, which
    preserves the billing positions of the remaining entries.
    """

    def to_credits_struct(document: Column) -> Column:
        cast = _cast_entries(document["cast"], "character").alias("cast")
        crew = _cast_entries(document["crew"], "job").alias("crew")
        return F.when(document.isNotNull(), F.struct(cast, crew))

    return evaluate_once(decode(body, _CREDITS_SCHEMA), to_credits_struct)


def credit_counts(credits: Column) -> list[Column]:
    """Return ``cast_count`` and ``crew_count``: 0 for a missing array, null for null credits."""
    return [
        F.when(credits.isNotNull(), F.zeroifnull(F.array_size(credits[field]))).alias(
            name
        )
        for field, name in (("cast", "cast_count"), ("crew", "crew_count"))
    ]
