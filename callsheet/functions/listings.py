"""Field decoding for listing records, the source's per-movie summaries."""

from collections.abc import Iterable

from pyspark.sql import Column

from callsheet.functions.json_values import json_integer, json_number, json_string

_FIELD_DECODERS = {
    "id": json_integer,
    "title": json_string,
    "release_date": json_string,
    "popularity": json_number,
    "vote_average": json_number,
    "vote_count": json_integer,
}
LISTING_FIELDS = tuple(_FIELD_DECODERS)


def build_record_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema that extracts only the given fields from a record."""
    return "struct<" + ", ".join(f"{field}: variant" for field in fields) + ">"


def extract_typed_fields(record: Column, fields: Iterable[str]) -> list[Column]:
    """Return one typed column per field of a decoded record. Type mismatches become null."""
    return [_FIELD_DECODERS[field](record[field]).alias(field) for field in fields]
