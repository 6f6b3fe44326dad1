"""Parse listing and credits responses from the source API."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.dates import calendar_day
from callsheet.functions.json_slices import extract_array_elements
from callsheet.functions.json_values import (
    decode,
    is_json_object,
    json_integer,
    json_string,
    prepare_json_column,
)
from callsheet.functions.listings import build_record_schema
from callsheet.operators.skew import salted_join
from callsheet.session import ship_package

STATUS_OK = 200

_RESPONSE_KEY = ["response_id", "fetched_at"]
_RECORD_SCHEMA = pa.schema(
    {
        "position": "int32",
        "record": "string",
        "movie_id": "int64",
        "released_on": "string",
    }
)


def filter_successful(responses: DataFrame) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return responses.where(F.col("status") == STATUS_OK)


def parse_listing_entries(responses: DataFrame) -> DataFrame:
    """Return one row per object in the ``results`` of a successful response, keeping duplicates.

    Columns: ``response_id``, ``fetched_at``, ``position``, ``movie_id`` (null unless a JSON
    integer) and ``released_on`` (null unless a valid date).
    """
    schema = f"struct<results: array<{build_record_schema(['id', 'release_date'])}>>"
    fields = F.col("fields")
    elements = F.posexplode(decode(prepare_json_column(responses), schema)["results"])
    return (
        filter_successful(responses)
        .select(*_RESPONSE_KEY, elements.alias("position", "fields"))
        .where(fields.isNotNull())
        .withColumn("movie_id", json_integer(fields["id"]))
        .withColumn("released_on", calendar_day(json_string(fields["release_date"])))
        .drop("fields")
    )


def _parse_records(body: str) -> Iterator[tuple]:
    for position, (record, raw_json) in enumerate(
        extract_array_elements(body, "results")
    ):
        if isinstance(record, dict):
            movie_id = record.get("id")
            release_date = record.get("release_date")
            is_int64 = type(movie_id) is int and -(2**63) <= movie_id < 2**63
            is_ascii_string = isinstance(release_date, str) and release_date.isascii()
            yield position, raw_json, movie_id if is_int64 else None, (
                release_date if is_ascii_string else None
            )


def _extract_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = enumerate(batch["body"])
        parsed = [
            (index, *record)
            for index, body in bodies
            for record in _parse_records(body.as_py() or "")
        ]
        if parsed:
            row_indices, *columns = zip(*parsed)
            response_keys = batch.select(_RESPONSE_KEY).take(pa.array(row_indices))
            records = pa.record_batch(columns, schema=_RECORD_SCHEMA)
            yield pa.record_batch(
                response_keys.columns + records.columns,
                _RESPONSE_KEY + _RECORD_SCHEMA.names,
            )


def parse_listing_records(responses: DataFrame) -> DataFrame:
    """Return the listing entries, each with its raw JSON text preserved verbatim as ``record``."""
    ship_package(responses.sparkSession)
    schema = responses.select(_RESPONSE_KEY).schema.toDDL()
    schema += ", position int, record string, movie_id bigint, released_on string"
    return (
        filter_successful(responses)
        .select(*_RESPONSE_KEY, F.make_valid_utf8("body").alias("body"))
        .mapInArrow(_extract_record_batches, schema)
        .withColumn("released_on", calendar_day(F.col("released_on")))
    )


def newest_credits(responses: DataFrame) -> DataFrame:
    """Return ``fetched_at`` and ``body`` of each movie's latest successful JSON object response."""
    # As a filter, the JSON check would be pushed down below joins and run on rows they discard.
    usable_at = F.when(
        is_json_object(prepare_json_column(responses)), F.col("fetched_at")
    )
    return (
        filter_successful(responses)
        .withColumn("usable_at", usable_at)
        .groupBy("movie_id")
        .agg(
            F.max("usable_at").alias("fetched_at"),
            F.max_by("body", "usable_at").alias("body"),
        )
        .where(F.col("fetched_at").isNotNull())
    )


def attach_credits(movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each movie to its latest valid credits response, dropping movies without one."""
    matched_responses = salted_join(
        responses, movies, "movie_id", ["fetched_at"], "left_semi"
    )
    return newest_credits(matched_responses).join(movies, "movie_id")
