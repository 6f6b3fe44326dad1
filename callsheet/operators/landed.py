"""Parse movies and credits from landed files and records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.credits import decode_credits
from callsheet.functions.file_names import (
    credited_movie,
    credits_file_number,
    is_page_file,
)
from callsheet.functions.json_values import decode, prepare_json_column
from callsheet.functions.listings import (
    LISTING_FIELDS,
    build_record_schema,
    extract_typed_fields,
)
from callsheet.operators.rows import deduplicate_by_latest


def page_records(files: DataFrame, fields: Sequence[str] = LISTING_FIELDS) -> DataFrame:
    """Return one typed row per object in a page file, with its month, file name and position."""
    elements = F.posexplode(
        decode(prepare_json_column(files), f"array<{build_record_schema(fields)}>")
    )
    return (
        files.where(is_page_file(F.col("file_name")))
        .select("ingest_month", "file_name", elements.alias("position", "record"))
        .where(F.col("record").isNotNull())
        .select(
            "ingest_month",
            "file_name",
            "position",
            *extract_typed_fields(F.col("record"), fields),
        )
    )


def parse_listings(
    listings: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Parse landed listing records and append their fields as typed columns."""
    record = prepare_json_column(listings, "record")
    decoded = listings.withColumn(
        "decoded", decode(record, build_record_schema(fields))
    )
    return decoded.select(
        *listings.columns, *extract_typed_fields(F.col("decoded"), fields)
    )


def extract_listed_movies(files: DataFrame) -> DataFrame:
    """Return ``(ingest_month, movie_id)`` for each page record with an id, keeping duplicates."""
    records = page_records(files, ["id"])
    return records.select("ingest_month", F.col("id").alias("movie_id")).dropna()


def filter_credits_files(files: DataFrame) -> DataFrame:
    """Return ``(ingest_month, movie_id, body)`` for files with a credits file name, valid or not."""
    with_movie_id = files.select(
        "ingest_month", credited_movie(F.col("file_name")).alias("movie_id"), "body"
    )
    return with_movie_id.where(F.col("movie_id").isNotNull())


def _parse_credit_array(credits: Column, kind: str, role_field: str) -> Column:
    """Convert the cast or crew array to an array of credit entry structs, dropping nulls."""

    def to_entry_struct(entry: Column, position: Column) -> Column:
        fields = F.struct(
            F.lit(kind).alias("credit_kind"),
            position.alias("position"),
            entry["id"].alias("person_id"),
            entry[role_field].alias("role_details"),
        )
        return F.when(entry.isNotNull(), fields)

    return F.coalesce(
        F.array_compact(F.transform(credits[kind], to_entry_struct)), F.array()
    )


def explode_credit_entries(files: DataFrame) -> DataFrame:
    """Return one row per cast or crew entry of each file, in billing order, keeping duplicates.

    ``movie_id`` comes from the file name; any id in the body is ignored.
    """
    documents = files.select(
        "ingest_month",
        "file_name",
        credits_file_number(F.col("file_name")).alias("movie_id"),
        decode_credits(prepare_json_column(files)).alias("credits"),
    ).where(F.col("movie_id").isNotNull())
    credits = F.col("credits")
    entries = F.concat(
        _parse_credit_array(credits, "cast", "character"),
        _parse_credit_array(credits, "crew", "job"),
    )
    return documents.select("ingest_month", "file_name", "movie_id", F.inline(entries))


def get_latest_credits(documents: DataFrame) -> DataFrame:
    """Return the decoded ``credits`` per movie ``id`` from the latest month with a valid document."""
    # Exploding, rather than filtering on the decoded value, parses each body only once.
    valid_credits = F.explode(
        F.array_compact(F.array(decode_credits(prepare_json_column(documents))))
    )
    decoded = documents.select(
        F.col("movie_id").alias("id"),
        F.col("ingest_month").alias("credits_month"),
        valid_credits.alias("credits"),
    )
    return deduplicate_by_latest(decoded, ["id"], by=["credits_month"])


def build_movie_documents(files: DataFrame) -> DataFrame:
    """Build one nested document per listed movie from its latest listing record and credits."""
    records = page_records(files).where(F.col("id").isNotNull())
    listings = deduplicate_by_latest(
        records, ["id"], by=["ingest_month", "file_name", "position"]
    )
    return listings.select(
        *LISTING_FIELDS, F.col("ingest_month").alias("listing_month")
    ).join(get_latest_credits(filter_credits_files(files)), "id", "left")
