"""Bronze layer: raw source data, partitioned by ingest month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.file_names import credits_file_name, is_page_file
from callsheet.sources import filesystem, schemas
from callsheet.sources.parquet import (
    append,
    create_empty_table,
    read_parquet_if_exists,
    read_parquet,
)


def read_landed_files(
    spark: SparkSession, root: str, month: str | None = None
) -> DataFrame:
    """Read a ``<month>/<file>`` directory tree with one page or credits document per file.

    If ``month`` is given, list only that month's directory and read only page and credits files.
    """
    reader = spark.read.format("binaryFile")
    if month is None:
        files = reader.load(f"{root}/*")
    elif filesystem.exists(spark, root) and not filesystem.exists(
        spark, f"{root}/{month}"
    ):
        return create_empty_table(spark, schemas.LANDED_FILES)
    else:
        files = reader.load(
            f"{root}/{month}", pathGlobFilter="{movies_page_,credits_}*"
        )
    path_parts = F.split("path", "/")
    return files.select(
        F.element_at(path_parts, -1).alias("file_name"),
        F.element_at(path_parts, -2).alias("ingest_month"),
        F.col("modificationTime").cast("timestamp_ntz").alias("written_at"),
        F.col("content").cast("string").alias("body"),
    )


def read_landed_month(spark: SparkSession, path: str, month: str) -> DataFrame:
    """Read one month's page and credits files.

    ``path`` is either a directory tree or a ``.parquet`` table with one row per file.
    """
    if not path.endswith(".parquet"):
        return read_landed_files(spark, path, month)
    files = read_parquet(spark, path, schemas.LANDED_FILES)
    file_name = F.col("file_name")
    is_page_or_credits = is_page_file(file_name) | file_name.startswith("credits_")
    return files.where((F.col("ingest_month") == month) & is_page_or_credits)


@dataclass(frozen=True)
class LandingZone:
    """Append-only tables of listing records and credits documents, partitioned by month.

    Each record or document is stored as a row of raw JSON text rather than as a file, since
    billions of small files are slow to list and read. ``earlier_files`` holds legacy data that was
    landed as individual files, in the format returned by :func:`read_landed_files`.
    """

    spark: SparkSession
    root: str
    earlier_files: DataFrame | None = None

    @property
    def streamed_listings_path(self) -> str:
        """Output path of the streaming ingest. A streaming file sink needs its own directory."""
        return f"{self.root}/streamed_listings"

    def files(self) -> DataFrame:
        """Return the legacy files that predate this landing zone."""
        if self.earlier_files is None:
            return create_empty_table(self.spark, schemas.LANDED_FILES)
        return self.earlier_files

    def listings(self) -> DataFrame:
        """Return all listing records from both batch and streaming ingestion."""
        batch_df, streamed_df = (
            read_parquet_if_exists(self.spark, path, schemas.LANDED_LISTINGS)
            for path in (f"{self.root}/listings", self.streamed_listings_path)
        )
        return batch_df.unionByName(streamed_df)

    def credits(self) -> DataFrame:
        """Return all landed credits documents."""
        return read_parquet_if_exists(
            self.spark, f"{self.root}/credits", schemas.LANDED_CREDITS
        )

    def append_listings(self, records: DataFrame, month: str) -> None:
        """Append records to a month's partition, skipping any written by an interrupted run."""
        key_columns = ["response_id", "fetched_at", "position"]
        existing_records = self.listings().where(F.col("ingest_month") == month)
        new_records = records.join(existing_records, key_columns, "left_anti").select(
            *key_columns, "movie_id", "record", F.lit(month).alias("ingest_month")
        )
        append(new_records, f"{self.root}/listings", "ingest_month")

    def append_credits(self, documents: DataFrame) -> int:
        """Append credits documents, partitioned by ``ingest_month``, and return the row count."""
        file_name = credits_file_name(F.col("movie_id")).alias("file_name")
        credits_df = documents.select(
            "movie_id", file_name, "fetched_at", "body", "ingest_month"
        )
        return append(credits_df, f"{self.root}/credits", "ingest_month")
