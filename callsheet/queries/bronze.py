"""Bronze layer queries that ingest, scan and audit source data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.credits import credit_counts
from callsheet.operators import bronze_audits, landed
from callsheet.plans import ingest
from callsheet.sources.catalog import Catalog
from callsheet.sources.landing import LandingZone
from callsheet.sources.marks import MarkStore, get_latest_watermark
from callsheet.sources.scratch import new_scratch_path

# Use fixed defaults instead of the current date to keep results deterministic.
RUN_DATE = date(2026, 1, 5)
BACKFILL_MONTH = "2025-06"


def _create_zone_and_watermark_store(catalog: Catalog) -> tuple[LandingZone, MarkStore]:
    root = new_scratch_path(catalog.spark, "ingest")
    watermarks = MarkStore(catalog.spark, f"{root}/marks", catalog.read("hwm_state"))
    return LandingZone(catalog.spark, f"{root}/bronze"), watermarks


def ingest_movies(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run one listing ingestion and return each landed record with the new watermark."""
    catalog = Catalog(spark, data_dir)
    zone, watermarks = _create_zone_and_watermark_store(catalog)
    ingest.ingest_listings(
        catalog.read("listing_responses"), zone, watermarks, run_date
    )
    fields = ["id", "title", "release_date"]
    return landed.parse_listings(zone.listings(), fields).select(
        "ingest_month",
        *fields,
        F.array_size(F.json_object_keys("record")).alias("field_count"),
        F.lit(watermarks.last_committed()).alias("new_mark"),
    )


def ingest_run_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one listing ingestion per month of responses and return the counts for each run."""
    catalog = Catalog(spark, data_dir)
    zone, watermarks = _create_zone_and_watermark_store(catalog)
    ingest.ingest_backlog(catalog.read("listing_responses"), zone, watermarks)
    return watermarks.runs().drop("last_updated")


def backfill_credits(
    spark: SparkSession, data_dir: str, month: str = BACKFILL_MONTH
) -> DataFrame:
    """Backfill a month's missing credits and return the outcome for each listed movie."""
    catalog = Catalog(spark, data_dir)
    zone = LandingZone(
        spark, new_scratch_path(spark, "bronze"), catalog.read("bronze_files")
    )
    return ingest.backfill_credits(
        catalog.read("credit_responses"), zone, month
    ).outcomes


def assemble_movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested movie documents from landed files and return one summary row per document."""
    files = Catalog(spark, data_dir).read("bronze_files")
    return ingest.assemble_documents(
        files, new_scratch_path(spark, "documents")
    ).select(
        "id",
        "title",
        "release_date",
        "popularity",
        "listing_month",
        "credits_month",
        *credit_counts(F.col("credits")),
    )


def scan_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed listing pages into one typed row per record."""
    return landed.page_records(Catalog(spark, data_dir).read("bronze_files"))


def scan_landed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed credits files into one row per cast or crew entry."""
    return landed.explode_credit_entries(Catalog(spark, data_dir).read("bronze_files"))


def pending_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawler's backlog: the (month, movie) pairs that are still missing credits."""
    catalog = Catalog(spark, data_dir)
    return bronze_audits.find_pending_credits(
        catalog.read("bronze_files"), catalog.read("credit_responses")
    )


def landed_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed page files, records and movies per ingest month."""
    return bronze_audits.count_by_ingest_month(
        Catalog(spark, data_dir).read("bronze_files")
    )


def validate_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed files and return the validation result for every file."""
    files = Catalog(spark, data_dir).read("bronze_files")
    return ingest.quarantine_files(files, new_scratch_path(spark, "quarantine"))


def crawl_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive listing pages missing from each crawl."""
    return bronze_audits.find_page_gaps(
        Catalog(spark, data_dir).read("listing_responses")
    )


def missed_late_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed movies that the watermark filter permanently excludes from ingestion."""
    catalog = Catalog(spark, data_dir)
    return bronze_audits.find_missed_listings(
        catalog.read("listing_responses"),
        catalog.read("bronze_files"),
        get_latest_watermark(catalog.read("hwm_state")),
    )
