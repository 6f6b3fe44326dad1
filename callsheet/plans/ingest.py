"""Bronze jobs: ingest listings incrementally from the watermark, then backfill missing credits.

These jobs read the crawler's stored responses and never call the source themselves.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.concurrency import run_concurrently
from callsheet.functions.credits import credit_counts, decode_credits
from callsheet.functions.dates import in_month, month_of
from callsheet.functions.json_values import prepare_json_column
from callsheet.operators import landed
from callsheet.operators.bronze_audits import validate_files
from callsheet.operators.responses import attach_credits, parse_listing_records
from callsheet.sources.documents import read_documents, write_documents
from callsheet.sources.landing import LandingZone
from callsheet.sources.marks import IngestRun, MarkStore
from callsheet.sources.scratch import cached, materialize
from callsheet.sources.versions import VersionedFolder, replace_table

logger = logging.getLogger(__name__)

MOVIE_MONTH_KEY = ["ingest_month", "movie_id"]


def ingest_listings(
    responses: DataFrame,
    zone: LandingZone,
    watermark_store: MarkStore,
    run_date: date,
    since: date | None = None,
) -> IngestRun:
    """Ingest movies released on or after the watermark into the run month's partition.

    ``since`` overrides the stored watermark. The watermark advances to the run date only after the
    write succeeds, even if no records were written. An interrupted run restarts from the previous
    watermark and appends only the missing records.
    """
    watermark = since or watermark_store.mark()
    month = f"{run_date:%Y-%m}"
    is_eligible = F.col("released_on") >= watermark
    with cached(parse_listing_records(responses)) as records:
        counts_df = records.agg(
            F.count("*"),
            F.count_if(is_eligible),
            F.count_distinct(F.when(is_eligible, F.col("movie_id"))),
        )
        counts, _ = run_concurrently(
            zone.spark,
            counts_df.first,
            lambda: zone.append_listings(records.where(is_eligible), month),
        )
    run = IngestRun(month, run_date, watermark, *counts)
    watermark_store.commit(run)
    logger.info("Landed listings: %s", run)
    return run


def ingest_backlog(
    responses: DataFrame, zone: LandingZone, watermark_store: MarkStore
) -> list[IngestRun]:
    """Ingest listings one month of responses at a time, in order, and return the new runs.

    Each run date is the month's latest fetch date and becomes the next run's watermark. Runs
    completed by an earlier attempt are skipped.
    """
    fetched_at = F.col("fetched_at")
    run_dates_df = responses.groupBy(month_of(fetched_at)).agg(
        F.max(fetched_at).cast("date")
    )
    completed_dates = {
        row.run_date
        for row in watermark_store.runs().select("run_date").distinct().collect()
    }
    runs, previous_date = [], None
    for month, run_date in sorted(run_dates_df.collect()):
        if run_date not in completed_dates:
            month_df = responses.where(in_month(fetched_at, month))
            runs.append(
                ingest_listings(
                    month_df, zone, watermark_store, run_date, since=previous_date
                )
            )
        previous_date = run_date
    return runs


def build_credits_work_list(zone: LandingZone) -> DataFrame:
    """Return one row per month and listed movie, with ``is_landed`` if that month has its credits."""
    files = zone.files()
    listing_keys = landed.extract_listed_movies(files).union(
        zone.listings().select(MOVIE_MONTH_KEY).dropna()
    )
    credit_keys = landed.filter_credits_files(files).select(MOVIE_MONTH_KEY)
    credit_keys = credit_keys.union(zone.credits().select(MOVIE_MONTH_KEY))
    return (
        listing_keys.withColumn("is_credits", F.lit(False))
        .union(credit_keys.withColumn("is_credits", F.lit(True)))
        .groupBy(MOVIE_MONTH_KEY)
        .agg(
            F.bool_or(~F.col("is_credits")).alias("is_listed"),
            F.bool_or("is_credits").alias("is_landed"),
        )
        .where("is_listed")
        .drop("is_listed")
    )


@dataclass(frozen=True)
class BackfillResult:
    """Summary of a credits backfill. ``outcomes`` has one row per listed movie."""

    listed: int
    saved: int
    outcomes: DataFrame


def backfill_credits(
    responses: DataFrame,
    zone: LandingZone,
    month: str | None = None,
    run_date: date | None = None,
) -> BackfillResult:
    """Write one credits document for each listed movie that has none in the given month.

    ``month`` defaults to the month of ``run_date``, which defaults to today. Existing credits are
    never modified, so the job is idempotent and safe to restart. A movie without a valid response
    stays pending for a later run.
    """
    month = month or f"{run_date or date.today():%Y-%m}"
    month_filter = F.col("ingest_month") == month
    work_list = materialize(build_credits_work_list(zone).where(month_filter))
    pending_df = work_list.where(~F.col("is_landed"))
    num_listed, num_saved = run_concurrently(
        zone.spark,
        work_list.count,
        lambda: zone.append_credits(attach_credits(pending_df, responses)),
    )
    logger.info(
        "Credits for %s: %d movies listed, %d documents saved",
        month,
        num_listed,
        num_saved,
    )
    return BackfillResult(
        num_listed,
        num_saved,
        _build_backfill_outcomes(work_list, zone.credits().where(month_filter)),
    )


def _build_backfill_outcomes(work_list: DataFrame, credits_df: DataFrame) -> DataFrame:
    """Label each listed movie skipped, saved or pending, with credit counts for those saved."""
    counts_df = credits_df.withColumn(
        "credits", decode_credits(prepare_json_column(credits_df))
    ).select(F.col("movie_id").alias("saved_id"), *credit_counts(F.col("credits")))
    outcome = (
        F.when(F.col("is_landed"), "skipped")
        .when(F.col("saved_id").isNotNull(), "saved")
        .otherwise("pending")
    )
    is_newly_saved = (F.col("movie_id") == F.col("saved_id")) & ~F.col("is_landed")
    return work_list.join(counts_df, is_newly_saved, "left").select(
        "movie_id", outcome.alias("outcome"), "cast_count", "crew_count"
    )


def assemble_documents(files: DataFrame, path: str) -> DataFrame:
    """Rebuild the JSON movie documents at ``path`` from landed files, and return them."""
    spark = files.sparkSession
    documents = landed.build_movie_documents(files)
    folder = VersionedFolder(spark, path).publish(
        lambda new_path: write_documents(documents, new_path)
    )
    return read_documents(spark, folder, documents.schema)


def quarantine_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate landed files, quarantine invalid ones with their bodies and return all results."""
    is_invalid = ~F.col("verdict").isin("ok", "ignored")
    results_df = validate_files(files).withColumn(
        "body", F.when(is_invalid, F.col("body"))
    )
    results_df = materialize(results_df)
    replace_table(results_df.where(is_invalid), quarantine_path)
    return results_df.drop("body")
