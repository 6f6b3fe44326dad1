"""Stream listings and credits from crawler responses into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.dates import month_of
from callsheet.operators.responses import attach_credits, parse_listing_records
from callsheet.plans.ingest import MOVIE_MONTH_KEY, build_credits_work_list
from callsheet.sources.landing import LandingZone
from callsheet.sources.scratch import cached
from callsheet.streaming.runs import run_available_now, run_foreach_batch


def land_listings(responses: DataFrame, zone: LandingZone) -> None:
    """Write each listing record exactly once, partitioned by the month it was fetched.

    Progress is tracked by input file rather than release date, so late listings are not missed.
    """
    records = parse_listing_records(responses).drop("released_on")
    writer = (
        records.withColumn("ingest_month", month_of(F.col("fetched_at")))
        .writeStream.format("parquet")
        .partitionBy("ingest_month")
        .option("path", zone.streamed_listings_path)
    )
    run_available_now(zone.spark, writer, f"{zone.root}/checkpoints/listings")


def land_credits(responses: DataFrame, zone: LandingZone) -> None:
    """Write each movie's first valid credits response to every month in which it is pending.

    Landed credits are no longer pending, so later responses and replays do not add duplicates.
    """
    with cached(
        build_credits_work_list(zone).where(~F.col("is_landed"))
    ) as pending_at_start:

        def process_batch(batch_df: DataFrame, _label: str) -> None:
            pending = pending_at_start.join(
                zone.credits(), MOVIE_MONTH_KEY, "left_anti"
            )
            zone.append_credits(attach_credits(pending, batch_df))

        run_foreach_batch(responses, process_batch, f"{zone.root}/checkpoints/credits")
