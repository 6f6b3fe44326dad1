"""Stream-stream join that matches listed movies to credits fetched within a time window."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.json_values import is_json_object, prepare_json_column
from callsheet.operators.responses import parse_listing_entries, filter_successful
from callsheet.sources.parquet import read_parquet_if_exists
from callsheet.streaming.runs import (
    JOIN_SALT_BUCKETS,
    run_available_now,
    salted_stream_join,
)

MATCH_WINDOW = timedelta(days=30)

_EVENT_SCHEMA = "response_id bigint, movie_id bigint, listed_at timestamp_ntz, credits_at timestamp_ntz"


@dataclass(frozen=True)
class CreditMatcher:
    """Match movie listings to credits fetched within ``window``, storing results under ``root``.

    Both streams are kept in Spark's state store, so a micro-batch accesses only its own movies and
    time buckets.
    """

    spark: SparkSession
    root: str
    window: timedelta = MATCH_WINDOW
    slices: int = JOIN_SALT_BUCKETS

    def update(
        self, listing_responses: DataFrame, credit_responses: DataFrame
    ) -> list[dict]:
        """Process new data from both streams and return the progress report for each micro-batch.

        A listing and its credits may arrive in either order.
        """
        listings = parse_listing_entries(listing_responses).select(
            "response_id", "movie_id", F.col("fetched_at").alias("listed_at")
        )
        credits = filter_successful(credit_responses).where(
            is_json_object(prepare_json_column(credit_responses))
        )
        credits = credits.select("movie_id", F.col("fetched_at").alias("credits_at"))
        matches = self._in_time(
            listings.dropna().dropDuplicates(), credits.dropDuplicates()
        )
        events = listings.dropna().unionByName(matches, allowMissingColumns=True)
        writer = events.writeStream.format("parquet").option(
            "path", f"{self.root}/events"
        )
        return run_available_now(self.spark, writer, f"{self.root}/checkpoint")

    def read(self) -> DataFrame:
        """Return one row per listing and match. ``credits_at`` is null for unmatched listings."""
        events = read_parquet_if_exists(
            self.spark, f"{self.root}/events", _EVENT_SCHEMA
        )
        listings = events.where(F.isnull("credits_at")).drop("credits_at").distinct()
        return listings.join(events.dropna(), listings.columns, "left")

    def _in_time(self, listings: DataFrame, credits: DataFrame) -> DataFrame:
        """Range join listings to credits, using time buckets to limit the candidate pairs."""

        def time_bucket(timestamp_col: str) -> Column:
            epoch = F.lit("1970-01-01").cast("timestamp_ntz")
            seconds = F.timestamp_diff("SECOND", epoch, F.col(timestamp_col))
            return F.floor(seconds / self.window.total_seconds())

        listing_buckets = F.explode(
            F.array(time_bucket("listed_at"), time_bucket("listed_at") + 1)
        )
        candidates = salted_stream_join(
            listings.withColumn("period", listing_buckets),
            credits.withColumn("period", time_bucket("credits_at")),
            ["movie_id", "period"],
            self.slices,
        )
        listed_at = F.col("listed_at")
        is_within_window = F.col("credits_at").between(
            listed_at, listed_at + self.window
        )
        return candidates.where(is_within_window).drop("period")
