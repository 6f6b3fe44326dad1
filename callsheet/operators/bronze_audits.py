"""Completeness and data quality reports for the crawl and landing runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.functions.file_names import credits_file_number, is_page_file
from callsheet.functions.json_values import (
    decode,
    is_valid_json,
    json_integer,
    prepare_json_column,
)
from callsheet.operators.landed import (
    filter_credits_files,
    extract_listed_movies,
    page_records,
)
from callsheet.operators.responses import STATUS_OK, parse_listing_entries
from callsheet.sources.scratch import materialize

PAGES_PER_BLOCK = 16384


def _summarize_movie_months(files: DataFrame) -> DataFrame:
    """Compute ``times_listed`` and ``has_credits`` per month and movie. Null ids form one group.

    The result has at most one row per movie and month, so a window partitioned by movie stays small.
    """
    listings = page_records(files, ["id"]).select(
        "ingest_month", F.col("id").alias("movie_id"), F.lit(True).alias("is_listing")
    )
    credits = filter_credits_files(files).select(
        "ingest_month", "movie_id", F.lit(False)
    )
    return (
        listings.union(credits)
        .groupBy("ingest_month", "movie_id")
        .agg(
            F.count_if("is_listing").alias("times_listed"),
            F.bool_or(~F.col("is_listing")).alias("has_credits"),
        )
    )


def find_pending_credits(files: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """Find movies listed in a month with no credits for them, adding the latest response status."""
    latest_statuses = credit_responses.groupBy("movie_id").agg(
        F.max_by("status", "fetched_at").alias("last_status")
    )
    has_credits_in_any_month = F.bool_or("has_credits").over(
        Window.partitionBy("movie_id")
    )
    return (
        _summarize_movie_months(files)
        .withColumn("landed_elsewhere", has_credits_in_any_month)
        .where(F.col("movie_id").isNotNull() & ~F.col("has_credits"))
        .join(latest_statuses, "movie_id", "left")
        .select(
            "ingest_month",
            "movie_id",
            "times_listed",
            "landed_elsewhere",
            "last_status",
        )
    )


def count_by_ingest_month(files: DataFrame) -> DataFrame:
    """Count page files, records, movies, new movies and movies with credits per ingest month."""
    page_counts = files.groupBy("ingest_month").agg(
        F.count_if(is_page_file(F.col("file_name"))).alias("page_files")
    )
    is_new = F.col("movie_id").isNotNull() & (
        F.col("ingest_month") == F.col("first_month")
    )
    movie_counts = (
        _summarize_movie_months(files)
        .where(F.col("times_listed") > 0)
        .withColumn(
            "first_month", F.min("ingest_month").over(Window.partitionBy("movie_id"))
        )
        .groupBy("ingest_month")
        .agg(
            F.sum("times_listed").alias("records"),
            F.count("movie_id").alias("movies"),
            F.count_if(is_new).alias("new_movies"),
            F.count_if("has_credits").alias("movies_with_credits"),
        )
    )
    return page_counts.join(movie_counts, "ingest_month", "left").fillna(0)


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file with its ``kind``, first failed check (``verdict``) and page record count."""
    body = prepare_json_column(files)
    page = F.col("page")
    credits = F.col("credits")
    expected_id = credits_file_number(F.col("file_name"))
    is_page = is_page_file(F.col("file_name"))
    is_credits = expected_id.isNotNull()
    decoded = files.withColumns(
        {
            "page": F.when(is_page, decode(body, "array<struct<id: variant>>")),
            "credits": F.when(is_credits, decode(body, "struct<id: variant>")),
        }
    )
    parse_error = F.when(is_valid_json(body), "wrong_shape").otherwise("invalid_json")
    verdict = (
        F.when(~is_page & ~is_credits, "ignored")
        .when(page.isNull() & credits.isNull(), parse_error)
        .when(
            F.exists(page, lambda record: json_integer(record["id"]).isNull()),
            "missing_id",
        )
        .when(
            is_credits & ~json_integer(credits["id"]).eqNullSafe(expected_id),
            "id_mismatch",
        )
        .otherwise("ok")
    )
    return decoded.select(
        "ingest_month",
        "file_name",
        F.when(is_page, "page")
        .when(is_credits, "credits")
        .otherwise("other")
        .alias("kind"),
        verdict.alias("verdict"),
        F.array_size(page).alias("element_count"),
        "body",
    )


def _build_page_blocks(responses: DataFrame, pages_per_block: int) -> DataFrame:
    """Group each crawl's successfully fetched pages into sorted blocks of bounded size.

    Page 0 is added to every crawl as a sentinel, so a leading gap is handled like any other gap.
    """
    schema = "struct<results: array<struct<>>, total_pages: variant>"
    parsed_body = F.when(
        F.col("status") == STATUS_OK, decode(prepare_json_column(responses), schema)
    )
    is_valid = F.col("answer.results").isNotNull()
    page = (
        F.when(is_valid & (F.col("page") > 0), F.col("page"))
        .otherwise(0)
        .cast("bigint")
    )
    reported_total = F.when(is_valid, json_integer(F.col("answer.total_pages")))
    return (
        responses.withColumn("answer", parsed_body)
        .select("crawl_id", page.alias("page"), reported_total.alias("announced"))
        .withColumn("page", F.explode(F.array(F.lit(0), "page")))
        .groupBy("crawl_id", F.floor(F.col("page") / pages_per_block).alias("block"))
        .agg(
            F.sort_array(F.collect_set("page")).alias("pages"),
            F.min("page").alias("block_start"),
            F.max("announced").alias("announced"),
        )
    )


def find_page_gaps(
    responses: DataFrame, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Find each maximal range of pages within a crawl's reported total that has no valid response.

    Adjacent pages are compared within their block. Only one summary row per block goes through
    the per-crawl window, so a very large crawl does not end up in a single task.
    """
    blocks = materialize(_build_page_blocks(responses, pages_per_block))
    crawl_window = Window.partitionBy("crawl_id")
    block_bounds = blocks.select(
        "crawl_id",
        "block",
        F.lead("block_start")
        .over(crawl_window.orderBy("block"))
        .alias("next_block_start"),
        F.coalesce(F.max("announced").over(crawl_window), F.lit(1)).alias(
            "total_pages"
        ),
    )

    def get_gap_after(page: Column, index: Column) -> Column:
        next_page = F.coalesce(F.get("pages", index + 1), "next_block_start")
        last_page = F.least(next_page - 1, "total_pages")
        return F.struct((page + 1).alias("first_page"), last_page.alias("last_page"))

    return (
        blocks.join(block_bounds, ["crawl_id", "block"])
        .select(
            "crawl_id", F.inline(F.transform("pages", get_gap_after)), "total_pages"
        )
        .where(F.col("first_page") <= F.col("last_page"))
    )


def find_missed_listings(
    responses: DataFrame, files: DataFrame, watermark: date
) -> DataFrame:
    """Find movies never landed whose latest release date is missing or before the watermark."""
    latest_release = F.col("latest_release")
    reason = F.when(latest_release.isNull(), "no_valid_date").otherwise("before_mark")
    landed_ids = extract_listed_movies(files).select("movie_id").distinct()
    return (
        parse_listing_entries(responses)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.max("released_on").alias("latest_release"),
            F.count("*").alias("sightings"),
            F.min("fetched_at").cast("date").alias("first_seen"),
        )
        .where(latest_release.isNull() | (latest_release < watermark))
        .join(landed_ids, "movie_id", "left_anti")
        .select(
            "movie_id",
            "latest_release",
            reason.alias("reason"),
            "sightings",
            "first_seen",
        )
    )
