"""Change history (SCD Type 2) of cast and key-crew credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.operators.rows import rank_within_key
from callsheet.operators.silver import extract_cast_credits, extract_key_crew_credits
from callsheet.sources.scratch import materialize

_CREDIT_KEY = ["movie_id", "person_id", "rel_type"]


def _credits_by_version(documents: DataFrame) -> DataFrame:
    """Return the minimum ``role_details`` per document version, person and edge type."""
    versions = documents.withColumn(
        "id", F.struct(F.col("id").alias("movie_id"), "fetched_at")
    )
    return (
        extract_cast_credits(versions)
        .union(extract_key_crew_credits(versions))
        .select("movie_id.*", "person_id", "rel_type", "role_details")
        .dropna()
        .groupBy(*_CREDIT_KEY, "fetched_at")
        .agg(F.min("role_details").alias("role_details"))
    )


def build_credit_history(documents: DataFrame) -> DataFrame:
    """Return one row per run of consecutive document versions in which a credit is unchanged.

    ``valid_from`` is the ``fetched_at`` of the run's first version, and ``valid_to`` that of the
    version after the run. ``end_reason`` says whether the credit was ``changed`` or ``withdrawn``
    in that version. ``valid_to`` and ``end_reason`` are null for a current credit. A document with
    no credits still counts as a version.
    """
    versions = (
        documents.select(F.col("id").alias("movie_id"), "fetched_at")
        .dropna()
        .distinct()
    )
    versions = rank_within_key(
        versions, ["movie_id"], ["fetched_at"]
    ).withColumnRenamed("rank", "version")
    credits = materialize(
        _credits_by_version(documents).join(versions, ["movie_id", "fetched_at"])
    )
    # Gaps and islands: version minus rank is constant within a run of consecutive versions.
    runs = (
        rank_within_key(credits, [*_CREDIT_KEY, "role_details"], ["version"])
        .groupBy(*_CREDIT_KEY, "role_details", F.col("version") - F.col("rank"))
        .agg(
            F.min("fetched_at").alias("valid_from"),
            (F.max("version") + 1).alias("version"),
        )
    )
    successors = credits.select(*_CREDIT_KEY, "version", F.lit(True).alias("goes_on"))
    end_reason = F.when(F.col("goes_on"), "changed").when(
        F.isnotnull("valid_to"), "withdrawn"
    )
    end_timestamps = versions.withColumnRenamed("fetched_at", "valid_to")
    return (
        runs.join(end_timestamps, ["movie_id", "version"], "left")
        .join(successors, [*_CREDIT_KEY, "version"], "left")
        .select(
            *_CREDIT_KEY,
            "role_details",
            "valid_from",
            "valid_to",
            end_reason.alias("end_reason")
        )
    )
