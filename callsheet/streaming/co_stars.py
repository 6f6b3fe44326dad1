"""Incrementally update co-star counts from a stream of acting edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.sources.scratch import materialize
from callsheet.sources.versions import MergeOnReadTable
from callsheet.streaming.runs import (
    JOIN_SALT_BUCKETS,
    run_foreach_batch,
    salted_stream_join,
)


def _merge_counts(stored: DataFrame, increments: DataFrame) -> DataFrame:
    grouped = stored.unionByName(increments.drop("version")).groupBy(
        "person_a", "person_b"
    )
    return grouped.agg(F.sum("shared_movies").alias("shared_movies"))


def _open_counts_table(spark: SparkSession, root: str) -> MergeOnReadTable:
    schema = "person_a bigint, person_b bigint, shared_movies bigint"
    return MergeOnReadTable(spark, f"{root}/counts", schema, merge=_merge_counts)


def update_co_star_counts(
    edges: DataFrame, root: str, salt_buckets: int = JOIN_SALT_BUCKETS
) -> list[dict]:
    """Update the co-star pair counts under ``root`` from a stream of ``(actor_id, movie_id)``.

    Casts are kept in Spark's state store, so a micro-batch accesses only its own movies. Each cast
    is split across ``salt_buckets`` buckets. Returns the progress report for each micro-batch.
    """
    roles = edges.select("actor_id", "movie_id").dropna().dropDuplicates()
    left, right = (
        roles.toDF(person_col, "movie_id") for person_col in ("person_a", "person_b")
    )
    pairs = salted_stream_join(left, right, ["movie_id"], salt_buckets).where(
        "person_a < person_b"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        increments = batch_df.groupBy("person_a", "person_b").agg(
            F.count("*").alias("shared_movies")
        )
        _open_counts_table(edges.sparkSession, root).add_changes(
            materialize(increments), label
        )

    return run_foreach_batch(pairs, process_batch, f"{root}/checkpoint")


def read_co_star_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(person_a, person_b, shared_movies)`` rows, where ``person_a < person_b``."""
    return _open_counts_table(spark, root).read()
