"""Serve a stream of requests for alternative actor recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.model import Graph
from callsheet.operators.recommend.alternatives import AlternativesByName
from callsheet.operators.recommend.endpoints import ALTERNATIVES, status_of
from callsheet.operators.skew import salted_join
from callsheet.sources.parquet import append, read_parquet_if_exists
from callsheet.sources.scratch import materialize, scratch_scope
from callsheet.streaming.runs import run_foreach_batch

_RESPONSE_SCHEMA = (
    "request_id bigint, actor_name string, status int,"
    " recommendations array<struct<recommended_actor: string, similarity_score: bigint>>"
)


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per processed request. A 404 response has an empty recommendations array."""
    return read_parquet_if_exists(spark, f"{root}/responses", _RESPONSE_SCHEMA).drop(
        "batch"
    )


def answer_requests(requests: DataFrame, graph: Graph, root: str) -> list[dict]:
    """Append a response for each new request and return the progress report for each micro-batch.

    Requests are deduplicated by ID using Spark's state store. A replayed micro-batch reads only its
    own partition to skip responses already written. Each distinct name is scored once per batch.
    """
    spark = requests.sparkSession

    def process_batch(batch_df: DataFrame, label: str) -> None:
        partition_path = f"{root}/responses/batch={label}"
        existing_responses = read_parquet_if_exists(
            spark, partition_path, _RESPONSE_SCHEMA
        )
        pending_requests = materialize(batch_df, read_with=spark).join(
            existing_responses, "request_id", "left_anti"
        )
        results = ALTERNATIVES.nest(recommender.rank(pending_requests)).select(
            F.col(ALTERNATIVES.name_field).alias("actor_name"), "recommendations"
        )
        recommendations = F.col("recommendations")
        responses = salted_join(
            pending_requests, results, "actor_name", ["request_id"], "left"
        ).select(
            "request_id",
            "actor_name",
            status_of(recommendations).alias("status"),
            F.coalesce(recommendations, F.array()).alias("recommendations"),
        )
        append(responses, partition_path)

    endpoint_requests = ALTERNATIVES.requests(requests).select(
        "request_id", "actor_name"
    )
    with scratch_scope():
        recommender = AlternativesByName(graph)
        return run_foreach_batch(
            endpoint_requests.dropDuplicates(["request_id"]),
            process_batch,
            f"{root}/checkpoint",
        )
