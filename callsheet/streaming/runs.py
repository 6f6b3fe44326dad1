"""Helpers for running streaming jobs that process all available input and then stop.

Jobs can be scheduled as often as needed. Each checkpoint is stored alongside the job's tables,
because the two are only valid together. Spark replays a failed micro-batch with the same ID and
rows, so every batch handler must be idempotent.

No job sets an event-time watermark, so late data is never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callsheet.session import session_settings
from callsheet.sources.scratch import scratch_scope

# Salt buckets per key in a stream-stream join. Changing this invalidates existing checkpoints.
JOIN_SALT_BUCKETS = 8

# Without watermarks, state grows without bound. It must be stored off-heap, and each micro-batch
# must read and write only the keys it uses.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def salted_stream_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_buckets: int = JOIN_SALT_BUCKETS,
) -> DataFrame:
    """Inner join two streams, salting every key because hot keys are not known in advance.

    Each ``left`` row is hashed to one salt bucket, and each ``right`` row is replicated to all.
    """
    left = left.withColumn("_slice", F.pmod(F.hash(*left.columns), salt_buckets))
    right = right.withColumn("_slice", F.explode(F.lit(list(range(salt_buckets)))))
    return left.join(right, [*keys, "_slice"]).drop("_slice")


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> list[dict]:
    """Process all available input and return micro-batch progress reports. Raises on failure."""
    with session_settings(spark, _STATE_STORE_SETTINGS):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query.recentProgress


def run_foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], object], checkpoint_path: str
) -> list[dict]:
    """Call ``handler(batch_df, label)`` for each micro-batch. Labels are stable across replays.

    A stateful query commits its state as rows are read, so the handler must consume every row.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"stream-{batch_id}")

    return run_available_now(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        checkpoint_path,
    )
