"""Table size and parallelism estimates for choosing join and partitioning strategies."""

from pyspark.sql import DataFrame

# Below this size, a shuffle costs more than parsing in a single task.
_MIN_REPARTITION_BYTES = 2**19
_ROW_GROUP_BYTES = 128 * 2**20
# A multi-hop join can increase the row count by up to 1000x.
_FAN_OUT_BYTES_PER_TASK = 2**15


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate. Runs no job; overestimates after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_fan_out_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks for a fan-out operation on a DataFrame.

    Scales with input size, capped at the larger of the shuffle partition count and four per core.
    """
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    required_tasks = 1 + estimate_size_bytes(df) // _FAN_OUT_BYTES_PER_TASK
    core_aligned_tasks = required_tasks // cores * cores or required_tasks
    return min(core_aligned_tasks, max(int(shuffle_partitions), 4 * cores))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with too few row groups to use every core, unless it is tiny."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_REPARTITION_BYTES < estimate_size_bytes(df) < cores * _ROW_GROUP_BYTES / 2:
        return df.repartition(cores)
    return df
