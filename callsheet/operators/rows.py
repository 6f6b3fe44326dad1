"""Deduplicate and rank rows within groups without shuffling a whole group to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by position."""
    return reduce(DataFrame.union, dfs)


def compute_digests_by_key(dfs: Sequence[DataFrame], by: Column) -> dict:
    """Return an order-independent row digest for each value of the low-cardinality key ``by``."""
    hashes = (df.select(by, F.xxhash64(nulls_last_sort_key(*df.columns))) for df in dfs)
    totals = union_all(hashes).toDF("key", "hash").groupBy("key")
    totals = totals.agg(F.sum(F.col("hash").cast("decimal(28)"))).collect()
    return {key: f"{int(total) % 2**64:016x}" for key, total in totals}


def compute_content_digest(*dfs: DataFrame) -> str:
    """Return an order-independent digest of all rows in the DataFrames."""
    return compute_digests_by_key(dfs, F.lit("all")).get("all", "empty")


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last."""
    fields = []
    for name in columns:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def deduplicate_by_min(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the minimum row per key, comparing non-key columns left to right with nulls last.

    Unlike ``dropDuplicates``, the result does not depend on partitioning or task retries.
    """
    value_cols = [name for name in df.columns if name not in keys]
    min_df = df.groupBy(*keys).agg(
        F.min(nulls_last_sort_key(*value_cols)).alias("winner")
    )
    return min_df.select(*keys, "winner.*").select(df.columns)


def deduplicate_by_latest(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``by`` values per key, breaking ties on the other columns."""
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*by, *tiebreak_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(df.columns)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based ``rank`` column.

    For ``k`` up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` column within each key, scaling to groups of any size.

    A window would sort each key in a single task. Instead, this range-partitions and sorts the
    data, numbers the rows in each partition, and adds the key's row count in earlier partitions.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    numbered_df = materialize(df.orderBy(*keys, *order_by).withColumns(position_cols))
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        numbered_df.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_row").alias("_last"))
        .select(*keys, "_range", (running_count - F.col("_last")).alias("_offset"))
    )
    rank = (F.col("_row") + F.col("_offset")).alias("rank")
    return numbered_df.join(offsets_df, [*keys, "_range"]).select(*df.columns, rank)
