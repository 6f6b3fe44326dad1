"""Size-bounded sharding by extendible hashing, using only built-in Spark expressions.

A *bucket* is a hash prefix encoded as an integer with a leading 1 bit: the root is 1, and ``b``
splits into ``2b`` and ``2b + 1``. Only buckets over the size limit split, so documents in all other
shards keep their assignment as the corpus grows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.llm.grouping import (
    broadcast_if_small,
    get_shuffle_partitions,
    store,
    store_and_count,
)
from callsheet.sources.parquet import read_parquet
from callsheet.sources.scratch import release_materialized, scratch_scope

MAX_SHARD_BYTES = 64 * 2**20
_HASH_BITS = 62
_LEVELS_PER_PASS = 9
# Aggregate functions that roll up child statistics into the parent bucket.
_BUCKET_AGGREGATES = {"bytes": F.sum, "largest": F.max, "low": F.min, "high": F.max}


def text_bytes() -> Column:
    """Return a document's contribution to its shard size: the UTF-8 byte length of its text."""
    return F.zeroifnull(F.octet_length("text")).cast("long")


def _full_depth_bucket() -> Column:
    """Return a document's bucket at the maximum depth."""
    digest = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS)
    return (digest + 2**_HASH_BITS).alias("address")


def _ancestor_bucket(bucket: Column | str, levels: Column | int) -> Column:
    return F.call_function("shiftright", bucket, F.lit(levels))


def _compute_bucket_stats(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets in the depth range whose parent splits, each with a ``splits`` flag."""

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    agg_exprs = [
        agg_fn(name).alias(name) for name, agg_fn in _BUCKET_AGGREGATES.items()
    ]
    parent_window = Window.partitionBy(_ancestor_bucket("bucket", 1))
    split_cols = ("bytes", "low", "high")
    return (
        entries.groupBy(_ancestor_bucket("low", _HASH_BITS - max_depth).alias("cell"))
        .agg(*agg_exprs)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy(
            "depth",
            _ancestor_bucket("cell", max_depth - F.col("depth")).alias("bucket"),
        )
        .agg(*agg_exprs)
        .withColumn(
            "reached",
            should_split(
                *(
                    _BUCKET_AGGREGATES[name](name).over(parent_window)
                    for name in split_cols
                )
            ),
        )
        .where(F.col("reached") | (F.col("depth") == 0))
        .withColumn("splits", should_split(*map(F.col, split_cols)))
    )


def _find_leaf_buckets(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Return the buckets that do not split.

    Each pass resolves several levels and carries forward only the buckets that are still splitting.
    """
    sizes_df = documents.select(
        text_bytes(), text_bytes(), _full_depth_bucket(), _full_depth_bucket()
    )
    entries = store(sizes_df.toDF(*_BUCKET_AGGREGATES))
    leaf_dfs = []
    for min_depth in range(0, _HASH_BITS + 1, _LEVELS_PER_PASS):
        max_depth = min_depth + _LEVELS_PER_PASS - 1
        is_pending = F.col("splits") & (F.col("depth") == max_depth)
        buckets, num_pending = store_and_count(
            _compute_bucket_stats(entries, min_depth, max_depth, max_bytes), is_pending
        )
        leaf_dfs.append(buckets.where(~F.col("splits")))
        if not num_pending:
            break
        pending_df = broadcast_if_small(
            buckets.where(is_pending).select("bucket"), num_pending
        )
        join_condition = _ancestor_bucket("low", _HASH_BITS - max_depth) == F.col(
            "bucket"
        )
        entries, previous_entries = (
            store(entries.join(pending_df, join_condition, "left_semi")),
            entries,
        )
        release_materialized(previous_entries)
    release_materialized(entries)
    return reduce(DataFrame.unionByName, leaf_dfs)


def _build_bucket_directory(buckets: DataFrame, depth: int) -> DataFrame:
    """Map each ``depth``-bit prefix (``slot``) to the bucket covering it or the few under it."""
    depth_diff = depth - F.col("depth")
    num_slots = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.greatest(depth_diff, F.lit(0))
    )
    first_slot = (
        _ancestor_bucket("bucket", F.greatest(-depth_diff, F.lit(0))) * num_slots
    )
    return (
        buckets.withColumn(
            "slot", F.explode(F.sequence(first_slot, first_slot + num_slots - 1))
        )
        .groupBy("slot")
        .agg(F.collect_list(F.struct("bucket", "depth", "capacity")).alias("buckets"))
    )


def _with_overflow_numbers(df: DataFrame) -> DataFrame:
    """Split each bucket into shards of ``capacity`` rows without shuffling it to a single task."""
    df = store(df.withColumn("part", F.spark_partition_id()))
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("part"))
    offsets_df = (
        df.groupBy("bucket", "part")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    # Rows may differ in other columns, so order by content to number them the same on task retry.
    content_hash = F.xxhash64(F.col("row").cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "part").orderBy(content_hash)
    )
    return (
        df.join(offsets_df, ["bucket", "part"])
        .withColumn("place", F.col("before") + row_number - 1)
        .select("row", "bucket", F.expr("place div capacity").alias("overflow"))
    )


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (a bucket) and ``overflow`` columns, replacing any with the same names.

    Each ``(shard, overflow)`` holds at most ``max_bytes`` of text, unless it is a single oversized
    document. Assignment depends only on ids and texts; a null is hashed like any other value and
    counts as zero bytes. Duplicate rows share all hash bits, so duplicates that together exceed the
    limit fill overflow shards numbered from 0. For all other rows ``overflow`` is 0.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    needs_overflow = F.col("bytes") > F.greatest("largest", F.lit(max_bytes))
    capacity = F.when(
        needs_overflow, F.greatest(F.expr(f"{max_bytes} div largest"), F.lit(1))
    )
    buckets = _find_leaf_buckets(documents, max_bytes).withColumn("capacity", capacity)
    num_buckets, num_overflowing = buckets.agg(
        F.count("*"), F.count("capacity")
    ).first()

    def contains_address(bucket: Column) -> Column:
        return (
            _ancestor_bucket("address", _HASH_BITS - bucket["depth"])
            == bucket["bucket"]
        )

    depth = num_buckets.bit_length()
    bucketed_df = (
        documents.select(_full_depth_bucket(), F.struct("*").alias("row"))
        .withColumn("slot", _ancestor_bucket("address", _HASH_BITS - depth))
        .join(
            broadcast_if_small(
                _build_bucket_directory(buckets, depth), 2**depth + num_buckets
            ),
            "slot",
        )
        .select("row", F.inline(F.filter("buckets", contains_address)))
    )
    assigned_df = bucketed_df.where("capacity is null").selectExpr(
        "row", "bucket", "0L as overflow"
    )
    if num_overflowing:
        assigned_df = assigned_df.unionByName(
            _with_overflow_numbers(bucketed_df.where("capacity is not null"))
        )
    row = (
        F.col("row")
        .withField("shard", F.col("bucket"))
        .withField("overflow", F.col("overflow"))
    )
    return assigned_df.select(row.alias("row")).select("row.*")


@scratch_scope()
def write_shards(
    documents: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to a new directory and return the written table."""
    assigned_df = assign_shards(documents, max_bytes)
    partition_cols = ("shard", "overflow")
    # Partition by the evenly spread prefixes: hashing would give some tasks several shards and
    # others none.
    depth = F.length(F.bin("shard")) - 1
    num_partitions = get_shuffle_partitions(documents)
    partition_id = F.pmod(
        F.floor(F.col("shard") / F.pow(2, depth) * num_partitions) + F.col("overflow"),
        num_partitions,
    )
    assigned_df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).write.partitionBy(*partition_cols).parquet(path)
    return read_parquet(documents.sparkSession, path, assigned_df.schema)
