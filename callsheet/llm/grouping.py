"""Skew-resistant aggregations and joins that stay balanced when one key has a third of the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsheet.session import session_settings
from callsheet.sources.scratch import materialize, materialize_and_count

# Session config key and default for the maximum number of fixed-width rows to broadcast.
MAX_BROADCAST_KEYS = ("spark.callsheet.maxBroadcastKeys", "2000000")
# Shuffle files behind a materialized table are never read again, so they can be deleted at once.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

AggregateSpec = tuple[Callable[..., Column], Column | str]


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and return a DataFrame that reads it."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def store_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`store`, but also count the rows matching ``condition`` during the write."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_count(df, condition)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame, num_keys: int) -> bool:
    """Return whether ``num_keys`` is within the session's broadcast limit."""
    return num_keys <= int(df.sparkSession.conf.get(*MAX_BROADCAST_KEYS))


def broadcast_if_small(keys: DataFrame, num_keys: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its ``num_keys`` rows are within the limit."""
    return F.broadcast(keys) if can_broadcast(keys, num_keys) else keys


def document_key() -> Column:
    """Return a non-null ``key`` column that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key")


def _add_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    # Use a hash rather than a random salt so that a recomputed row gets the same value.
    return df.withColumn(
        "_slice", F.pmod(F.hash(*spread_by), F.lit(get_shuffle_partitions(df)))
    )


def _join_on_salted_keys(
    salted: DataFrame, salted_lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    # Force a sort-merge join: the planner estimates the size of generated rows from their small
    # source table and would otherwise broadcast them.
    return salted.join(salted_lookup.hint("merge"), [*keys, "_slice"], how).drop(
        "_slice"
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    having: Column | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row, keeping only the groups that satisfy ``having``.

    Each aggregate is ``F.sum``, ``F.min`` or ``F.max`` paired with its argument. Unlike a plain
    window function, this salts each group by ``spread_by``, so the task that merges a group
    receives only one partial aggregate per salt. ``df`` is read twice, and keys must not be null.
    """
    salted = _add_salt(df, spread_by)
    group_window = Window.partitionBy(*keys)
    aggregated = (
        salted.groupBy(*keys, "_slice")
        .agg(
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    if having is not None:
        aggregated = aggregated.where(having)
    return _join_on_salted_keys(salted, aggregated, keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, salting the join key to mitigate skew.

    Each lookup row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    salted = _add_salt(df, spread_by)
    salted_lookup = (
        salted.select(key, "_slice").distinct().join(lookup.hint("merge"), key)
    )
    return _join_on_salted_keys(salted, salted_lookup, [key], how)


def split_by_bloom_filter(
    documents: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible key matches and definite non-matches, without shuffling them.

    Each key sets one bit in a bitmap of at most ``MAX_BROADCAST_KEYS`` 64-bit words, regardless of
    the number of keys. The false positive rate rises as the bitmap fills.
    """
    num_words = max(int(keys.sparkSession.conf.get(*MAX_BROADCAST_KEYS)), 1)
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(num_words))
    bit_index = F.pmod(F.xxhash64(key), F.lit(64)).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bits.alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1)
    return documents.join(bitmap, is_set, "left_semi"), documents.join(
        bitmap, is_set, "left_anti"
    )


def join_with_prefilter(
    documents: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join documents to a lookup table with unique keys, using a ``left`` or ``inner`` join.

    A Bloom filter keeps most unmatched documents out of the shuffle.
    """
    lookup = store(lookup)
    candidates, unmatched = split_by_bloom_filter(documents, lookup, key)
    joined = candidates.join(lookup, key, how)
    return joined.unionByName(unmatched, True) if how == "left" else joined


def anti_join_keys(
    documents: DataFrame, keys: DataFrame, num_keys: int, key: str
) -> DataFrame:
    """Anti-join documents against materialized ``keys``, shuffling few of the retained rows."""
    if can_broadcast(keys, num_keys):
        return documents.join(F.broadcast(keys), key, "left_anti")
    candidates, unmatched = split_by_bloom_filter(documents, keys, key)
    return candidates.join(keys, key, "left_anti").unionByName(unmatched)
