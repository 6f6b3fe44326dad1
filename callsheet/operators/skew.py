"""Salted joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. It also detects skew by input bytes, so it misses a small partition that fans out into a
huge one. These joins detect hot keys by row count and salt only those keys.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.sizing import estimate_fan_out_tasks, is_broadcastable
from callsheet.sources.scratch import materialize

# Session config key and default for the row count above which a key is hot.
HOT_KEY_ROWS = ("spark.callsheet.hotKeyRows", "1000")
# Every hot key is salted. The top LISTED_KEYS are inlined in the query plan, up to BROADCAST_KEYS
# more use a broadcast lookup, and the rest (under a millionth of the rows each) use a regular join.
LISTED_KEYS, BROADCAST_KEYS = 2**10, 2**20
# Lookup joins scale linearly, so a hot key must also exceed this fraction of an average task.
_LOOKUP_TASK_SHARE = 0.1
# Minimum rows per salt bucket. Keeps the replicated row count well below the join's output size.
_MIN_SLICE_ROWS = 32


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(*HOT_KEY_ROWS))


def _null_safe_isin(column: str, values: Sequence) -> Column:
    """Build an ``isin`` condition that treats null as a matchable value."""
    non_null_values = [value for value in values if value is not None]
    if non_null_values and all(isinstance(value, int) for value in non_null_values):
        # Parse a single SQL expression to avoid several JVM calls per value.
        is_match = F.expr(f"`{column}` IN ({', '.join(map(str, non_null_values))})")
    else:
        is_match = F.col(column).isin(non_null_values)
    return F.when(F.col(column).isNull(), None in values).otherwise(is_match)


def _hash_join_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``rows`` so that both sides hash identically."""
    return F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )


def _hash_key(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))


def _split_count_tables(
    counts_df: DataFrame, key: str, total: int
) -> tuple[DataFrame, ...]:
    hashed_df = materialize(
        counts_df.select(_hash_key(key), "count").toDF("_hot_key", "_hot_rows")
    )
    is_frequent = F.col("_hot_rows") > total / BROADCAST_KEYS
    frequent_df = F.broadcast(hashed_df.where(is_frequent))
    tail_df = hashed_df.where(~is_frequent)
    return (frequent_df,) if tail_df.isEmpty() else (frequent_df, tail_df)


@dataclass(frozen=True)
class HotKeys:
    """Join key values with too many rows for a single task. Supports any number of hot keys.

    ``row_counts`` holds the most frequent values in descending order of count. If there are more,
    ``tables`` holds all of them. ``tasks`` is the target parallelism for the measured DataFrame.
    """

    tasks: int
    row_counts: dict = field(default_factory=dict)
    tables: tuple[DataFrame, ...] = ()

    @classmethod
    def measure(cls, rows: DataFrame, key: str, min_task_share: float = 0) -> "HotKeys":
        """Detect hot keys by eagerly counting rows per key. Reads only the key column."""
        spark = rows.sparkSession
        num_tasks = estimate_fan_out_tasks(rows)
        counts_df = (
            rows.groupBy(key)
            .count()
            .where(F.col("count") > get_hot_key_threshold(spark))
        )
        top_keys = counts_df.orderBy(F.desc("count"), key).take(LISTED_KEYS)
        if not top_keys:
            return cls(num_tasks)
        num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
        min_rows = min_task_share * rows.count() / num_tasks if min_task_share else 0
        row_counts = {value: count for value, count in top_keys if count > min_rows}
        if len(row_counts) < LISTED_KEYS:
            return cls(num_tasks, row_counts)
        tables = _split_count_tables(
            counts_df.where(F.col("count") > min_rows), key, rows.count()
        )
        return cls(num_tasks, row_counts, tables)

    @classmethod
    def for_lookups(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Run :meth:`measure` for a join without fan-out. Broadcastable inputs are not scanned."""
        if is_broadcastable(rows):
            return cls(estimate_fan_out_tasks(rows))
        return cls.measure(rows, key, _LOOKUP_TASK_SHARE)

    @property
    def most_rows(self) -> int:
        """The row count of the most frequent hot key, or 0 if there are no hot keys."""
        return max(self.row_counts.values(), default=0)

    def __bool__(self) -> bool:
        return bool(self.row_counts)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot ``key`` and the rest."""
        tagged_df = self._with_slices(rows, key, 2)
        is_hot = F.col("_slices") > 1
        return tagged_df.where(is_hot).drop("_slices"), tagged_df.where(~is_hot).drop(
            "_slices"
        )

    def dealt(self, rows: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
        """Add an ``_is_hot`` flag and a ``_slice`` salt column, which is 0 for non-hot keys."""
        num_buckets = F.col("_slices")
        salt_cols = {
            "_is_hot": num_buckets > 1,
            "_slice": F.pmod(F.hash(*spread_by), num_buckets),
        }
        return (
            self._with_slices(rows, key, max(self.tasks, 2))
            .withColumns(salt_cols)
            .drop("_slices")
        )

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        key: str,
        spread_by: Sequence[str],
        how: str = "inner",
        also_on: Sequence[str] = (),
        fans_out: bool = False,
    ) -> DataFrame:
        """Run a salted inner, left, left semi or left anti join on ``key`` and ``also_on``.

        For each hot key, ``rows`` is split into salt buckets by a hash of the ``spread_by``
        columns, and the matching rows of ``other`` are replicated to every bucket. Unlike a random
        salt, a hash assigns a recomputed row to the same bucket.

        Set ``fans_out`` if the output is much larger than the inputs. This fixes the number of
        partitions, which Spark would otherwise coalesce based on input size.
        """
        join_keys = [key, *also_on]
        if self:
            # Fan-out joins assign one bucket per task. Others hash-partition, so need more buckets.
            max_buckets = self.tasks if fans_out else 4 * self.tasks
            num_buckets = F.col("_slices")
            row_salt = F.pmod(F.hash(*spread_by), num_buckets)
            all_salts = F.sequence(F.lit(0), num_buckets - 1)
            rows, other = (
                self._with_slices(df, key, max_buckets)
                .withColumn("_slice", salt)
                .drop("_slices")
                for df, salt in ((rows, row_salt), (other, F.explode(all_salts)))
            )
        if fans_out:
            rows, other = self._placed(rows, other, join_keys)
        return rows.join(
            other, [*join_keys, "_slice"] if self else join_keys, how
        ).drop("_slice")

    def _with_slices(self, rows: DataFrame, key: str, max_buckets: int) -> DataFrame:
        """Add each key's salt bucket count as ``_slices``. Powers of two keep the plan small."""
        keys_by_bucket_count = defaultdict(list)
        for value, count in self.row_counts.items():
            exponent = max(1, (count // _MIN_SLICE_ROWS).bit_length() - 1)
            keys_by_bucket_count[min(2**exponent, max_buckets)].append(value)
        cases = (
            F.when(_null_safe_isin(key, values), n)
            for n, values in keys_by_bucket_count.items()
        )
        tagged_df = rows.withColumn(
            "_slices", F.coalesce(*cases, F.lit(None).cast("int"))
        )
        for counts_df in self.tables:
            # Join already matched rows on a whole-row hash, or this lookup would itself be skewed.
            lookup_key = F.when(F.isnull("_slices"), _hash_key(key)).otherwise(
                F.xxhash64(*rows.columns)
            )
            lookup_buckets = F.least(
                2 + F.col("_hot_rows") / _MIN_SLICE_ROWS, F.lit(max_buckets)
            ).cast("int")
            num_buckets = F.coalesce(
                "_slices", F.when(F.isnotnull("_hot_rows"), lookup_buckets)
            )
            tagged_df = tagged_df.withColumn("_hot_key", lookup_key).join(
                counts_df, "_hot_key", "left"
            )
            tagged_df = tagged_df.select(*rows.columns, num_buckets.alias("_slices"))
        return tagged_df.fillna({"_slices": 1})

    def _placed(
        self, rows: DataFrame, other: DataFrame, keys: list[str]
    ) -> list[DataFrame]:
        """Co-partition both sides into ``tasks`` partitions; a key's buckets are consecutive."""
        if not self:
            return [
                df.repartition(self.tasks, *keys).hint("merge") for df in (rows, other)
            ]
        base_partition = _hash_join_keys(rows, keys) % self.tasks
        partition_id = F.pmod(base_partition + F.col("_slice"), self.tasks).cast("int")
        return [
            df.withColumn("_slice", partition_id)
            .repartitionById(self.tasks, "_slice")
            .hint("merge")
            for df in (rows, other)
        ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a lookup join with :meth:`HotKeys.join`. ``rows`` should be cheap to scan twice."""
    if isinstance(on, str):
        return HotKeys.for_lookups(rows, on).join(rows, lookup_df, on, spread_by, how)
    key_hash = _hash_join_keys(rows, on)
    rows, lookup_df = (df.withColumn("_key", key_hash) for df in (rows, lookup_df))
    hot_keys = HotKeys.for_lookups(rows, "_key")
    return hot_keys.join(rows, lookup_df, "_key", spread_by, how, also_on=on).drop(
        "_key"
    )
