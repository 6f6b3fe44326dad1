"""Pairwise comparison within hash buckets of any size, in tiles of bounded size.

Each bucket is hash-partitioned into blocks, and a *tile* consists of one or two blocks. Any two
members are paired in exactly one tile. Pairs exist only as index arrays inside a task and are never
materialized as rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.batches import (
    Batches,
    find_group_starts,
    split_ranges_by_size,
    rebatch_by_group,
)
from callsheet.llm.components import Pairs
from callsheet.llm.grouping import get_shuffle_partitions, with_group_aggregates
from callsheet.llm.hashing import expand_ranges

BLOCK_ROWS = 1024
_TILE_KEY = ("bucket", "tile")
_MAX_ROWS_IN_MEMORY = 2**12
_MAX_PAIRS_IN_MEMORY = 2**16
# A tile with at least this many pairs justifies the cost of its own matrix operation.
_PREFILTER_PAIR_THRESHOLD = 2**12

# Maps two row slices to a boolean matrix that marks the candidate pairs between them.
PairFilter = Callable[[slice, slice], np.ndarray]


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep ``(bucket, node)`` rows of multi-node buckets, ready for :func:`partition_into_tiles`."""
    aggregates = {"bucket_rows": (F.sum, F.lit(1))}
    shared = with_group_aggregates(
        members, ["bucket"], ["node"], aggregates, F.col("bucket_rows") > 1
    )
    return shared.withColumns({"in_core": F.lit(False), "core_rows": F.lit(0)})


def partition_into_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each ``(bucket, node)`` row to its tiles and repartition by tile.

    Of a bucket's ``bucket_rows`` rows, ``core_rows`` are flagged ``in_core`` and do not need to be
    compared with each other. A core too large for one block gets dedicated blocks, which are paired
    only with non-core blocks.
    """
    isolated_rows = F.when(
        F.col("core_rows") > block_rows, F.col("core_rows")
    ).otherwise(0)
    core_blocks = F.ceil(isolated_rows / block_rows)
    other_blocks = F.ceil((F.col("bucket_rows") - isolated_rows) / block_rows)
    is_isolated = F.col("in_core") & (isolated_rows > 0)
    total_blocks = other_blocks + core_blocks
    node_hash = F.xxhash64("node")
    partner = F.col("partner")
    block = F.when(is_isolated, other_blocks + F.pmod(node_hash, core_blocks))
    block = block.otherwise(F.pmod(node_hash, other_blocks))
    partners = F.sequence(
        F.lit(0), F.when(is_isolated, other_blocks).otherwise(total_blocks) - 1
    )
    return (
        members.withColumn("partner", F.explode(partners))
        .withColumn(
            "tile", F.least(block, partner) * total_blocks + F.greatest(block, partner)
        )
        .withColumn("side", F.signum(block - partner).cast("byte"))
        .drop("partner", "bucket_rows", "core_rows", "in_core")
        .repartition(get_shuffle_partitions(members), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "side")
    )


def rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch one partition from :func:`partition_into_tiles` so that no tile is split."""
    return rebatch_by_group(batches, _TILE_KEY, _MAX_ROWS_IN_MEMORY)


def _find_group_ends(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    bounds = np.append(find_group_starts(batch, keys), len(batch))
    return np.repeat(bounds[1:], np.diff(bounds))


def _prefilter_pairs(
    left_rows: range, right_rows: range, pair_filter: PairFilter
) -> Iterator[Pairs]:
    """Yield the pairs with ``left < right`` that pass the filter, one chunk of rows at a time."""
    chunk_size = 1 + _MAX_PAIRS_IN_MEMORY // len(right_rows)
    for chunk_start in left_rows[::chunk_size]:
        chunk = slice(chunk_start, min(chunk_start + chunk_size, left_rows.stop))
        matches = np.flatnonzero(
            pair_filter(chunk, slice(right_rows.start, right_rows.stop))
        )
        left = chunk_start + matches // len(right_rows)
        right = right_rows.start + matches % len(right_rows)
        if (is_ordered := left < right).any():
            yield left[is_ordered], right[is_ordered]


def generate_tile_pairs(
    batch: pa.RecordBatch, pair_filter: PairFilter
) -> Iterator[Pairs]:
    """Yield the row index pairs to compare, either within a single block or across two blocks.

    Small tiles are processed together and yield all their pairs. Large tiles yield only the pairs
    that pass ``pair_filter``.
    """
    side_end = _find_group_ends(batch, *_TILE_KEY, "side")
    tile_end = _find_group_ends(batch, *_TILE_KEY)
    right_start = np.where(
        batch["side"].to_numpy() == 0, np.arange(len(batch)) + 1, side_end
    )
    tile_starts = find_group_starts(batch, _TILE_KEY)
    for start in tile_starts[
        np.add.reduceat(tile_end - right_start, tile_starts)
        >= _PREFILTER_PAIR_THRESHOLD
    ]:
        yield from _prefilter_pairs(
            range(start, side_end[start]),
            range(right_start[start], tile_end[start]),
            pair_filter,
        )
        right_start[start : tile_end[start]] = tile_end[start]
    for low, high in split_ranges_by_size(tile_end - right_start, _MAX_PAIRS_IN_MEMORY):
        left, right = expand_ranges(right_start[low:high], tile_end[low:high])
        yield left + low, right
