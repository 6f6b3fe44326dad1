"""Block nested loop join helpers: each task buffers one bounded block and streams the other table."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.session import ship_package

Batches = Iterator[pa.RecordBatch]


def join_in_tiles(
    build_df: DataFrame,
    stream_df: DataFrame,
    num_blocks: int,
    num_salts: int,
    salt_column: str,
    sort_columns: Sequence[Column | str],
) -> DataFrame:
    """Create one partition per ``block`` and salt, with build rows sorted before stream rows.

    Both inputs need a zero-based ``block`` column. Build rows are replicated to every salt of their
    block, and stream rows are salted by a hash of ``salt_column``. A column missing from one input
    is null in that input's rows, or empty if it is an array.
    """
    ship_package(build_df.sparkSession)
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    row_salt = F.pmod(F.hash(salt_column), F.lit(num_salts))
    build_df = build_df.select(
        "*", F.lit(False).alias("_streams"), all_salts.alias("_lane")
    )
    stream_df = stream_df.select(
        "*", F.lit(True).alias("_streams"), row_salt.alias("_lane")
    )
    combined_df = build_df.unionByName(stream_df, allowMissingColumns=True)
    # Converting consecutive null arrays to Arrow takes time quadratic in their number.
    array_columns = [
        name for name, dtype in combined_df.dtypes if dtype.startswith("array")
    ]
    return (
        combined_df.withColumns(
            {name: F.coalesce(name, F.array()) for name in array_columns}
        )
        .repartitionById(
            num_blocks * num_salts,
            (F.col("block") * num_salts + F.col("_lane")).cast("int"),
        )
        .drop("block", "_lane")
        .sortWithinPartitions("_streams", *sort_columns)
    )


def split_build_and_stream_sides(batches: Batches) -> tuple[pa.Table | None, Batches]:
    """Split a partition from :func:`join_in_tiles` into a build table and stream batches.

    The table is ``None`` if either side is empty.
    """
    build_batches = []
    for batch in batches:
        build_count = batch["_streams"].false_count
        if build_count:
            build_batches.append(batch[:build_count])
        if build_count < len(batch):
            return (
                pa.Table.from_batches(build_batches) if build_batches else None
            ), chain([batch[build_count:]], batches)
    return None, iter(())


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def expand_range_positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    expanded = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    expanded += np.arange(len(expanded))
    return expanded


def rebatch_by_key(batches: Batches, key: str, target_rows: int = 1) -> Batches:
    """Rebatch by buffering at least ``target_rows`` rows, never splitting a run of equal keys."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= target_rows:
            combined = pa.concat_batches(buffered)
            last_run_start = int(find_run_starts(combined[key].to_numpy())[-1])
            buffered = [combined[last_run_start:]]
            if last_run_start:
                yield combined[:last_run_start]
    if buffered:
        yield pa.concat_batches(buffered)
