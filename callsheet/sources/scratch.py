"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callsheet.sources import filesystem
from callsheet.sources.parquet import read_parquet

# Paths of the tables materialized by this process. Only these paths are ever deleted.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


@functools.cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="callsheet-")


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return _get_local_scratch_dir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_scratch_dir(spark)}/callsheet-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Eagerly write a DataFrame to the shared scratch directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table is
    compressed, supports column pruning, and gives the planner accurate size statistics. Pass
    ``read_with`` to read it in another session, e.g. to leave a micro-batch's restricted session.
    """
    path = new_scratch_path(df.sparkSession, "table")
    # Attempting to dictionary-encode IDs and scores takes longer than writing them.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    materialized_df = read_parquet(read_with or df.sparkSession, path, df.schema)
    _MATERIALIZED_PATHS[materialized_df] = path
    _SCRATCH_SCOPE.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. They must not be read again.

    Other DataFrames are ignored, including those derived from a materialized table.
    """
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            filesystem.remove(table.sparkSession, path)


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or those matching ``where``, during the write."""
    observation = Observation()
    count_expr = F.count("*") if where is None else F.count_if(where)
    materialized_df = materialize(df.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Release tables materialized in the block, except those removed from the yielded list."""
    tables = []
    token = _SCRATCH_SCOPE.set(tables)
    try:
        yield tables
    finally:
        _SCRATCH_SCOPE.reset(token)
        release_materialized(*tables)


@contextmanager
def keeping_last_table() -> Iterator[None]:
    """Release tables materialized in a block or function, keeping the last one as its result."""
    with scratch_scope() as tables:
        yield
        result = tables.pop()
    _SCRATCH_SCOPE.get([]).append(result)


def run_iteration(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``step(state)``, then release the previous state and any intermediate tables."""
    with keeping_last_table():
        next_state = materialize(step(state))
    release_materialized(state)
    return next_state


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
