"""Upsert nodes and edges into an external Cypher-compatible graph database."""

import random
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from callsheet.session import ship_package

# Opens a connection. The connection needs one method, ``run(statement, rows=...)``, which must
# block until the statement has been committed.
ConnectionFactory = Callable[[], AbstractContextManager[Any]]

ROWS_PER_TRANSACTION = 5000
# Exponential backoff: the maximum delay before each retry of a transaction.
_RETRY_DELAYS_SECONDS = (0.1, 0.2, 0.4, 0.8, 1.6, 3.2, 6.4)


def _build_set_clause(variable: str, properties: dict[str, str]) -> str:
    return ", ".join(
        f"{variable}.{name} = item.{column}" for name, column in properties.items()
    )


def build_key_constraint(label: str) -> str:
    """Build a unique constraint on ``id``. Without its index, each upsert does a label scan."""
    return (
        f"CREATE CONSTRAINT IF NOT EXISTS FOR (node:{label}) REQUIRE node.id IS UNIQUE"
    )


def build_node_upsert(label: str, properties: list[str]) -> str:
    """Build a statement that upserts nodes by ``id``, leaving unlisted properties unchanged."""
    assignments = _build_set_clause("node", {name: name for name in properties})
    return (
        f"UNWIND $rows AS item MERGE (node:{label} {{id: item.id}}) SET {assignments}"
    )


def build_edge_upsert(rel_type: str, properties: dict[str, str]) -> str:
    """Build a statement that upserts edges. ``properties`` maps property names to columns."""
    return (
        "UNWIND $rows AS item"
        " MATCH (person:Person {id: item.person_id}), (movie:Movie {id: item.movie_id})"
        f" MERGE (person)-[edge:{rel_type}]->(movie) SET {_build_set_clause('edge', properties)}"
    )


def _is_transient(error: Exception) -> bool:
    description = f"{type(error).__name__} {error}".lower()
    return "deadlock" in description or "transient" in description


def _execute_with_retry(connection: Any, statement: str, rows: list[dict]) -> None:
    """Commit one transaction, retrying deadlocks and other transient errors.

    Deadlocks are expected because all connections contend for locks on high-degree nodes.
    """
    for max_delay in (*_RETRY_DELAYS_SECONDS, None):
        try:
            connection.run(statement, rows=rows)
            return
        except Exception as error:
            if max_delay is None or not _is_transient(error):
                raise
            time.sleep(random.uniform(0, max_delay))


def execute_on_driver(
    statements: Iterable[str], connect: ConnectionFactory | None
) -> None:
    """Run statements that take no input rows on the driver. No-op if ``connect`` is None."""
    if connect:
        with connect() as connection:
            for statement in statements:
                _execute_with_retry(connection, statement, [])


def write_in_batches(
    df: DataFrame,
    statement: str,
    connect: ConnectionFactory | None,
    rows_per_transaction: int = ROWS_PER_TRANSACTION,
) -> DataFrame:
    """Lazily run the statement over batches of rows, using one connection per partition.

    Returns the ``row_count`` of each transaction. If ``connect`` is None, this is a dry run. The
    statement must be idempotent, because Spark retries a task when its executor is lost.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() if connect else nullcontext() as connection:
            for batch in batches:
                for start in range(0, batch.num_rows, rows_per_transaction):
                    chunk = batch.slice(start, rows_per_transaction)
                    if connect:
                        _execute_with_retry(connection, statement, chunk.to_pylist())
                    yield pa.record_batch({"row_count": [chunk.num_rows]})

    ship_package(df.sparkSession)
    return df.mapInArrow(write_partition, "row_count bigint")
