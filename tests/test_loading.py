"""Tests for the silver and gold jobs: stored output, failure recovery and idempotency."""

import json
import time
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from callsheet.model import LoaderBatch
from callsheet.plans import silver
from callsheet.plans.end_to_end import build_graph_from_responses
from callsheet.queries import gold_sql
from callsheet.sources import graph_database, schemas
from callsheet.sources.catalog import Catalog
from callsheet.sources.versions import VersionedFolder
from tests.support import to_multiset, make_df, run_sql, stopped_at

JULY = datetime(2025, 7, 1)
AUGUST = datetime(2025, 8, 1)


def fail_before_publish(table, label=""):
    def is_target_write(folder, _write, _kind=None, written_label=""):
        return folder.path.endswith(table) and written_label.startswith(label)

    return stopped_at(VersionedFolder, "publish", is_target_write)


@pytest.fixture
def batch(spark):
    movies = [(10, None, "2000-01-01", None, JULY), (11, "Late", None, 2.0, AUGUST)]
    edges = [
        (1, "New name", 10, "B", JULY),
        (1, "New name", 10, "C", AUGUST),
        (3, "Early", 11, "A", JULY),
        (4, "Lost", 99, "A", AUGUST),
        (None, "Nobody", 10, "A", AUGUST),
    ]
    return LoaderBatch(
        make_df(spark, movies, schemas.BATCH_MOVIES),
        make_df(spark, edges, schemas.BATCH_EDGES),
    )


LOADED_NODES = (
    to_multiset([(10, None, "2000-01-01", None), (11, "Late", None, 2.0)]),
    to_multiset(
        [(1, "New name", [1.0, None]), (2, "Untouched", None), (3, "Early", None)]
    )
    + to_multiset([(4, "Lost", None)]),
)


def test_silver_is_rebuilt_from_json_after_failure_between_writes(spark, tmp_path):
    cast = [{"id": 5, "character": "B"}, {"id": 5, "character": "A"}, {"id": 6}]
    crew = [
        {"id": 7, "job": job}
        for job in ("Writer", "Screenplay", "Director", "Producer")
    ]
    movies = [
        {"id": 1, "credits": {"cast": cast, "crew": crew}},
        {"id": 2**32, "title": ""},
    ]
    (tmp_path / "movies.json").write_text(json.dumps(movies, indent=2))
    (tmp_path / "person.json").write_text(json.dumps({"id": 5}, indent=2))
    paths = [str(tmp_path / name) for name in ("movies.json", "person.json", "silver")]
    with fail_before_publish(silver.CREW_EDGES):
        silver.build_silver(spark, *paths)
    layer = silver.build_silver(spark, *paths)
    assert to_multiset(
        layer.read(silver.MOVIE_NODES).select("id", "title", "release_date")
    ) == to_multiset([(1, "Unknown Title", "1900-01-01"), (None, "", "1900-01-01")])
    assert to_multiset(layer.read(silver.PERSON_NODES)) == to_multiset(
        [(5, None, "Acting", None)]
    )
    assert to_multiset(layer.read(silver.CAST_EDGES)) == to_multiset(
        [(5, 1, "A", "ACTED_IN", 1.0), (6, 1, "Unnamed", "ACTED_IN", 1.0)]
    )
    assert to_multiset(layer.read(silver.CREW_EDGES)) == to_multiset(
        [(7, 1, "Director", "DIRECTED", 2.0), (7, 1, "Screenplay", "WROTE", 2.0)]
    )


def test_end_to_end_pipeline_builds_same_graph_after_restart(spark, odd_dir, tmp_path):
    read = Catalog(spark, odd_dir).read
    inputs = [
        read(name) for name in ("listing_responses", "credit_responses", "person_docs")
    ]
    args = (*inputs, str(tmp_path), date(2026, 1, 5), read("hwm_state"))
    with fail_before_publish(silver.CAST_EDGES):
        build_graph_from_responses(*args)
    edges_df = build_graph_from_responses(*args).acted_in.drop("last_batch")
    statement = f"SELECT person_id, movie_id, character_name FROM ({gold_sql.LISTINGS_TO_GRAPH})"
    assert to_multiset(edges_df) == run_sql(statement, odd_dir)[1]


def make_recording_connection(output_dir):
    """Return a factory for fake connections that write each transaction to a timestamped file.

    The first transaction containing the character name ``B`` raises a simulated deadlock.
    """

    def run(statement, rows):
        is_contended = any(row.get("character_name") == "B" for row in rows)
        if is_contended and not (output_dir / "locked").exists():
            (output_dir / "locked").touch()
            raise RuntimeError("Deadlock detected")
        file_name = f"{time.monotonic_ns():020d}-{uuid.uuid4().hex}.json"
        (output_dir / file_name).write_text(json.dumps([statement, rows]))

    @contextmanager
    def connect():
        yield SimpleNamespace(run=run)

    return connect


def test_write_in_batches_limits_rows_per_transaction(spark, tmp_path):
    df = spark.range(5, numPartitions=1)
    transactions_df = graph_database.write_in_batches(
        df, "statement", make_recording_connection(tmp_path), rows_per_transaction=2
    )
    assert [transaction.row_count for transaction in transactions_df.collect()] == [
        2,
        2,
        1,
    ]
