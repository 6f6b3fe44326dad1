"""Tests for streaming jobs with out-of-order input, injected failures and micro-batch replay."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callsheet.model import LoaderBatch
from callsheet.queries import streams_sql
from callsheet.sources.catalog import TABLE_SCHEMAS, Catalog
from callsheet.sources.landing import LandingZone
from callsheet.streaming import bronze, co_stars, graph_load, requests, silver
from callsheet.streaming.credit_match import CreditMatcher
from tests.support import make_arrow_table, to_multiset, recorded_writes, run_sql

JULY = datetime(2025, 7, 1)
LONG_HISTORY = [(actor, "Name", actor // 3, "A", JULY) for actor in range(3000)]


class StreamingInput:
    """Streaming source directories that receive input tables one Parquet file at a time."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.stream = Catalog(spark, str(folder)).stream

    def deliver(self, table, rows):
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), file_path)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInput(spark, tmp_path / "inbox")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, odd_dir):
    return Catalog(spark, odd_dir)


def run_and_fail_before_commit(run):
    """Fail the job after it writes a micro-batch but before the commit, so Spark replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("simulated stop")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        run()


@dataclass
class Replay:
    inbox: StreamingInput
    tables: dict
    data_dir: str

    def __call__(
        self, run: Callable[[], None], *sources: str, with_stop: bool = True
    ) -> None:
        shuffle = random.Random(2).sample
        shuffled = {
            name: shuffle(self.tables[name], len(self.tables[name])) for name in sources
        }
        for batch_index in range(3):
            for name, rows in shuffled.items():
                self.inbox.deliver(name, rows[batch_index::3])
            if with_stop and batch_index == 1:
                run_and_fail_before_commit(run)
            run()
        run()

    def expected(self, statement):
        return run_sql(statement, self.data_dir)[1]


@pytest.fixture
def replay(inbox, odd_tables, odd_dir):
    return Replay(inbox, odd_tables, odd_dir)


def test_listings_are_ingested_exactly_once(spark, inbox, root, replay):
    zone = LandingZone(spark, root)
    source = "listing_responses"
    replay(
        lambda: bronze.land_listings(inbox.stream(source), zone),
        source,
        with_stop=False,
    )
    grouped_listings = zone.listings().groupBy("ingest_month", "movie_id")
    counts_df = grouped_listings.agg(F.count("*"), F.count_distinct("response_id"))
    assert to_multiset(counts_df) == replay.expected(streams_sql.STREAM_INGEST_LISTINGS)


def test_credits_are_ingested_exactly_once_and_unchanged(
    spark, inbox, root, replay, stored
):
    zone = LandingZone(spark, root, stored.read("bronze_files"))
    source = "credit_responses"
    replay(lambda: bronze.land_credits(inbox.stream(source), zone), source)
    statement = (
        f"SELECT * EXCLUDE (fetched_at) FROM ({streams_sql.STREAM_BACKFILL_CREDITS})"
    )
    credits_df = zone.credits()
    assert to_multiset(
        credits_df.select("ingest_month", "movie_id", "file_name")
    ) == replay.expected(statement)
    assert credits_df.join(
        stored.read(source), ["movie_id", "fetched_at", "body"], "anti"
    ).isEmpty()


def test_late_arriving_older_version_does_not_overwrite_movie(
    spark, inbox, root, replay
):
    replay(
        lambda: silver.update_movie_nodes(inbox.stream("movie_docs"), root),
        "movie_docs",
    )
    movies_df = silver.read_movie_nodes(spark, root)
    assert to_multiset(movies_df) == replay.expected(streams_sql.STREAM_MOVIE_NODES)


def test_credits_removed_upstream_are_deleted(spark, inbox, root, replay):
    replay(
        lambda: silver.update_credit_edges(inbox.stream("movie_docs"), root),
        "movie_docs",
    )
    edges_df = silver.read_credit_edges(spark, root)
    assert to_multiset(edges_df) == replay.expected(streams_sql.STREAM_CREDIT_EDGES)


def load_graph(inbox, store):
    streams = LoaderBatch(
        inbox.stream("movies_flattened"), inbox.stream("acted_in_edges")
    )
    graph_load.load_graph(streams, store)


def match(inbox, matcher):
    matcher.update(inbox.stream("listing_responses"), inbox.stream("credit_responses"))


def test_credits_match_listings_regardless_of_arrival_order(spark, inbox, root, replay):
    matcher = CreditMatcher(spark, root)
    commits_to_delete = [Path(root, "checkpoint/commits/1")]

    def run():
        match(inbox, matcher)
        if commits_to_delete and commits_to_delete[0].exists():
            # Without its commit file, Spark replays a batch whose output is already written.
            for commit_file in commits_to_delete.pop().parent.glob("*1*"):
                commit_file.unlink()

    replay(run, "listing_responses", "credit_responses", with_stop=False)
    assert not commits_to_delete
    assert to_multiset(matcher.read()) == replay.expected(
        streams_sql.STREAM_LISTING_CREDIT_MATCH
    )


def test_match_window_bounds_are_inclusive(spark, inbox, root):
    start = datetime(2025, 10, 20)
    epsilon = timedelta(microseconds=1)
    end = start + timedelta(days=30)
    inbox.deliver(
        "listing_responses", [(1, 1, 1, start, 200, '{"results": [{"id": 5}]}')]
    )
    timestamps = (start - epsilon, start, end, end + epsilon)
    inbox.deliver(
        "credit_responses", [(5, timestamp, 200, "{}") for timestamp in timestamps]
    )
    matcher = CreditMatcher(spark, root)
    match(inbox, matcher)
    assert to_multiset(matcher.read()) == to_multiset(
        [(1, 5, start, start), (1, 5, start, end)]
    )


def test_each_request_is_answered_exactly_once(spark, inbox, root, replay, stored):
    source = "actor_requests"
    replay(
        lambda: requests.answer_requests(inbox.stream(source), stored.graph(), root),
        source,
    )
    responses_df = requests.read_responses(spark, root)
    assert to_multiset(responses_df) == replay.expected(
        streams_sql.STREAM_ANSWER_REQUESTS
    )


def test_co_star_pairs_are_counted_across_micro_batches(spark, inbox, root, replay):
    source = "acted_in_edges"
    replay(lambda: co_stars.update_co_star_counts(inbox.stream(source), root), source)
    counts_df = co_stars.read_co_star_counts(spark, root)
    assert to_multiset(counts_df) == replay.expected(streams_sql.STREAM_CO_STAR_COUNTS)


def count_updated_state_rows(progress_reports):
    return sum(
        state["numRowsUpdated"]
        for report in progress_reports
        for state in report["stateOperators"]
    )


def test_new_cast_member_updates_state_only_for_their_movie(spark, inbox, root):
    inbox.deliver("acted_in_edges", LONG_HISTORY)
    co_stars.update_co_star_counts(inbox.stream("acted_in_edges"), root)
    inbox.deliver("acted_in_edges", [(-1, "New", 5, "A", JULY), LONG_HISTORY[0]])
    with recorded_writes() as writes:
        progress_reports = co_stars.update_co_star_counts(
            inbox.stream("acted_in_edges"), root
        )
    assert 0 < count_updated_state_rows(progress_reports) < 20
    assert {write.rows for write in writes} == {3}
