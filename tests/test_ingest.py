"""Tests for the bronze ingestion jobs: stored output, failure recovery and idempotency.

All responses, including the truncated ones, are synthetic.
"""

import json
from datetime import date, datetime

import pytest

from callsheet.operators.bronze_audits import find_page_gaps
from callsheet.plans import ingest
from callsheet.queries import bronze_sql
from callsheet.sources import schemas
from callsheet.sources.catalog import Catalog
from callsheet.sources.landing import LandingZone
from callsheet.sources.marks import INITIAL_WATERMARK, MarkStore
from callsheet.sources.versions import read_table
from tests.support import to_multiset, make_df, run_sql, stopped_at

JULY = datetime(2025, 7, 3)
AUGUST = datetime(2025, 8, 4)


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "bronze"))


@pytest.fixture
def marks(spark, tmp_path):
    return MarkStore(spark, str(tmp_path / "marks"))


def listings(spark, *pages):
    rows = [
        (n, 1, n, fetched_at, 200, json.dumps({"results": records}))
        for n, (fetched_at, records) in enumerate(pages, start=1)
    ]
    return make_df(spark, rows, schemas.LISTING_RESPONSES)


def movie(movie_id, release_date="2030-01-01"):
    return {"id": movie_id, "release_date": release_date}


def landed_movie_ids(zone):
    return sorted(row.movie_id for row in zone.listings().collect())


def test_first_run_ingests_full_records_from_initial_watermark(spark, zone, marks):
    eligible_record = {
        **movie(2, "2000-01-01"),
        "title": None,
        "extra": {"rating": 1.0, "tags": ["é", None]},
    }
    records = [
        movie(1, "1999-12-31"),
        eligible_record,
        eligible_record,
        movie(3, ""),
        movie(4, None),
    ]
    run = ingest.ingest_listings(
        listings(spark, (JULY, records)), zone, marks, date(2026, 1, 5)
    )
    assert (run.records_seen, run.records_landed, run.movies_landed) == (5, 2, 1)
    stored_rows = [
        (row.ingest_month, json.loads(row.record)) for row in zone.listings().collect()
    ]
    assert stored_rows == [("2026-01", eligible_record)] * 2
    assert (run.mark_used, marks.mark()) == (INITIAL_WATERMARK, date(2026, 1, 5))


def test_watermark_advances_when_no_records_are_ingested(spark, zone, marks):
    ingest.ingest_listings(listings(spark), zone, marks, JULY.date())
    assert marks.mark() == JULY.date()


def test_watermark_is_unchanged_when_write_fails(spark, zone, marks):
    with stopped_at(LandingZone, "append_listings"):
        ingest.ingest_listings(
            listings(spark, (JULY, [movie(1)])), zone, marks, JULY.date()
        )
    assert marks.mark() == INITIAL_WATERMARK


def test_second_run_in_same_month_preserves_existing_records(spark, zone, marks):
    ingest.ingest_listings(
        listings(spark, (JULY, [movie(1)])), zone, marks, date(2025, 8, 1)
    )
    ingest.ingest_listings(
        listings(spark, (AUGUST, [movie(2)])), zone, marks, date(2025, 8, 9)
    )
    assert landed_movie_ids(zone) == [1, 2]


def test_backlog_resumes_after_failed_watermark_commit_without_adding_duplicates(
    spark, zone, marks
):
    responses_df = listings(
        spark,
        (JULY, [movie(1, "2025-01-01")]),
        (
            AUGUST,
            [movie(2, "2025-07-02"), movie(3, "2025-07-03"), movie(3, "2025-07-03")],
        ),
    )
    with stopped_at(MarkStore, "commit", lambda _, run: run.ingest_month == "2025-08"):
        ingest.ingest_backlog(responses_df, zone, marks)
    assert marks.mark() == JULY.date()
    [resumed_run] = ingest.ingest_backlog(responses_df, zone, marks)
    assert (resumed_run.mark_used, resumed_run.records_landed) == (JULY.date(), 2)
    assert landed_movie_ids(zone) == [1, 3, 3]
    assert ingest.ingest_backlog(responses_df, zone, marks) == []


def test_backfill_saves_only_missing_credits(spark, tmp_path):
    files = [
        (
            "movies_page_1.json",
            "2025-07",
            JULY,
            json.dumps([movie(n) for n in (1, 2, 2, 3)]),
        ),
        ("credits_1.json", "2025-07", JULY, ""),
        ("credits_2.json", "2025-06", JULY, "{}"),
    ]
    zone = LandingZone(
        spark, str(tmp_path), make_df(spark, files, schemas.LANDED_FILES)
    )
    body = '{ "cast": [{}, null],\n "note": 1.50 }'
    response_rows = [
        (1, JULY, 200, "{}"),
        (2, JULY, 200, body),
        (2, AUGUST, 200, '{"cast": ['),
    ]

    def run_backfill():
        responses_df = make_df(spark, response_rows, schemas.CREDIT_RESPONSES)
        return ingest.backfill_credits(responses_df, zone, run_date=JULY.date())

    first_run = run_backfill()
    assert (first_run.listed, first_run.saved) == (3, 1)
    expected_outcomes = [
        (1, "skipped", None, None),
        (2, "saved", 2, 0),
        (3, "pending", None, None),
    ]
    assert to_multiset(first_run.outcomes) == to_multiset(expected_outcomes)
    assert run_backfill().saved == 0
    response_rows += [(2, datetime(2025, 9, 1), 200, "{}"), (3, AUGUST, 200, "{}")]
    assert run_backfill().saved == 1
    expected = [("credits_2.json", body), ("credits_3.json", "{}")]
    assert to_multiset(zone.credits().select("file_name", "body")) == to_multiset(
        expected
    )


def test_quarantines_only_invalid_files_with_their_bodies(spark, tmp_path):
    bodies = {
        "movies_page_1.json": "[]",
        "movies_page_2.json": "[{}]",
        "notes.txt": "x",
    }
    files = [(name, "2025-07", JULY, body) for name, body in bodies.items()]
    ingest.quarantine_files(make_df(spark, files, schemas.LANDED_FILES), str(tmp_path))
    quarantined_df = read_table(
        spark, str(tmp_path), "file_name string, verdict string, body string"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("movies_page_2.json", "missing_id", "[{}]")]
    )


def test_finds_page_gaps_across_block_boundaries(spark, odd_dir):
    gaps_df = find_page_gaps(
        Catalog(spark, odd_dir).read("listing_responses"), pages_per_block=2
    )
    assert to_multiset(gaps_df) == run_sql(bronze_sql.CRAWL_PAGE_GAPS, odd_dir)[1]


def test_very_large_page_count_is_not_enumerated(spark):
    body = json.dumps({"results": [], "total_pages": 2**63 - 1})
    responses_df = make_df(
        spark, [(1, 1, 2**31 - 1, JULY, 200, body)], schemas.LISTING_RESPONSES
    )
    expected = [(1, 1, 2**31 - 2, 2**63 - 1), (1, 2**31, 2**63 - 1, 2**63 - 1)]
    assert to_multiset(find_page_gaps(responses_df)) == to_multiset(expected)
