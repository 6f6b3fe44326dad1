"""Tests that ingestion preserves valid JSON exactly. All JSON here, valid or not, is synthetic."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsheet.functions.json_slices import extract_array_elements
from callsheet.functions.json_values import is_valid_json
from callsheet.operators import bronze_audits, landed, responses
from callsheet.plans.ingest import ingest_listings
from callsheet.sources import schemas
from callsheet.sources.landing import LandingZone
from callsheet.sources.marks import MarkStore
from tests.support import to_multiset, make_df

JULY = datetime(2025, 7, 1)
RECORDS = [
    '{"id": 9, "id": 1, "release_date": "2030-01-01", "extra": {"k":1,"k":2}}',
    '{ "id":2,\n "release_date":"2030-01-01", "n": [0.12345678901234567890123, 1e400, -0.0],'
    ' "m": 12345678901234567890.5, "t": "\\u00e9 é \\" ] }"}',
]
PAGE = f"[ {RECORDS[0]} ,\n{RECORDS[1]}]"


@pytest.fixture
def plain_session(spark):
    """Return a new session with no runtime configuration overrides."""
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    return session


def listing(session, body=f'{{"total_pages": 1, "results": {PAGE}}}'):
    return make_df(session, [(1, 1, 1, JULY, 200, body)], schemas.LISTING_RESPONSES)


def make_page_df(session):
    return make_df(
        session, [("movies_page_1.json", "2025-07", JULY, PAGE)], schemas.LANDED_FILES
    )


def credits(session):
    return make_df(session, [(1, JULY, 200, RECORDS[0])], schemas.CREDIT_RESPONSES)


def test_ingest_preserves_raw_record_text(plain_session, tmp_path):
    zone = LandingZone(plain_session, str(tmp_path / "bronze"))
    watermarks = MarkStore(plain_session, str(tmp_path / "marks"))
    ingest_listings(listing(plain_session), zone, watermarks, date(2026, 1, 5))
    stored_df = zone.listings().select("position", "movie_id", "record")
    assert to_multiset(stored_df) == to_multiset(
        [(0, 1, RECORDS[0]), (1, 2, RECORDS[1])]
    )


@pytest.mark.parametrize(
    ("read", "rows"),
    [
        (lambda session: landed.page_records(make_page_df(session)).where("id < 3"), 2),
        (
            lambda session: responses.parse_listing_entries(listing(session)).where(
                "movie_id < 3"
            ),
            2,
        ),
        (lambda session: responses.newest_credits(credits(session)), 1),
        (
            lambda session: bronze_audits.find_pending_credits(
                make_page_df(session), credits(session)
            ),
            2,
        ),
        (lambda session: bronze_audits.find_page_gaps(listing(session)), 0),
        (
            lambda session: bronze_audits.validate_files(make_page_df(session)).where(
                "verdict='ok'"
            ),
            1,
        ),
    ],
)
def test_duplicate_json_keys_are_accepted_with_default_session_config(
    plain_session, read, rows
):
    assert read(plain_session).count() == rows


JSON_FRAGMENTS = [*"{}[],: 1", '"results":[', '"results":1', '"a":', "{}", "NaN", "]}"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS)))
def test_extract_array_elements_matches_full_parse(fragments):
    text = '{"results":[{}' + "".join(fragments)
    try:
        results = json.loads(text, parse_constant=int)["results"]
    except ValueError:
        results = None
    elements = extract_array_elements(text, "results")
    assert [value for value, _ in elements] == (
        results if isinstance(results, list) else []
    )
    assert all(
        json.loads(raw_json) == value and raw_json in text
        for value, raw_json in elements
    )


PARSER_LIMIT_CASES = {
    "string": lambda: f'["{"x" * 21_000_000}"]',
    "key": lambda: f'{{"{"x" * 60_000}": 1}}',
    "number": lambda: "9" * 1200,
    "depth": lambda: "[" * 1100 + "]" * 1100,
}


@pytest.mark.parametrize("limit", PARSER_LIMIT_CASES)
def test_valid_json_exceeding_parser_limits_raises(spark, limit):
    df = make_df(spark, [(PARSER_LIMIT_CASES[limit](),)], "body string")
    with pytest.raises(Exception, match="exceeds the parser's limits"):
        df.select(is_valid_json(F.col("body"))).collect()


def test_large_malformed_json_is_marked_invalid_without_raising(spark):
    bodies = [f'["{"x" * 5_000_000}", ', f'["{"[9" * 2000}', "[" + "[], " * 2000]
    df = make_df(spark, zip(bodies), "body string")
    assert to_multiset(df.select(is_valid_json(F.col("body")))) == to_multiset(
        [(False,)] * 3
    )


def test_parse_listing_records_preserves_very_large_record(spark):
    body = f'{{"results": [{{"id": 1, "overview": "{"x" * 21_000_000}"}}]}}'
    records_df = responses.parse_listing_records(listing(spark, body))
    assert to_multiset(
        records_df.select("movie_id", F.length("record") > 21_000_000)
    ) == to_multiset([(1, True)])
