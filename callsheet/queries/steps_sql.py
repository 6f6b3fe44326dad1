"""DuckDB reference queries for :mod:`callsheet.queries.steps`."""

from callsheet.queries.common_sql import (
    CREDIT_ENTRIES_CTE,
    KEY_CREDITS_CTE,
    LISTED_MOVIES_CTE,
    WATERMARK_CTE,
    LATEST_CREDITS_CTE,
    LISTING_ENTRIES_CTE,
    TARGETS_CTE,
    scoring_paths_sql,
)
from callsheet.queries.gold_sql import UPSERT_ACTED_IN, UPSERT_MOVIES, UPSERT_PERSONS
from callsheet.queries.silver_sql import CREDIT_EDGES

RELEASED_SINCE = f"""
WITH {WATERMARK_CTE}, {LISTING_ENTRIES_CTE}
SELECT response_id, position, movie_id, released_on FROM sightings
WHERE released_on >= (SELECT since FROM mark)"""

DISTINCT_MOVIE_IDS = (
    f"WITH {LISTED_MOVIES_CTE} SELECT ingest_month, movie_id FROM listed"
)

ATTACH_CREDITS = f"""
WITH {LISTED_MOVIES_CTE}, {LATEST_CREDITS_CTE}
SELECT ingest_month, movie_id, fetched_at, document::VARCHAR AS body
FROM listed JOIN newest_credits USING (movie_id) WHERE NOT has_credits"""

SCAN_JSON_DOCS = "SELECT * FROM movie_docs"

EXPLODE_CAST = (
    f"WITH {CREDIT_ENTRIES_CTE} SELECT movie_id, person_id, character FROM cast_entries"
)

EXPLODE_CREW = (
    f"WITH {CREDIT_ENTRIES_CTE} SELECT movie_id, person_id, job FROM crew_entries"
)

KEY_CREW_FILTER = f"""
WITH {KEY_CREDITS_CTE}
SELECT person_id, movie_id, rel_type, role_details FROM key_credits WHERE rel_type <> 'ACTED_IN'"""

CAST_EDGES = f"SELECT * FROM ({CREDIT_EDGES}) WHERE rel_type = 'ACTED_IN'"

CREW_EDGES = f"SELECT * FROM ({CREDIT_EDGES}) WHERE rel_type <> 'ACTED_IN'"

GOLD_MOVIES = f"""
SELECT id, title, release_date, popularity FROM ({UPSERT_MOVIES})
WHERE change_type <> 'untouched'"""

GOLD_ACTORS = (
    f"SELECT id, name FROM ({UPSERT_PERSONS}) WHERE change_type <> 'untouched'"
)

GOLD_EDGES = """
SELECT actor_id, movie_id, character_name, count(*) AS row_count FROM acted_in_edges GROUP BY ALL"""

RESOLVE_ENDPOINTS = f"""
SELECT person_id, movie_id, character_name FROM ({UPSERT_ACTED_IN})
WHERE change_type <> 'untouched'"""

CO_ACTORS = f"""
WITH {TARGETS_CTE}
SELECT target_id, a.movie_id, b.person_id
FROM targets JOIN graph_acted_in a ON a.person_id = target_id
JOIN graph_acted_in b ON b.movie_id = a.movie_id AND b.person_id <> target_id"""

COUNT_DISTINCT_MOVIES = f"""
WITH {TARGETS_CTE}
SELECT target_id, candidate_id, count(*) AS score
FROM {scoring_paths_sql("graph_acted_in")} GROUP BY ALL"""
