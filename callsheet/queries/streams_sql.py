"""DuckDB reference queries for the final results of :mod:`callsheet.queries.streams`."""

from callsheet.queries.common_sql import (
    VALID_CREDITS_CTE,
    KEY_CREDITS_CTE,
    KNOWN_MOVIES_CTE,
    LISTED_MOVIES_CTE,
    LISTING_ENTRIES_CTE,
)
from callsheet.queries.recommendations_sql import ALTERNATIVES

STREAM_INGEST_LISTINGS = f"""
WITH {LISTING_ENTRIES_CTE}
SELECT strftime(fetched_at, '%Y-%m') AS ingest_month, movie_id, count(*) AS records,
       count(DISTINCT response_id) AS responses
FROM sightings GROUP BY ALL"""

# The streaming job keeps the latest fetched_at only if all responses arrive in one micro-batch.
STREAM_BACKFILL_CREDITS = f"""
WITH {LISTED_MOVIES_CTE}, {VALID_CREDITS_CTE}
SELECT ingest_month, movie_id, 'credits_' || movie_id || '.json' AS file_name,
       max(fetched_at) AS fetched_at
FROM listed JOIN good_credits USING (movie_id) WHERE NOT has_credits GROUP BY ALL"""

STREAM_MOVIE_NODES = """
SELECT try_cast(id AS INT) AS id, coalesce(title, 'Unknown Title') AS title,
       popularity::FLOAT AS popularity, coalesce(release_date, '1900-01-01') AS release_date,
       vote_average::FLOAT AS vote_average, try_cast(vote_count AS INT) AS vote_count, fetched_at
FROM movie_docs WHERE try_cast(id AS INT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"""

STREAM_CREDIT_EDGES = f"""
WITH {KEY_CREDITS_CTE},
newest AS (SELECT id AS movie_id, max(fetched_at) AS fetched_at FROM movie_docs GROUP BY id)
SELECT try_cast(person_id AS INT) AS person_id, try_cast(movie_id AS INT) AS movie_id,
       min(role_details) AS role_details, rel_type, weight
FROM key_credits JOIN newest USING (movie_id, fetched_at)
WHERE try_cast(person_id AS INT) IS NOT NULL AND try_cast(movie_id AS INT) IS NOT NULL
GROUP BY ALL"""

STREAM_GRAPH_LOAD = f"""
WITH {KNOWN_MOVIES_CTE},
streamed AS (
  SELECT actor_id AS person_id, movie_id, character_name,
         if(movie_id IN (SELECT id FROM known_movies), 'loaded', 'waiting') AS state
  FROM acted_in_edges WHERE actor_id IS NOT NULL AND movie_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY actor_id, movie_id ORDER BY exported_at DESC, character_name) = 1)
SELECT * FROM streamed
UNION ALL SELECT *, 'stored' FROM graph_acted_in ANTI JOIN streamed USING (person_id, movie_id)"""

STREAM_LISTING_CREDIT_MATCH = f"""
WITH {LISTING_ENTRIES_CTE}, {VALID_CREDITS_CTE}
SELECT DISTINCT response_id, s.movie_id, s.fetched_at AS listed_at, c.fetched_at AS credits_at
FROM sightings s
LEFT JOIN good_credits c ON c.movie_id = s.movie_id
  AND c.fetched_at BETWEEN s.fetched_at AND s.fetched_at + INTERVAL 30 DAY
WHERE s.movie_id IS NOT NULL"""

STREAM_ANSWER_REQUESTS = f"""
WITH answers AS (
  SELECT actor_name, list(struct_pack(recommended_actor, similarity_score) ORDER BY rank) AS found
  FROM ({ALTERNATIVES}) GROUP BY actor_name)
SELECT request_id, actor_name, if(found IS NULL, 404, 200) AS status,
       coalesce(found, []) AS recommendations
FROM (SELECT DISTINCT request_id, actor_name FROM actor_requests WHERE endpoint = 'alternatives')
LEFT JOIN answers USING (actor_name)"""

STREAM_CO_STAR_COUNTS = """
WITH members AS (SELECT DISTINCT actor_id, movie_id FROM acted_in_edges)
SELECT a.actor_id AS person_a, b.actor_id AS person_b, count(*) AS shared_movies
FROM members a JOIN members b USING (movie_id) WHERE a.actor_id < b.actor_id GROUP BY ALL"""
