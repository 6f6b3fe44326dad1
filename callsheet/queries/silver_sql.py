"""DuckDB reference queries for :mod:`callsheet.queries.silver`."""

from callsheet.queries.common_sql import (
    CREDIT_LINKS_CTE,
    CREDIT_ENTRIES_CTE,
    KEY_CREDITS_CTE,
    parse_date,
)

MOVIE_NODES = """
SELECT * FROM (
  SELECT try_cast(id AS INT) AS id, coalesce(title, 'Unknown Title') AS title,
         popularity::FLOAT AS popularity, coalesce(release_date, '1900-01-01') AS release_date,
         vote_average::FLOAT AS vote_average, try_cast(vote_count AS INT) AS vote_count
  FROM movie_docs)
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY title, popularity, release_date, vote_average, vote_count) = 1"""

PERSON_NODES = """
SELECT * FROM (
  SELECT try_cast(id AS INT) AS id, name, coalesce(known_for_department, 'Acting') AS primary_role,
         popularity::FLOAT AS popularity
  FROM person_docs)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, primary_role, popularity) = 1"""

CREDIT_EDGES = f"""
WITH {KEY_CREDITS_CTE}
SELECT try_cast(person_id AS INT) AS person_id, try_cast(movie_id AS INT) AS movie_id,
       min(role_details) AS role_details, rel_type, weight
FROM key_credits GROUP BY ALL"""

BUILD_SILVER = f"""
SELECT if(rel_type = 'ACTED_IN', 'edges_acted_in', 'edges_vip_crew') AS table_name,
       person_id, movie_id, rel_type, role_details AS label, weight
FROM ({CREDIT_EDGES})
UNION ALL SELECT 'nodes_movies', NULL, id, NULL, title, NULL FROM ({MOVIE_NODES})
UNION ALL SELECT 'nodes_persons', id, NULL, NULL, name, NULL FROM ({PERSON_NODES})"""

BUILD_LOADER_BATCH = f"""
SELECT person_id AS actor_id,
       (SELECT min(name) FROM person_docs WHERE id = person_id) AS actor_name,
       movie_id, role_details AS character_name
FROM ({CREDIT_EDGES})
WHERE rel_type = 'ACTED_IN' AND person_id IS NOT NULL AND movie_id IS NOT NULL"""

DOCUMENT_QUALITY_REPORT = f"""
WITH {CREDIT_ENTRIES_CTE},
numbers(field, value) AS (
  SELECT 'movie.id', id FROM movie_docs
  UNION ALL SELECT 'movie.vote_count', vote_count FROM movie_docs
  UNION ALL SELECT 'cast.id', person_id FROM cast_entries
  UNION ALL SELECT 'crew.id', person_id FROM crew_entries
  UNION ALL SELECT 'person.id', id FROM person_docs),
texts(field, value) AS (
  SELECT 'movie.title', title FROM movie_docs
  UNION ALL SELECT 'movie.release_date', release_date FROM movie_docs
  UNION ALL SELECT 'cast.character', character FROM cast_entries
  UNION ALL SELECT 'crew.job', job FROM crew_entries
  UNION ALL SELECT 'person.known_for_department', known_for_department FROM person_docs),
judged(field, is_null, is_empty, is_invalid) AS (
  SELECT field, value IS NULL, false, value NOT BETWEEN -2147483648 AND 2147483647 FROM numbers
  UNION ALL
  SELECT field, value IS NULL, value = '',
         field = 'movie.release_date' AND value <> '' AND ({parse_date("value")}) IS NULL
  FROM texts),
fields AS (
  SELECT unnest(['movie.id', 'movie.title', 'movie.release_date', 'movie.vote_count', 'cast.id',
                 'cast.character', 'crew.id', 'crew.job', 'person.id',
                 'person.known_for_department']) AS field)
SELECT field, count(is_null) AS total, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (is_empty) AS empty_count, count(*) FILTER (is_invalid) AS invalid_count
FROM fields LEFT JOIN judged USING (field) GROUP BY ALL"""

CREDITS_WITHOUT_PERSON = f"""
WITH {CREDIT_LINKS_CTE}
SELECT person_id, count(DISTINCT movie_id) FILTER (rel_type = 'ACTED_IN') AS cast_movies,
       count(DISTINCT movie_id) FILTER (rel_type <> 'ACTED_IN') AS crew_movies,
       count(DISTINCT movie_id) AS movies
FROM credit_links ANTI JOIN person_docs ON id = person_id GROUP BY ALL"""

CREDIT_HISTORY = f"""
WITH {KEY_CREDITS_CTE},
versions AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY movie_id ORDER BY fetched_at) AS next_at
  FROM (SELECT DISTINCT id AS movie_id, fetched_at FROM movie_docs)),
held AS (
  SELECT movie_id, person_id, rel_type, fetched_at, next_at, min(role_details) AS role_details
  FROM key_credits JOIN versions USING (movie_id, fetched_at)
  WHERE person_id IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT a.*, b.role_details AS next_details
  FROM held a LEFT JOIN held b
    ON (b.movie_id, b.person_id, b.rel_type) = (a.movie_id, a.person_id, a.rel_type)
    AND b.fetched_at = a.next_at),
runs AS (
  SELECT *, count(*) FILTER (next_details IS DISTINCT FROM role_details) OVER (
    PARTITION BY movie_id, person_id, rel_type ORDER BY fetched_at DESC) AS run
  FROM steps)
SELECT movie_id, person_id, rel_type, role_details, min(fetched_at) AS valid_from,
       arg_max_null(next_at, fetched_at) AS valid_to,
       CASE WHEN arg_max_null(next_details, fetched_at) IS NOT NULL THEN 'changed'
            WHEN valid_to IS NOT NULL THEN 'withdrawn' END AS end_reason
FROM runs GROUP BY movie_id, person_id, rel_type, role_details, run"""
