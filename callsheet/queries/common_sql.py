"""Shared DuckDB SQL fragments. The constants are CTE definitions for use in a ``WITH`` clause."""


def parse_date(expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"
    )


def parse_release_date(expr: str) -> str:
    """Return SQL that parses a release date, treating the 1900-01-01 placeholder as null."""
    return f"nullif({parse_date(expr)}, DATE '1900-01-01')"


def parse_json(expr: str) -> str:
    """Return SQL that parses a string as JSON, yielding null if it is malformed."""
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def json_array_elements(expr: str, path: str) -> str:
    """Return SQL that extracts the JSON array elements at ``path``, or null for a non-array."""
    extracted = f"json_extract({expr}, '{path}[*]')"
    return f"CASE WHEN json_type({expr}, '{path}') = 'ARRAY' THEN {extracted} END"


def _json_typed_field(expr: str, field: str, json_types: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type({expr}, '$.{field}') IN ({json_types})"
        f" THEN try_cast(json_extract_string({expr}, '$.{field}') AS {sql_type}) END"
    )


def json_integer(expr: str, field: str) -> str:
    """Return SQL that extracts a JSON integer field as BIGINT, or null for any other type."""
    return _json_typed_field(expr, field, "'BIGINT', 'UBIGINT'", "BIGINT")


def number(expr: str, field: str) -> str:
    """Return SQL that extracts a numeric JSON field as DOUBLE, or null for any other type."""
    return _json_typed_field(expr, field, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def string(expr: str, field: str) -> str:
    """Return SQL that extracts a JSON string field as VARCHAR, or null for any other type."""
    return _json_typed_field(expr, field, "'VARCHAR'", "VARCHAR")


WATERMARK_CTE = f"""
mark AS (SELECT coalesce(max({parse_date("last_updated")}), DATE '2000-01-01') AS since FROM hwm_state)"""

LISTING_ENTRIES_CTE = f"""
sightings AS (
  SELECT *, {json_integer("record", "id")} AS movie_id,
         {parse_date(string("record", "release_date"))} AS released_on
  FROM (SELECT response_id, fetched_at, unnest(records) AS record,
               (generate_subscripts(records, 1) - 1)::INT AS position
        FROM (SELECT *, {json_array_elements(parse_json("body"), "$.results")} AS records
              FROM listing_responses WHERE status = 200))
  WHERE json_type(record) = 'OBJECT')"""

VALID_CREDITS_CTE = f"""
good_credits AS (
  SELECT DISTINCT movie_id, fetched_at, {parse_json("body")} AS document
  FROM credit_responses WHERE status = 200 AND json_type({parse_json("body")}) = 'OBJECT')"""

LATEST_CREDITS_CTE = f"""{VALID_CREDITS_CTE},
newest_credits AS (
  SELECT * FROM good_credits
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC) = 1)"""

PAGE_RECORDS_CTE = f"""
page_records AS (
  SELECT *, {json_integer("record", "id")} AS movie_id
  FROM (SELECT ingest_month, file_name, unnest(records) AS record,
               (generate_subscripts(records, 1) - 1)::INT AS position
        FROM (SELECT *, {json_array_elements(parse_json("body"), "$")} AS records
              FROM bronze_files WHERE starts_with(file_name, 'movies_page_')))
  WHERE json_type(record) = 'OBJECT')"""

LISTED_MOVIES_CTE = f"""{PAGE_RECORDS_CTE},
listed AS (
  SELECT r.ingest_month, movie_id, count(*) AS times_listed,
         bool_or(f.file_name IS NOT NULL) AS has_credits
  FROM page_records r
  LEFT JOIN bronze_files f
    ON f.ingest_month = r.ingest_month AND f.file_name = 'credits_' || movie_id || '.json'
  WHERE movie_id IS NOT NULL GROUP BY ALL)"""

CREDIT_ENTRIES_CTE = """
cast_entries AS (
  SELECT movie_id, fetched_at, entry.id AS person_id, entry.character AS character
  FROM (SELECT id AS movie_id, fetched_at, unnest(credits.cast) AS entry FROM movie_docs)),
crew_entries AS (
  SELECT movie_id, fetched_at, entry.id AS person_id, entry.job AS job
  FROM (SELECT id AS movie_id, fetched_at, unnest(credits.crew) AS entry FROM movie_docs))"""

KEY_CREDITS_CTE = f"""{CREDIT_ENTRIES_CTE},
key_credits AS (
  SELECT person_id, movie_id, fetched_at, coalesce(character, 'Unnamed') AS role_details,
         'ACTED_IN' AS rel_type, 1::DOUBLE AS weight
  FROM cast_entries
  UNION ALL
  SELECT person_id, movie_id, fetched_at, job,
         CASE job WHEN 'Director' THEN 'DIRECTED'
                  WHEN 'Original Music Composer' THEN 'COMPOSED_MUSIC' ELSE 'WROTE' END, 2
  FROM crew_entries WHERE job IN ('Director', 'Screenplay', 'Writer', 'Original Music Composer'))"""

CREDIT_LINKS_CTE = f"""{KEY_CREDITS_CTE},
credit_links AS (
  SELECT DISTINCT person_id, movie_id, rel_type, weight FROM key_credits
  WHERE person_id IS NOT NULL AND movie_id IS NOT NULL)"""

KNOWN_MOVIES_CTE = """
known_movies AS (
  SELECT id FROM graph_movies UNION SELECT id FROM movies_flattened WHERE id IS NOT NULL)"""

TARGETS_CTE = """
targets AS (
  SELECT id AS target_id, name AS actor_name FROM graph_persons
  WHERE name IN (SELECT actor_name FROM actor_requests))"""

ALL_TARGETS_CTE = """
targets AS (SELECT id AS target_id, name AS actor_name FROM graph_persons WHERE name IS NOT NULL)"""

EDGES_WITH_PERSON_CTE = """
edges AS (SELECT * FROM graph_acted_in WHERE person_id IN (SELECT id FROM graph_persons))"""

EDGES_WITH_BOTH_ENDPOINTS_CTE = """
edges AS (
  SELECT * FROM graph_acted_in
  WHERE person_id IN (SELECT id FROM graph_persons)
    AND movie_id IN (SELECT id FROM graph_movies))"""

CO_STARS_CTE = """
co_stars AS (
  SELECT a.person_id, b.person_id AS co_star_id, count(*) AS shared_movies,
         min(movie_id) AS first_movie_id
  FROM graph_acted_in a JOIN graph_acted_in b USING (movie_id)
  WHERE a.person_id <> b.person_id GROUP BY ALL),
network_sizes AS (SELECT person_id, count(*) AS size FROM co_stars GROUP BY ALL)"""

VECTORS_CTE = """
faults AS (
  SELECT *, CASE WHEN embedding IS NULL THEN 'missing'
                 WHEN len(embedding) <> 32 THEN 'wrong_length'
                 WHEN list_count(embedding) < 32 THEN 'null_element'
                 WHEN len([x FOR x IN embedding IF NOT isfinite(x)]) > 0 THEN 'not_finite'
                 WHEN len([x FOR x IN embedding IF x <> 0]) = 0 THEN 'zero' END AS reason
  FROM graph_persons),
vectors AS MATERIALIZED (
  SELECT id, name, embedding::DOUBLE[] AS vector FROM faults WHERE reason IS NULL)"""

NEIGHBOURS_CTE = f"""{VECTORS_CTE},
neighbours AS (
  SELECT actor_name, target_id, c.id AS candidate_id, c.name AS actor,
         (1 + list_cosine_similarity(t.vector, c.vector)) / 2 AS score,
         row_number() OVER (PARTITION BY target_id ORDER BY score DESC, c.id)::INT AS rank
  FROM targets JOIN vectors t ON t.id = target_id, vectors c
  QUALIFY rank <= 6)"""


def scoring_paths_sql(edges: str) -> str:
    """Return a subquery of the distinct (movie, candidate) ends of 4-hop paths from ``targets``."""
    return f"""(
  SELECT DISTINCT actor_name, target_id, c.movie_id, d.person_id AS candidate_id
  FROM targets
  JOIN {edges} a ON a.person_id = target_id
  JOIN {edges} b ON b.movie_id = a.movie_id AND b.person_id <> target_id
  JOIN {edges} c ON c.person_id = b.person_id
  JOIN {edges} d ON d.movie_id = c.movie_id AND d.person_id <> c.person_id
  WHERE NOT EXISTS (
    SELECT 1 FROM {edges} own WHERE own.person_id = target_id AND own.movie_id = c.movie_id))"""


def rank_alternatives_sql(edges: str, persons: str) -> str:
    """Return a query that ranks the top five replacement actors for ``targets``, keyed by name."""
    return f"""
SELECT actor_name,
       row_number() OVER (
         PARTITION BY actor_name ORDER BY count(DISTINCT movie_id) DESC, name)::INT AS rank,
       name AS recommended_actor, count(DISTINCT movie_id) AS similarity_score
FROM {scoring_paths_sql(edges)} LEFT JOIN {persons} ON id = candidate_id
GROUP BY actor_name, name QUALIFY rank <= 5"""
