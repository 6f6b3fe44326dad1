"""DuckDB reference queries for :mod:`callsheet.queries.gold`."""

from callsheet.queries.common_sql import (
    EDGES_WITH_BOTH_ENDPOINTS_CTE,
    KEY_CREDITS_CTE,
    KNOWN_MOVIES_CTE,
    WATERMARK_CTE,
    LATEST_CREDITS_CTE,
    PAGE_RECORDS_CTE,
    LISTING_ENTRIES_CTE,
    json_array_elements,
    json_integer,
    parse_json,
    string,
)


def _change_type_sql(key: str, *columns: str) -> str:
    is_unchanged = " AND ".join(
        f"b.{name} IS NOT DISTINCT FROM s.{name}" for name in columns
    )
    return f"""CASE WHEN b.{key} IS NULL THEN 'untouched' WHEN s.{key} IS NULL THEN 'inserted'
            WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS change_type"""


UPSERT_MOVIES = f"""
WITH batch AS (
  SELECT * FROM movies_flattened WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY title, release_date, popularity) = 1)
SELECT coalesce(b.id, s.id) AS id, if(b.id IS NULL, s.title, b.title) AS title,
       if(b.id IS NULL, s.release_date, b.release_date) AS release_date,
       if(b.id IS NULL, s.popularity, b.popularity) AS popularity,
       {_change_type_sql("id", "title", "release_date", "popularity")}
FROM graph_movies s FULL JOIN batch b ON b.id = s.id"""

UPSERT_PERSONS = f"""
WITH batch AS (
  SELECT actor_id AS id, min(actor_name) AS name FROM acted_in_edges
  WHERE actor_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.id, s.id) AS id, if(b.id IS NULL, s.name, b.name) AS name,
       len(embedding)::INT AS embedding_size, {_change_type_sql("id", "name")}
FROM graph_persons s FULL JOIN batch b ON b.id = s.id"""

UPSERT_ACTED_IN = f"""
WITH {KNOWN_MOVIES_CTE},
batch AS (
  SELECT actor_id AS person_id, movie_id, min(character_name) AS character_name
  FROM acted_in_edges JOIN known_movies ON id = movie_id WHERE actor_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.person_id, s.person_id) AS person_id,
       coalesce(b.movie_id, s.movie_id) AS movie_id,
       if(b.movie_id IS NULL, s.character_name, b.character_name) AS character_name,
       {_change_type_sql("movie_id", "character_name")}
FROM graph_acted_in s FULL JOIN batch b ON b.person_id = s.person_id AND b.movie_id = s.movie_id"""

BUILD_GOLD = f"""
SELECT person_id, movie_id, character_name, name, title, embedding_size IS NOT NULL AS has_embedding
FROM ({UPSERT_ACTED_IN})
LEFT JOIN ({UPSERT_PERSONS}) p ON p.id = person_id
LEFT JOIN ({UPSERT_MOVIES}) m ON m.id = movie_id"""

GOLD_LOAD_SERIES = """
WITH writes AS (
  SELECT *, NULL::VARCHAR AS last_batch FROM graph_acted_in
  UNION ALL
  SELECT actor_id, movie_id, character_name, strftime(exported_at, '%Y-%m')
  FROM acted_in_edges e
  WHERE actor_id IS NOT NULL
    AND (movie_id IN (SELECT id FROM graph_movies) OR EXISTS (
      SELECT 1 FROM movies_flattened m
      WHERE id = movie_id AND date_trunc('month', m.exported_at) <= e.exported_at)))
SELECT * FROM writes
QUALIFY row_number() OVER (
  PARTITION BY person_id, movie_id ORDER BY last_batch DESC NULLS LAST, character_name) = 1"""

LISTINGS_TO_GRAPH = f"""
WITH {WATERMARK_CTE}, {LISTING_ENTRIES_CTE}, {LATEST_CREDITS_CTE},
movies AS (
  SELECT movie_id, min(coalesce({string("record", "title")}, 'Unknown Title')) AS title
  FROM sightings WHERE released_on >= (SELECT since FROM mark) GROUP BY ALL),
roles AS (
  SELECT movie_id, {json_integer("entry", "id")} AS person_id,
         min(coalesce({string("entry", "character")}, 'Unnamed')) AS character_name
  FROM (SELECT movie_id, unnest({json_array_elements("document", "$.cast")}) AS entry FROM newest_credits)
  GROUP BY ALL)
SELECT person_id, movie_id, (SELECT min(name) FROM person_docs WHERE id = person_id) AS name,
       title, character_name
FROM roles JOIN movies USING (movie_id)
WHERE try_cast(person_id AS INT) IS NOT NULL AND try_cast(movie_id AS INT) IS NOT NULL"""

REJECTED_EDGES = f"""
WITH {KNOWN_MOVIES_CTE}
SELECT actor_id, movie_id, character_name,
       CASE WHEN actor_id IS NULL THEN 'null_actor'
            WHEN movie_id IS NULL THEN 'null_movie' ELSE 'unknown_movie' END AS reason,
       count(*) AS row_count
FROM acted_in_edges LEFT JOIN known_movies ON id = movie_id
WHERE actor_id IS NULL OR id IS NULL GROUP BY ALL"""


def _load_counts_sql(
    entity: str, source: str, key: str, rejected_sql: str, merged_sql: str
) -> str:
    return f"""
SELECT '{entity}' AS entity, (SELECT count(*) FROM {source}) AS input_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {source})) AS submitted,
       (SELECT count(*) FROM ({rejected_sql})) AS rejected,
       count(*) FILTER (change_type = 'inserted') AS inserted,
       count(*) FILTER (change_type IN ('updated', 'unchanged')) AS matched, count(*) AS rows_after
FROM ({merged_sql})"""


def _node_counts_sql(entity: str, source: str, key: str, merged_sql: str) -> str:
    rejected_sql = f"SELECT DISTINCT {key} FROM {source} WHERE {key} IS NULL"
    return _load_counts_sql(entity, source, key, rejected_sql, merged_sql)


_ROLE_COLUMNS = "actor_id, movie_id, character_name"

GOLD_LOAD_COUNTS = f"""
{_node_counts_sql("movies", "movies_flattened", "id", UPSERT_MOVIES)}
UNION ALL {_node_counts_sql("persons", "acted_in_edges", "actor_id", UPSERT_PERSONS)}
UNION ALL {_load_counts_sql("edges", "acted_in_edges", _ROLE_COLUMNS, REJECTED_EDGES, UPSERT_ACTED_IN)}"""

CONFLICTING_DUPLICATES = """
WITH checked(field, actor_id, movie_id, value) AS (
  SELECT 'character_name', actor_id, movie_id, character_name FROM acted_in_edges
  WHERE actor_id IS NOT NULL AND movie_id IS NOT NULL
  UNION ALL SELECT 'actor_name', actor_id, NULL, actor_name FROM acted_in_edges
  UNION ALL SELECT 'title', NULL, id, title FROM movies_flattened
  UNION ALL SELECT 'release_date', NULL, id, release_date FROM movies_flattened
  UNION ALL SELECT 'popularity', NULL, id, popularity::VARCHAR FROM movies_flattened)
SELECT field, actor_id, movie_id, count(*) AS row_count,
       count(DISTINCT value) + bool_or(value IS NULL)::INT AS value_count
FROM checked WHERE coalesce(actor_id, movie_id) IS NOT NULL
GROUP BY field, actor_id, movie_id HAVING value_count > 1"""


def _integrity_check_sql(
    entity: str, nodes: str, endpoint_col: str, has_label: str
) -> str:
    endpoints_sql = f"SELECT {endpoint_col} AS id FROM graph_acted_in"
    return f"""
SELECT '{entity}' AS entity, count(*) AS nodes,
       count(*) FILTER (({has_label}) IS NOT TRUE) AS unlabelled_nodes,
       count(*) FILTER (id NOT IN ({endpoints_sql})) AS isolated_nodes,
       (SELECT count(DISTINCT id) FROM ({endpoints_sql}) ANTI JOIN {nodes} USING (id)) AS missing_nodes,
       (SELECT count(*) FROM ({endpoints_sql}) ANTI JOIN {nodes} USING (id)) AS dangling_edges,
       coalesce((SELECT count(*) FROM ({endpoints_sql}) GROUP BY id ORDER BY 1 DESC LIMIT 1), 0)
         AS most_edges
FROM {nodes}"""


GRAPH_INTEGRITY_REPORT = f"""
{_integrity_check_sql("movies", "graph_movies", "movie_id", "title NOT IN ('', 'Unknown Title')")}
UNION ALL {_integrity_check_sql("persons", "graph_persons", "person_id", "name <> ''")}"""

STALE_GRAPH_EDGES = """
WITH newest AS (
  SELECT id AS movie_id, credits.cast AS entries FROM movie_docs SEMI JOIN graph_movies USING (id)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
documented AS (
  SELECT entry.id AS person_id, movie_id, min(coalesce(entry.character, 'Unnamed')) AS role
  FROM (SELECT movie_id, unnest(entries) AS entry FROM newest)
  WHERE entry.id IS NOT NULL GROUP BY ALL),
kept AS (
  SELECT person_id, movie_id, character_name, true AS is_stored
  FROM graph_acted_in JOIN newest USING (movie_id) WHERE entries IS NOT NULL)
SELECT person_id, movie_id,
       CASE WHEN role IS NULL THEN 'withdrawn' WHEN is_stored THEN 'changed' ELSE 'missing' END
         AS finding,
       character_name AS stored_character, role AS document_character
FROM kept FULL JOIN documented USING (person_id, movie_id)
WHERE (character_name = role) IS NOT TRUE"""

EXPORT_GRAPH_FILES = f"""
WITH {EDGES_WITH_BOTH_ENDPOINTS_CTE}
SELECT 'ACTED_IN' AS kind, person_id, movie_id, character_name AS label FROM edges
UNION ALL SELECT 'Movie', NULL, id, title FROM graph_movies
UNION ALL SELECT 'Person', id, NULL, name FROM graph_persons"""


def _upsert_sql(batch_sql: str, stored_sql: str, key: str) -> str:
    return f"""(
  SELECT * EXCLUDE (is_old)
  FROM (SELECT *, false AS is_old FROM ({batch_sql}) UNION ALL SELECT *, true FROM ({stored_sql}))
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY is_old) = 1)"""


_STORED_ROLES = (
    "SELECT person_id, movie_id, 'ACTED_IN', character_name, 1 FROM graph_acted_in"
)

LOAD_CREW_GRAPH = f"""
WITH {KEY_CREDITS_CTE},
titles AS (
  SELECT id AS movie_id, min(coalesce(title, 'Unknown Title')) AS title FROM movie_docs
  WHERE try_cast(id AS INT) IS NOT NULL GROUP BY ALL),
names AS (
  SELECT id AS person_id, min(name) AS name FROM person_docs
  WHERE try_cast(id AS INT) IS NOT NULL GROUP BY ALL),
movies AS {_upsert_sql("FROM titles", "SELECT id, title FROM graph_movies", "movie_id")},
persons AS {_upsert_sql("FROM names", "SELECT id, name FROM graph_persons", "person_id")},
batch AS (
  SELECT person_id, movie_id, rel_type, min(role_details) AS role_details, weight
  FROM key_credits SEMI JOIN persons USING (person_id) SEMI JOIN titles USING (movie_id)
  WHERE try_cast(person_id AS INT) IS NOT NULL GROUP BY ALL)
FROM {_upsert_sql("FROM batch", _STORED_ROLES, "person_id, movie_id, rel_type")}
LEFT JOIN persons USING (person_id) LEFT JOIN movies USING (movie_id)"""

LOAD_LANDED_MONTH = f"""
WITH {PAGE_RECORDS_CTE},
movies AS (
  SELECT movie_id, min(coalesce({string("record", "title")}, 'Unknown Title')) AS title
  FROM page_records WHERE ingest_month = '2025-06' AND try_cast(movie_id AS INT) IS NOT NULL
  GROUP BY ALL),
entries AS (
  SELECT movie_id, unnest({json_array_elements(parse_json("body"), "$.cast")}) AS entry
  FROM movies JOIN bronze_files ON file_name = 'credits_' || movie_id || '.json'
  WHERE ingest_month = '2025-06'),
roles AS (
  SELECT try_cast({json_integer("entry", "id")} AS INT) AS person_id, movie_id,
         min(coalesce({string("entry", "character")}, 'Unnamed')) AS part
  FROM entries WHERE person_id IS NOT NULL GROUP BY ALL),
casts AS (
  SELECT movie_id, person_id, s.person_id IS NULL AS is_added,
         NOT is_added AND part IS NOT NULL AND part IS DISTINCT FROM character_name AS is_changed
  FROM roles FULL JOIN graph_acted_in s USING (person_id, movie_id))
SELECT movie_id, title, movie_id NOT IN (SELECT id FROM graph_movies) AS is_new,
       count(*) FILTER (is_added) AS roles_added, count(*) FILTER (is_changed) AS roles_changed,
       count(person_id) AS cast_size
FROM movies LEFT JOIN casts USING (movie_id) GROUP BY movie_id, title"""
