"""DuckDB reference queries for the exact results in :mod:`callsheet.queries.learning`."""

from callsheet.queries.common_sql import (
    VECTORS_CTE,
    parse_release_date,
    scoring_paths_sql,
)

BACKTEST_RECOMMENDERS = f"""
WITH {VECTORS_CTE},
dated AS (
  SELECT person_id, movie_id, {parse_release_date("release_date")} < DATE '2020-01-01' AS is_past
  FROM graph_acted_in JOIN graph_movies ON id = movie_id),
past AS (FROM dated WHERE is_past), future AS (FROM dated WHERE NOT is_past),
targets AS (
  SELECT id AS target_id, name AS actor_name FROM graph_persons
  WHERE name IN (SELECT actor_name FROM actor_requests)
    AND id IN (SELECT person_id FROM past) AND id IN (SELECT person_id FROM future)),
scores AS (
  SELECT 'graph' AS method, target_id, candidate_id, count(*)::DOUBLE AS score
  FROM {scoring_paths_sql("past")} GROUP BY ALL
  UNION ALL
  SELECT 'vector', target_id, c.id, list_cosine_similarity(t.vector, c.vector)
  FROM targets JOIN vectors t ON t.id = target_id, vectors c
  WHERE c.id IN (SELECT person_id FROM past)
  UNION ALL
  SELECT 'baseline', target_id, person_id, count(*) FROM targets, past GROUP BY ALL),
lists AS (
  SELECT *, row_number() OVER (
    PARTITION BY method, target_id ORDER BY score DESC, candidate_id)::INT AS rank
  FROM scores WHERE candidate_id <> target_id QUALIFY rank <= 5),
met AS (
  SELECT DISTINCT a.person_id AS target_id, b.person_id AS candidate_id, true AS hit
  FROM future a JOIN future b USING (movie_id))
SELECT method, target_id, count(rank)::INT AS listed, count(hit)::INT AS hits,
       min(rank) FILTER (hit) AS first_hit_rank
FROM (SELECT target_id, unnest(['graph', 'vector', 'baseline']) AS method FROM targets)
LEFT JOIN lists USING (method, target_id) LEFT JOIN met USING (target_id, candidate_id)
GROUP BY method, target_id"""
