"""DuckDB reference queries for the exact results of :mod:`callsheet.queries.vectors`."""

from callsheet.queries.common_sql import NEIGHBOURS_CTE, TARGETS_CTE, VECTORS_CTE

KNN_EXACT = f"""
WITH {TARGETS_CTE}, {NEIGHBOURS_CTE} SELECT target_id, rank, candidate_id, score FROM neighbours"""

SIMILAR_ACTORS = f"""
WITH {TARGETS_CTE}, {NEIGHBOURS_CTE},
pooled AS (
  SELECT *, row_number() OVER (
    PARTITION BY actor_name ORDER BY score DESC, candidate_id, target_id)::INT AS place
  FROM neighbours WHERE actor <> actor_name)
SELECT actor_name, place AS rank, actor, round(score, 4) AS score FROM pooled WHERE place <= 5"""

UNUSABLE_EMBEDDINGS = f"""
WITH {VECTORS_CTE}
SELECT id AS person_id, name, reason,
       (SELECT count(*) FROM graph_acted_in e WHERE e.person_id = id) AS movie_count,
       (SELECT count(DISTINCT request_id) FROM actor_requests
        WHERE endpoint = 'vector-ai' AND actor_name = name) AS requests
FROM faults WHERE reason IS NOT NULL"""
