"""DuckDB reference queries for :mod:`callsheet.queries.recommendations`.

These queries enumerate paths explicitly, so they do not depend on the Spark jobs' optimizations.
"""

from callsheet.queries.common_sql import (
    CO_STARS_CTE,
    CREDIT_LINKS_CTE,
    EDGES_WITH_BOTH_ENDPOINTS_CTE,
    EDGES_WITH_PERSON_CTE,
    ALL_TARGETS_CTE,
    NEIGHBOURS_CTE,
    TARGETS_CTE,
    VECTORS_CTE,
    rank_alternatives_sql,
    parse_release_date,
    scoring_paths_sql,
)
from callsheet.queries.gold_sql import UPSERT_ACTED_IN
from callsheet.queries.silver_sql import BUILD_LOADER_BATCH

_TITLE_GROUPS_CTE = f"""{EDGES_WITH_BOTH_ENDPOINTS_CTE},
title_groups AS (
  SELECT actor_name, row_number() OVER (PARTITION BY actor_name ORDER BY title)::INT AS position,
         title AS movie_title,
         coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS co_actors
  FROM targets
  JOIN edges a ON a.person_id = target_id
  JOIN edges b ON b.movie_id = a.movie_id AND b.person_id <> target_id
  JOIN graph_movies m ON m.id = a.movie_id
  JOIN graph_persons p ON p.id = b.person_id
  GROUP BY actor_name, title QUALIFY position <= 10)"""

EGO_GRAPH = f"""
WITH {TARGETS_CTE}, {_TITLE_GROUPS_CTE}
SELECT * REPLACE (coalesce(array_to_string(co_actors, '|'), '') AS co_actors) FROM title_groups"""

EGO_ENVELOPES_ALL_ACTORS = f"""
WITH {ALL_TARGETS_CTE}, {_TITLE_GROUPS_CTE}
SELECT actor_name AS root_node, 2 AS hop_count,
       list(struct_pack(movie_title, co_actors) ORDER BY position) AS ego_network
FROM title_groups GROUP BY actor_name"""

ALTERNATIVES = f"WITH {TARGETS_CTE}, {EDGES_WITH_PERSON_CTE} {rank_alternatives_sql('edges', 'graph_persons')}"

ALTERNATIVES_ALL_ACTORS = f"""
WITH {ALL_TARGETS_CTE}, {EDGES_WITH_PERSON_CTE} {rank_alternatives_sql("edges", "graph_persons")}"""

DOCUMENTS_TO_ALTERNATIVES = f"""
WITH edges AS (SELECT actor_id AS person_id, movie_id FROM ({BUILD_LOADER_BATCH})),
persons AS (SELECT id, min(name) AS name FROM person_docs GROUP BY ALL),
targets AS (
  SELECT id AS target_id, name AS actor_name FROM persons
  WHERE name IN (SELECT actor_name FROM actor_requests))
{rank_alternatives_sql("edges", "persons")}"""


def _rank_candidate_ids_sql(edges_table: str) -> str:
    return f"""
  SELECT target_id, candidate_id, count(*) AS score,
         row_number() OVER (PARTITION BY target_id ORDER BY score DESC, candidate_id)::INT AS rank
  FROM {scoring_paths_sql(edges_table)} GROUP BY target_id, candidate_id QUALIFY rank <= 5"""


ALTERNATIVES_AFTER_LOAD = f"""
WITH {TARGETS_CTE}, loaded AS ({UPSERT_ACTED_IN}),
old_ranking AS ({_rank_candidate_ids_sql("graph_acted_in")}), new_ranking AS ({_rank_candidate_ids_sql("loaded")})
SELECT target_id, rank, o.candidate_id AS old_candidate_id, o.score AS old_score,
       n.candidate_id AS new_candidate_id, n.score AS new_score,
       (o.candidate_id = n.candidate_id AND o.score = n.score) IS NOT TRUE AS changed
FROM old_ranking o FULL JOIN new_ranking n USING (target_id, rank)"""

_COMMON_CO_STARS_CTE = f"""{TARGETS_CTE}, {CO_STARS_CTE},
common AS (
  SELECT target_id, b.co_star_id AS other_id, count(*) AS shared, min(b.person_id) AS first_id
  FROM targets JOIN co_stars a ON a.person_id = target_id
  JOIN co_stars b ON b.person_id = a.co_star_id
  WHERE b.co_star_id <> target_id GROUP BY ALL)"""

ALTERNATIVES_JACCARD = f"""
WITH {_COMMON_CO_STARS_CTE},
scored AS (
  SELECT target_id, other_id, shared, shared / (t.size + c.size - shared) AS jaccard
  FROM common
  JOIN network_sizes t ON t.person_id = target_id JOIN network_sizes c ON c.person_id = other_id)
SELECT target_id,
       row_number() OVER (PARTITION BY target_id ORDER BY jaccard DESC, other_id)::INT AS rank,
       other_id AS candidate_id, shared AS shared_co_stars, jaccard
FROM scored QUALIFY rank <= 5"""

SECOND_DEGREE_NETWORK = f"""
WITH {_COMMON_CO_STARS_CTE},
direct AS (
  SELECT target_id, co_star_id AS other_id, shared_movies
  FROM targets JOIN co_stars ON person_id = target_id)
SELECT target_id, other_id AS person_id, if(shared_movies IS NULL, 2, 1) AS distance,
       coalesce(shared_movies, 0) AS shared_movies, coalesce(shared, 0) AS bridges,
       first_id AS first_bridge_id
FROM direct FULL JOIN common USING (target_id, other_id)"""

ALTERNATIVES_CREW_WEIGHTED = f"""
WITH {CREDIT_LINKS_CTE},
roles AS (SELECT person_id, movie_id FROM credit_links WHERE rel_type = 'ACTED_IN'),
collaborators AS (
  SELECT DISTINCT r.person_id AS target_id, l.person_id
  FROM roles r JOIN credit_links l ON l.movie_id = r.movie_id AND l.person_id <> r.person_id
  WHERE r.person_id IN (
    SELECT id FROM person_docs WHERE name IN (SELECT actor_name FROM actor_requests))),
gains AS (
  SELECT target_id, r.person_id AS candidate_id, r.movie_id, max(l.weight) AS gain
  FROM collaborators c JOIN credit_links l ON l.person_id = c.person_id
  JOIN roles r ON r.movie_id = l.movie_id AND r.person_id <> c.person_id
  WHERE NOT EXISTS (
    SELECT 1 FROM credit_links own WHERE own.person_id = target_id AND own.movie_id = l.movie_id)
  GROUP BY ALL)
SELECT target_id,
       row_number() OVER (
         PARTITION BY target_id ORDER BY sum(gain) DESC, candidate_id)::INT AS rank,
       candidate_id, sum(gain) AS score
FROM gains GROUP BY target_id, candidate_id QUALIFY rank <= 5"""

HYBRID_ALTERNATIVES = f"""
WITH {TARGETS_CTE}, {VECTORS_CTE},
counted AS (
  SELECT target_id, candidate_id, count(*) AS graph_score
  FROM {scoring_paths_sql("graph_acted_in")} GROUP BY ALL),
scored AS (
  SELECT counted.*, (1 + list_cosine_similarity(t.vector, c.vector)) / 2 AS vector_score,
         graph_score * vector_score AS score
  FROM counted JOIN vectors t ON t.id = target_id JOIN vectors c ON c.id = candidate_id)
SELECT target_id,
       row_number() OVER (PARTITION BY target_id ORDER BY score DESC, candidate_id)::INT AS rank,
       candidate_id, graph_score, vector_score, score
FROM scored QUALIFY rank <= 5"""

RECAST_ROLES = f"""
WITH {TARGETS_CTE},
scored AS (
  SELECT target_id, part.movie_id, part.character_name, d.person_id AS candidate_id,
         count(DISTINCT b.person_id) AS known_cast
  FROM targets
  JOIN graph_acted_in part ON part.person_id = target_id
  JOIN graph_acted_in b ON b.movie_id = part.movie_id AND b.person_id <> target_id
  JOIN graph_acted_in c ON c.person_id = b.person_id
  JOIN graph_acted_in d ON d.movie_id = c.movie_id
  ANTI JOIN graph_acted_in own ON own.person_id = target_id AND own.movie_id = c.movie_id
  ANTI JOIN graph_acted_in cast_in
    ON cast_in.person_id = d.person_id AND cast_in.movie_id = part.movie_id
  GROUP BY ALL)
SELECT target_id, movie_id,
       row_number() OVER (
         PARTITION BY target_id, movie_id ORDER BY known_cast DESC, candidate_id)::INT AS rank,
       character_name, candidate_id, known_cast
FROM scored QUALIFY rank <= 5"""

ACTOR_LOOKUP = f"""
WITH {TARGETS_CTE}, {CO_STARS_CTE}
SELECT target_id AS person_id, actor_name, count(*) OVER (PARTITION BY actor_name) - 1 AS namesakes,
       count(movie_id) AS movie_count, coalesce(max(size), 0) AS co_star_count,
       min({parse_release_date("release_date")}) AS first_release,
       max({parse_release_date("release_date")}) AS last_release
FROM targets
LEFT JOIN network_sizes s ON s.person_id = target_id
LEFT JOIN graph_acted_in e ON e.person_id = target_id
LEFT JOIN graph_movies ON id = movie_id
GROUP BY target_id, actor_name"""

UNANSWERED_REQUESTS = f"""
WITH {TARGETS_CTE}, {_TITLE_GROUPS_CTE}, {NEIGHBOURS_CTE},
answered(endpoint, actor_name) AS (
  SELECT 'ego-graph', actor_name FROM title_groups
  UNION SELECT 'alternatives', actor_name FROM {scoring_paths_sql("edges")}
  UNION SELECT 'vector-ai', actor_name FROM neighbours WHERE actor <> actor_name)
SELECT endpoint, actor_name,
       if(actor_name IN (SELECT actor_name FROM targets), 'no_result', 'unknown_name') AS reason,
       count(DISTINCT request_id) AS requests
FROM actor_requests ANTI JOIN answered USING (endpoint, actor_name)
WHERE actor_name IS NOT NULL AND endpoint IN ('ego-graph', 'alternatives', 'vector-ai')
GROUP BY endpoint, actor_name"""
