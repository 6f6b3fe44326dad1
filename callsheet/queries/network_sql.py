"""DuckDB reference queries for :mod:`callsheet.queries.network`."""

from callsheet.queries.common_sql import (
    CO_STARS_CTE,
    CREDIT_LINKS_CTE,
    parse_release_date,
)

CO_STAR_PAIRS = f"""
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_movies,
       min({parse_release_date("release_date")}) AS first_release,
       max({parse_release_date("release_date")}) AS last_release
FROM graph_acted_in a JOIN graph_acted_in b USING (movie_id)
LEFT JOIN graph_movies ON id = movie_id
WHERE a.person_id < b.person_id GROUP BY ALL"""

CREW_ACTOR_PARTNERSHIPS = f"""
WITH {CREDIT_LINKS_CTE},
jobs AS (
  SELECT person_id AS crew_id, rel_type, movie_id,
         count(*) OVER (PARTITION BY person_id, rel_type) AS crew_movies
  FROM credit_links WHERE rel_type <> 'ACTED_IN'),
roles AS (SELECT person_id AS actor_id, movie_id FROM credit_links WHERE rel_type = 'ACTED_IN')
SELECT crew_id, rel_type,
       row_number() OVER (
         PARTITION BY crew_id, rel_type ORDER BY count(*) DESC, actor_id)::INT AS rank,
       actor_id, count(*) AS shared_movies, crew_movies
FROM jobs JOIN roles USING (movie_id) WHERE actor_id <> crew_id
GROUP BY crew_id, rel_type, actor_id, crew_movies QUALIFY rank <= 5"""

EGO_NETWORK_DENSITY = f"""
WITH {CO_STARS_CTE},
triangles AS (
  SELECT a.person_id, count(*) AS linked
  FROM co_stars a JOIN co_stars b ON b.person_id = a.person_id AND a.co_star_id < b.co_star_id
  JOIN co_stars c ON c.person_id = a.co_star_id AND c.co_star_id = b.co_star_id GROUP BY ALL)
SELECT person_id, coalesce(size, 0) AS co_star_count, coalesce(linked, 0) AS linked_pairs,
       CASE WHEN size > 1 THEN linked_pairs / (size * (size - 1) / 2) END AS density
FROM (SELECT DISTINCT person_id FROM graph_acted_in)
LEFT JOIN network_sizes USING (person_id) LEFT JOIN triangles USING (person_id)"""

_RANK_ITERATIONS = ",".join(f"""
ranks_{step + 1} AS MATERIALIZED (
  SELECT receiver AS node, 0.15 + 0.85 * sum(value * share) AS value
  FROM ranks_{step} JOIN arcs USING (node) GROUP BY receiver)""" for step in range(20))

INFLUENCE_PAGERANK = f"""
WITH {CREDIT_LINKS_CTE},
ends AS (SELECT 'person ' || person_id AS p, 'movie ' || movie_id AS m, weight FROM credit_links),
arcs AS MATERIALIZED (
  SELECT node, receiver, weight / sum(weight) OVER (PARTITION BY node) AS share
  FROM (SELECT p AS node, m AS receiver, weight FROM ends UNION ALL SELECT m, p, weight FROM ends)),
ranks_0 AS (SELECT DISTINCT node, 1::DOUBLE AS value FROM arcs), {_RANK_ITERATIONS}
SELECT person_id, sum(weight) AS link_weight, value AS influence
FROM credit_links JOIN ranks_20 ON node = 'person ' || person_id GROUP BY ALL"""

_LABEL_ITERATIONS = ",".join(
    f"""
labels_{step + 1} AS MATERIALIZED (
  SELECT v.person_id, label FROM voters v JOIN labels_{step} l ON l.person_id = voter_id
  GROUP BY v.person_id, label
  QUALIFY row_number() OVER (PARTITION BY v.person_id ORDER BY sum(votes) DESC, label) = 1)"""
    for step in range(10)
)

ACTOR_COMMUNITIES = f"""
WITH {CO_STARS_CTE},
labels_0 AS (SELECT DISTINCT person_id, person_id AS label FROM graph_acted_in),
voters(person_id, voter_id, votes) AS MATERIALIZED (
  SELECT person_id, co_star_id, shared_movies FROM co_stars
  UNION ALL SELECT person_id, person_id, 1 FROM labels_0), {_LABEL_ITERATIONS}
SELECT person_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels_10"""

INTERCHANGEABLE_ACTOR_PAIRS = f"""
WITH {CO_STARS_CTE},
overlaps_of_pairs AS (
  SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_co_stars
  FROM co_stars a JOIN co_stars b USING (co_star_id) WHERE a.person_id < b.person_id GROUP BY ALL)
SELECT o.*, shared_co_stars / (a.size + b.size - shared_co_stars) AS jaccard
FROM overlaps_of_pairs o
JOIN network_sizes a ON a.person_id = person_a JOIN network_sizes b ON b.person_id = person_b
WHERE jaccard >= 0.5"""
