"""DuckDB reference queries for :mod:`callsheet.queries.bronze`."""

from callsheet.queries.common_sql import (
    LISTED_MOVIES_CTE,
    WATERMARK_CTE,
    LATEST_CREDITS_CTE,
    PAGE_RECORDS_CTE,
    LISTING_ENTRIES_CTE,
    json_array_elements,
    json_integer,
    number,
    parse_json,
    string,
)

_CREDIT_COUNTS = ", ".join(
    f"CASE WHEN document IS NOT NULL THEN coalesce(len({json_array_elements('document', f'$.{kind}')}), 0)"
    f" END::INT AS {kind}_count"
    for kind in ("cast", "crew")
)

INGEST_MOVIES = f"""
WITH {WATERMARK_CTE}, {LISTING_ENTRIES_CTE}
SELECT '2026-01' AS ingest_month, movie_id AS id, {string("record", "title")} AS title,
       {string("record", "release_date")} AS release_date,
       len(json_keys(record))::INT AS field_count, '2026-01-05' AS new_mark
FROM sightings WHERE released_on >= (SELECT since FROM mark)"""

INGEST_RUN_SERIES = f"""
WITH {WATERMARK_CTE}, {LISTING_ENTRIES_CTE},
runs AS (
  SELECT *, coalesce(lag(run_date) OVER (ORDER BY run_date), (SELECT since FROM mark)) AS mark_used
  FROM (SELECT strftime(fetched_at, '%Y-%m') AS ingest_month, max(fetched_at)::DATE AS run_date
        FROM listing_responses GROUP BY ALL))
SELECT ingest_month, run_date, mark_used, count(response_id) AS records_seen,
       count(*) FILTER (released_on >= mark_used) AS records_landed,
       count(DISTINCT movie_id) FILTER (released_on >= mark_used) AS movies_landed
FROM runs LEFT JOIN sightings ON strftime(fetched_at, '%Y-%m') = ingest_month GROUP BY ALL"""

BACKFILL_CREDITS = f"""
WITH {LISTED_MOVIES_CTE}, {LATEST_CREDITS_CTE}
SELECT l.movie_id,
       CASE WHEN has_credits THEN 'skipped'
            WHEN document IS NULL THEN 'pending' ELSE 'saved' END AS outcome,
       {_CREDIT_COUNTS}
FROM listed l
LEFT JOIN newest_credits c ON c.movie_id = CASE WHEN NOT has_credits THEN l.movie_id END
WHERE ingest_month = '2025-06'"""

ASSEMBLE_MOVIE_DOCUMENTS = f"""
WITH {PAGE_RECORDS_CTE},
last_records AS (
  SELECT * FROM page_records WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY movie_id ORDER BY ingest_month DESC, file_name DESC, position DESC) = 1),
last_objects AS (
  SELECT file_name, ingest_month, {parse_json("body")} AS document
  FROM bronze_files WHERE json_type(document) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY ingest_month DESC) = 1)
SELECT movie_id AS id, {string("record", "title")} AS title,
       {string("record", "release_date")} AS release_date,
       {number("record", "popularity")} AS popularity,
       r.ingest_month AS listing_month, o.ingest_month AS credits_month, {_CREDIT_COUNTS}
FROM last_records r LEFT JOIN last_objects o ON o.file_name = 'credits_' || movie_id || '.json'"""

SCAN_LANDED_PAGES = f"""
WITH {PAGE_RECORDS_CTE}
SELECT ingest_month, file_name, position, movie_id AS id, {string("record", "title")} AS title,
       {string("record", "release_date")} AS release_date,
       {number("record", "popularity")} AS popularity,
       {number("record", "vote_average")} AS vote_average,
       {json_integer("record", "vote_count")} AS vote_count
FROM page_records"""

_NUMBERED_FILES_CTE = rf"""
files AS (
  SELECT ingest_month, file_name, json_valid(body) AS is_valid, {parse_json("body")} AS document,
         try_cast(regexp_extract(file_name, '^credits_([0-9]{{1,18}})\.json$', 1) AS BIGINT)
           AS movie_id
  FROM bronze_files)"""


def _credit_entries_sql(kind: str, role_field: str) -> str:
    array = json_array_elements("document", f"$.{kind}")
    return f"""
SELECT ingest_month, file_name, movie_id, '{kind}' AS credit_kind, position,
       {json_integer("entry", "id")} AS person_id, {string("entry", role_field)} AS role_details
FROM (SELECT *, unnest({array}) AS entry, (generate_subscripts({array}, 1) - 1)::INT AS position
      FROM files WHERE movie_id IS NOT NULL)
WHERE json_type(entry) = 'OBJECT'"""


SCAN_LANDED_CREDITS = f"""
WITH {_NUMBERED_FILES_CTE} {_credit_entries_sql("cast", "character")} UNION ALL {_credit_entries_sql("crew", "job")}"""

PENDING_CREDITS = f"""
WITH {LISTED_MOVIES_CTE}
SELECT ingest_month, movie_id, times_listed,
       'credits_' || movie_id || '.json' IN (SELECT file_name FROM bronze_files)
         AS landed_elsewhere,
       (SELECT arg_max(status, fetched_at) FROM credit_responses c
        WHERE c.movie_id = listed.movie_id) AS last_status
FROM listed WHERE NOT has_credits"""

LANDED_MONTH_COUNTS = f"""
WITH {LISTED_MOVIES_CTE},
months AS (
  SELECT ingest_month AS this,
         count(*) FILTER (starts_with(file_name, 'movies_page_')) AS page_files
  FROM bronze_files GROUP BY ALL),
debuts AS (SELECT min(ingest_month) AS ingest_month FROM listed GROUP BY movie_id)
SELECT this AS ingest_month, page_files,
       (SELECT count(*) FROM page_records WHERE ingest_month = this) AS records,
       (SELECT count(*) FROM listed WHERE ingest_month = this) AS movies,
       (SELECT count(*) FROM debuts WHERE ingest_month = this) AS new_movies,
       (SELECT count(*) FROM listed WHERE ingest_month = this AND has_credits)
         AS movies_with_credits
FROM months"""

VALIDATE_BRONZE_FILES = f"""
WITH {_NUMBERED_FILES_CTE},
kinds AS (
  SELECT *, {json_array_elements("document", "$")} AS records,
         CASE WHEN starts_with(file_name, 'movies_page_') THEN 'page'
              WHEN movie_id IS NOT NULL THEN 'credits' ELSE 'other' END AS kind
  FROM files)
SELECT ingest_month, file_name, kind,
       CASE WHEN kind = 'other' THEN 'ignored'
            WHEN NOT is_valid THEN 'invalid_json'
            WHEN json_type(document) <> if(kind = 'page', 'ARRAY', 'OBJECT') THEN 'wrong_shape'
            WHEN len([r FOR r IN records IF ({json_integer("r", "id")}) IS NULL]) > 0 THEN 'missing_id'
            WHEN kind = 'credits' AND ({json_integer("document", "id")}) IS DISTINCT FROM movie_id
              THEN 'id_mismatch'
            ELSE 'ok' END AS verdict,
       CASE WHEN kind = 'page' THEN len(records) END::INT AS element_count
FROM kinds"""

CRAWL_PAGE_GAPS = f"""
WITH good AS (
  SELECT crawl_id, page, {json_integer(parse_json("body"), "total_pages")} AS announced
  FROM listing_responses
  WHERE status = 200 AND json_type({parse_json("body")}, '$.results') = 'ARRAY'),
crawls AS (
  SELECT crawl_id, coalesce(max(announced), 1) AS total_pages
  FROM (SELECT DISTINCT crawl_id FROM listing_responses) LEFT JOIN good USING (crawl_id)
  GROUP BY ALL),
missing AS (
  SELECT *, page - row_number() OVER (PARTITION BY crawl_id ORDER BY page) AS gap
  FROM (SELECT *, unnest(generate_series(1, total_pages)) AS page FROM crawls)
  ANTI JOIN good USING (crawl_id, page))
SELECT crawl_id, min(page) AS first_page, max(page) AS last_page, total_pages
FROM missing GROUP BY crawl_id, gap, total_pages"""

MISSED_LATE_LISTINGS = f"""
WITH {WATERMARK_CTE}, {LISTING_ENTRIES_CTE}, {LISTED_MOVIES_CTE}
SELECT movie_id, max(released_on) AS latest_release,
       if(latest_release IS NULL, 'no_valid_date', 'before_mark') AS reason,
       count(*) AS sightings, min(fetched_at)::DATE AS first_seen
FROM sightings ANTI JOIN listed USING (movie_id)
WHERE movie_id IS NOT NULL GROUP BY movie_id
HAVING count(*) FILTER (released_on >= (SELECT since FROM mark)) = 0"""
