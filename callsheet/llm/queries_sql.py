"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH pages AS (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages, *
    FROM documents
), lines AS (
    SELECT *, trim(line, E' \t\r' || chr(11) || chr(12)) AS bare
    FROM (
        SELECT page, source, site_pages, unnest(parts) AS line,
            generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM pages)
    )
), judged AS (
    SELECT *, bare <> '' AND holders >= 3 AND holders / site_pages > 0.02 AS goes
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS holders FROM lines)
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text
FROM pages LEFT JOIN judged USING (page)
GROUP BY page, doc_id
"""

REPEATED_PASSAGE_COUNTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS page, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT *, CASE WHEN place + 49 <= size THEN string_agg(word, ' ') OVER (
        PARTITION BY page ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) END AS passage
    FROM (
        SELECT page, doc_id, len(words) AS size, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM texts
    )
), judged AS (
    SELECT page, place, word, bool_or(is_repeat) OVER (
        PARTITION BY page ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS goes
    FROM (
        SELECT *, (passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage)) IS TRUE
            AS is_repeat
        FROM windows
    )
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (page)
GROUP BY page, doc_id
"""
