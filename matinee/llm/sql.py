"""Reference queries in DuckDB SQL that produce the expected results for tests."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digests AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                   1 + ((('0x' || substr(digest, 1 + 5 * (i // 4), 5))::BIGINT
                         >> (15 - 5 * (i % 4))) & 31), 1)
            FOR i IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM digests
"""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content <> ''
), windows AS (
    SELECT doc_id, line_no AS first_no, lead(line_no, 2) OVER page AS last_no,
           [content, lead(content) OVER page, lead(content, 2) OVER page] AS contents
    FROM filled
    WINDOW page AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT * FROM windows
    WHERE last_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_no) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_no, last_no)) AS line_no, true AS is_cut
    FROM later
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_cut IS NULL), '') AS text,
       count(*) AS n_lines, count(is_cut) AS n_removed_lines
FROM lines LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
"""
