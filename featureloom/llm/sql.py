"""DuckDB SQL reference implementations of the exact corpus jobs. Document ids must be unique."""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
windows AS (
    SELECT doc_id, start, content[start + 1 : start + 100] AS piece
    FROM (SELECT *, unnest(range(octet_length(content) - 99)) AS start FROM texts)
),
cuts AS (
    SELECT doc_id, start, true AS is_repeat FROM windows
    QUALIFY row_number() OVER (PARTITION BY piece ORDER BY doc_id, start) > 1
    UNION ALL
    SELECT doc_id, octet_length(content), false FROM texts
),
gaps AS (
    SELECT *, lag(start + 100, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS kept_from
    FROM cuts QUALIFY kept_from = 0 OR kept_from < start
),
remains AS (
    SELECT doc_id, max(octet_length(content)) AS n_bytes, count(*) FILTER (is_repeat) AS n_spans,
        unhex(string_agg(hex(content[kept_from + 1 : start]), '' ORDER BY start)) AS kept
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
    sha256(kept) AS kept_sha256
FROM remains
"""

DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 5, 0)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
intersections AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM intersections JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)
),
counts AS (SELECT one AS doc_id, count(*) AS n FROM links WHERE one <> other GROUP BY one),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, coalesce(n, 0) AS n_links
FROM reached JOIN sizes USING (doc_id) LEFT JOIN counts USING (doc_id) GROUP BY ALL
"""
