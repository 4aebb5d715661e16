"""DuckDB reference queries for the expected output of the corpus jobs."""

_LOWERED = """
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
"""

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM ({_LOWERED})
WINDOW same AS (PARTITION BY text)
"""

NEAR_COPIES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERED})
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 1], ' ') AS shingle
    FROM (
        SELECT doc_id, words, unnest(range(1, greatest(len(words), 2))) AS place
        FROM words WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM words
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(page_id < original, 'revisit', 'response') AS record_type,
    if(page_id < original, original, NULL) AS refers_to
FROM (
    SELECT *,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), NULL) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
