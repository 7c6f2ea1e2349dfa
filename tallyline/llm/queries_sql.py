"""DuckDB reference implementations of the ``queries`` that can be expressed in plain SQL."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM worded)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
    )
    JOIN sizes of_a ON of_a.doc_id = a JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * common >= 75 * (of_a.n_shingles + of_b.n_shingles - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM reachable JOIN sizes USING (doc_id)
GROUP BY ALL
"""
