-- Groups of near duplicates by two-word shingles, from all pairs of documents that share one.
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, word, next_word
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
        FROM worded
    )
    WHERE next_word IS NOT NULL OR n = 1
),
sizes AS (
    SELECT doc_id, count(word) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a
    JOIN shingles b ON a.word = b.word AND a.next_word IS NOT DISTINCT FROM b.next_word
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other
    FROM shared
    JOIN sizes a ON a.doc_id = shared.doc_id
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
