-- All pairs that share a shingle are compared in full, and links are followed to their ends.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT o.doc_id, other
    FROM overlapping o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, other FROM reachable r JOIN links l ON l.doc_id = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
