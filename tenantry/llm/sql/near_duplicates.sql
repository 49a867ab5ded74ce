WITH RECURSIVE starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS place
    FROM {{document_words}}
    WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT doc_id, translate(
        array_to_string(words[place:place + 4], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS shingle
    FROM starts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = node
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(node) AS component_id, doc_id = min(node) AS kept
FROM reached
GROUP BY doc_id
